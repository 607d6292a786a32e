"""Command-line entry: ``spark-submit tarmac/cli.py <command> ...``."""

from __future__ import annotations

import argparse
import json
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tarmac")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("reconcile-files", help="raw lines per landing file against a typed table")
    c.add_argument("--files", required=True, help="landing files (path or glob)")
    c.add_argument("--table", required=True, help="typed table (Parquet) with a path column")
    c.add_argument("--out", required=True)

    r = sub.add_parser("report", help="run one report over a dataset folder")
    r.add_argument("name")
    r.add_argument("--root", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--format", default="parquet", choices=["parquet", "tsv"])

    t = sub.add_parser("top-delayed-airlines", help="two-stage most-delayed-carrier job")
    t.add_argument("--root", help="dataset folder with flight_lines and airlines tables")
    t.add_argument("--lines", help="landing files (path or glob), read line by line")
    t.add_argument("--airlines", help="carrier dictionary table (Parquet)")
    t.add_argument("--staging", required=True)
    t.add_argument("--out", required=True)
    t.add_argument("--k", type=int, default=5)
    t.add_argument("--collapse-ties", action="store_true")

    h = sub.add_parser("hourly-report", help="busiest destinations of one complete landing hour")
    h.add_argument("--landing", required=True)
    h.add_argument("--hour", required=True, help="yyyy/MM/dd/HH")
    h.add_argument("--airports", required=True)
    h.add_argument("--out", required=True)

    s = sub.add_parser("order-stats-stream", help="watermarked per-minute order statistics")
    s.add_argument("--source", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--every", default="10 seconds")
    s.add_argument("--once", action="store_true", help="process what is available, then stop")

    k = sub.add_parser("top-orders-stream", help="durable running top-k of order prices")
    k.add_argument("--source", required=True)
    k.add_argument("--state", required=True)
    k.add_argument("--checkpoint", required=True)
    k.add_argument("--k", type=int, default=10)
    k.add_argument("--every", default="10 seconds")
    k.add_argument("--once", action="store_true")

    a = sub.add_parser("archive-stream", help="file raw text messages by arrival minute")
    a.add_argument("--source", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--checkpoint", required=True)
    a.add_argument("--every", default="10 seconds")
    a.add_argument("--once", action="store_true")

    for stream, most in ((s, 1_000_000), (k, 1_000_000), (a, 10_000)):
        stream.add_argument("--start", default="earliest", choices=["earliest", "latest"],
                            help="where a broker's topic is read from on the first run")
        stream.add_argument("--max-messages", type=int, default=most,
                            help="most messages that one batch takes from a broker")
        stream.add_argument("--max-files", type=int, default=100,
                            help="most files that one batch takes from a file-backed topic")
    return p


def _intake(args: argparse.Namespace) -> dict:
    return {"start": args.start, "max_messages_per_batch": args.max_messages,
            "max_files_per_batch": args.max_files}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from tarmac.session import build_session

    spark = build_session(app=f"tarmac-{args.command}")
    if args.command == "report":
        from tarmac import reports
        from tarmac.sinks import write_parquet, write_single_tsv

        df = getattr(reports, args.name)(spark, args.root)
        if args.format == "tsv":
            write_single_tsv(df, args.out)
        else:
            write_parquet(df, args.out)
    elif args.command == "top-delayed-airlines":
        from tarmac.plans.airlines import top_delayed_airlines_job

        from tarmac.sources.files import scan_lines

        if args.lines:
            lines = scan_lines(spark, args.lines)
        else:
            lines = spark.read.parquet(f"{args.root.rstrip('/')}/flight_lines.parquet")
        airlines = spark.read.parquet(args.airlines or f"{args.root.rstrip('/')}/airlines.parquet")
        res = top_delayed_airlines_job(spark, lines, airlines, args.staging, args.out,
                                       k=args.k, collapse_ties=args.collapse_ties)
        print(json.dumps({"lines": res.counters}))
    elif args.command == "reconcile-files":
        from tarmac.plans.landing import reconcile_files
        from tarmac.sinks import write_single_tsv

        write_single_tsv(reconcile_files(spark, args.files, spark.read.parquet(args.table)), args.out)
    elif args.command == "hourly-report":
        from tarmac.plans.landing import run_hour_report

        run_hour_report(spark, args.landing, args.hour, spark.read.parquet(args.airports), args.out)
    elif args.command == "order-stats-stream":
        from tarmac.streaming.order_stats import start_order_stats

        start_order_stats(spark, args.source, args.out, args.checkpoint,
                          every=None if args.once else args.every, **_intake(args)).awaitTermination()
    elif args.command == "top-orders-stream":
        from tarmac.streaming.top_orders import start_top_priced_orders

        start_top_priced_orders(spark, args.source, args.state, args.checkpoint, k=args.k,
                                every=None if args.once else args.every, **_intake(args)).awaitTermination()
    elif args.command == "archive-stream":
        from tarmac.streaming.archive import start_archive

        start_archive(spark, args.source, args.out, args.checkpoint,
                      every=None if args.once else args.every, **_intake(args)).awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
