"""Feed jobs against the plain-Python restatement of their rules."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from tarmac import reports
from tarmac.plans import feed as fd
from tests import brute
from tests.conftest import data_dir

DATASETS = ["sf0.01", "odd"]


def _feed(spark, ds):
    return spark.read.parquet(f"{data_dir(ds)}/feed_messages.parquet")


def _msgs(ds):
    out = brute.rows(data_dir(ds), "feed_messages")
    for m in out:
        m["timestamp"] = brute.naive(m["timestamp"])
    return out


def _approx(a, b):
    if a is None or b is None:
        return a is b
    if not isinstance(b, float):
        return a == b
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("ds", DATASETS)
def test_decode_order_feed(spark, ds):
    got = {(r.partition, r.offset): r for r in fd.decode_order_feed(_feed(spark, ds)).collect()}
    msgs = _msgs(ds)
    assert len(got) == len(msgs)
    for m in msgs:
        exp = brute.declared(m["value"])
        g = got[(m["partition"], m["offset"])]
        for k, v in exp.items():
            assert _approx(getattr(g, k), v), (m["offset"], k, getattr(g, k), v)


@pytest.mark.parametrize("ds", DATASETS)
def test_order_stats_per_minute_batch(spark, ds):
    groups = collections.defaultdict(list)
    for m in _msgs(ds):
        d = brute.declared(m["value"])
        if d["event_time"] is not None:
            groups[d["event_time"].replace(second=0)].append(d)
    got = {r.window.start: r for r in fd.order_stats_per_minute_batch(_feed(spark, ds)).collect()}
    assert set(got) == set(groups)
    for start, ds_ in groups.items():
        g = got[start]
        assert g.window.end == start + dt.timedelta(minutes=1)
        prices = [d["price"] for d in ds_ if d["price"] is not None]
        amounts = [d["amount"] for d in ds_ if d["amount"] is not None]
        assert g["count"] == sum(d["id"] is not None for d in ds_)
        assert _approx(g.average_price, sum(prices) / len(prices) if prices else None)
        total = sum(prices) * sum(amounts) if prices and amounts else None
        assert _approx(g.total_sale, total)


@pytest.mark.parametrize("ds", DATASETS)
def test_decode_orders_strict_and_quality(spark, ds, tmp_path):
    msgs = _msgs(ds)
    exp = {(m["partition"], m["offset"]): brute.strict(m) for m in msgs}
    got = {(r.partition, r.offset): r for r in fd.decode_orders_strict(_feed(spark, ds)).collect()}
    assert set(got) == {k for k, v in exp.items() if v is not None}
    for k, g in got.items():
        e = exp[k]
        assert (g.id, g.order_type) == (e["id"], e["order_type"])
        assert _approx(g.amount, e["amount"]) and _approx(g.price, e["price"])
    rejected = {(r.partition, r.offset) for r in fd.rejected_orders(_feed(spark, ds)).collect()}
    assert rejected == {k for k, v in exp.items() if v is None}
    acc, quarantine, counts = fd.decode_orders_strict_job(
        spark, _feed(spark, ds), str(tmp_path / "strict"))
    assert {(r.partition, r.offset) for r in acc.collect()} == set(got)
    assert {(r.partition, r.offset) for r in quarantine.collect()} == rejected
    assert counts == {"accepted": len(got), "rejected": len(rejected)}


@pytest.mark.parametrize("ds", DATASETS)
def test_late_order_events(spark, ds):
    msgs = sorted(_msgs(ds), key=brute.arrival_key)
    seen = None
    exp = {}
    for m in msgs:
        t = brute.declared(m["value"])["event_time"]
        if t is None:
            continue
        if seen is not None:
            wm = seen - dt.timedelta(minutes=3)
            if t <= wm:
                exp[(m["partition"], m["offset"])] = (t, wm, int((wm - t).total_seconds()))
        seen = t if seen is None else max(seen, t)
    got = {(r.partition, r.offset): (r.event_time, r.watermark, r.lateness_seconds)
           for r in fd.late_order_events(_feed(spark, ds)).collect()}
    assert got == exp


@pytest.mark.parametrize("ds", DATASETS)
def test_top_orders_snapshots(spark, ds):
    accepted = [(m, brute.strict(m)) for m in sorted(_msgs(ds), key=brute.arrival_key)]
    accepted = [(m, s) for m, s in accepted if s is not None]
    exp = set()
    n = 101
    while n <= len(accepted):
        prefix = [(-s["price"], i, m, s) for i, (m, s) in enumerate(accepted[:n])]
        for rank, (_, _, m, s) in enumerate(sorted(prefix, key=lambda x: x[:2])[:10], 1):
            exp.add((n, rank, m["partition"], m["offset"], s["id"], s["price"]))
        n += 91
    got = {tuple(r) for r in fd.top_orders_snapshots(_feed(spark, ds)).collect()}
    assert got == exp


@pytest.mark.parametrize("ds", DATASETS)
def test_top_priced_orders_per_pair(spark, ds):
    groups = collections.defaultdict(list)
    for m in _msgs(ds):
        s = brute.strict(m)
        if s is None:
            continue
        ch = s["channel"]
        pair = ch[len("live_orders_"):] if ch and ch.startswith("live_orders_") else None
        groups[pair].append((-s["price"], brute.arrival_key(m), m, s))
    exp = set()
    for pair, items in groups.items():
        for rank, (_, _, m, s) in enumerate(sorted(items, key=lambda x: x[:2])[:10], 1):
            exp.add((pair, rank, m["partition"], m["offset"], s["id"], s["price"]))
    got = {tuple(r) for r in fd.top_priced_orders_per_pair(_feed(spark, ds)).collect()}
    assert got == exp


@pytest.mark.parametrize("ds", DATASETS)
def test_latest_order_state(spark, ds):
    state = {}
    for m in sorted(_msgs(ds), key=brute.arrival_key):
        s = brute.strict(m)
        if s is None or s["event"] not in ("order_created", "order_changed", "order_deleted"):
            continue
        n = state.get(s["id"], (None, 0))[1]
        state[s["id"]] = (s, n + 1)
    exp = {i: (s["event"], s["order_type"], s["amount"], s["price"], n, s["event"] != "order_deleted")
           for i, (s, n) in state.items()}
    got = {r.id: tuple(r)[1:] for r in fd.latest_order_state(_feed(spark, ds)).collect()}
    assert got == exp


@pytest.mark.parametrize("ds", DATASETS)
def test_routes_events_and_quality(spark, ds):
    msgs = _msgs(ds)
    routes, events = {}, collections.Counter()
    for m in msgs:
        o = brute.parse(m["value"]) if m["frame"] == "text" else None
        ev = o.get("event") if o and isinstance(o.get("event"), str) else None
        routes[(m["partition"], m["offset"])] = (
            "drop" if m["frame"] == "binary" else
            "control" if ev is not None and ev.startswith("feed:") else "store")
        events[(m["timestamp"].replace(minute=0, second=0, microsecond=0), ev)] += 1
    got = {(r.partition, r.offset): r.route for r in fd.route_feed_messages(_feed(spark, ds)).collect()}
    assert got == routes
    got_ev = {(r.hour, r.event): r.messages for r in fd.order_events_by_type(_feed(spark, ds)).collect()}
    assert got_ev == dict(events)


def _reason(m) -> str:
    if m["frame"] == "binary":
        return "binary"
    o = brute.parse(m["value"])
    if o is None:
        return "not_json"
    ev = o.get("event")
    if isinstance(ev, str) and ev.startswith("feed:"):
        return "control"
    d = o.get("data")
    names = ("id", "order_type", "amount", "price", "datetime")
    if not isinstance(d, dict) or any(d.get(k) is None for k in names):
        return "missing_field"
    if brute.strict(m) is None:
        return "bad_number"
    if brute.event_time(d.get("datetime")) is None:
        return "bad_datetime"
    return "ok"


@pytest.mark.parametrize("ds", DATASETS)
def test_feed_quality_report(spark, ds):
    exp = collections.Counter(_reason(m) for m in _msgs(ds))
    got = {r.reason: r.messages for r in fd.feed_quality_report(_feed(spark, ds)).collect()}
    assert got == dict(exp)


@pytest.mark.parametrize("ds", DATASETS)
def test_duplicates_and_manifest(spark, ds):
    msgs = [m for m in _msgs(ds) if m["frame"] == "text"]
    by_value = collections.defaultdict(list)
    for m in msgs:
        by_value[m["value"]].append(m)
    exp = {}
    for v, ms in by_value.items():
        if len(ms) >= 2:
            first = min(ms, key=brute.arrival_key)
            exp[v] = (len(ms), first["partition"], first["offset"])
    got = {bytes(r.value) if r.value is not None else None: (r.copies, r.first_partition, r.first_offset)
           for r in fd.duplicate_feed_payloads(_feed(spark, ds)).collect()}
    assert got == exp
    man = collections.defaultdict(list)
    for m in msgs:
        man[m["timestamp"].strftime("%Y-%m-%d-%H-%M")].append(m)
    exp_m = {k: (len(v), sum(len(m["value"]) for m in v if m["value"] is not None),
                 min(m["offset"] for m in v), max(m["offset"] for m in v)) for k, v in man.items()}
    got_m = {r.minute: (r.messages, r.bytes, r.first_offset, r.last_offset)
             for r in fd.archive_feed_manifest(_feed(spark, ds)).collect()}
    assert got_m == exp_m


@pytest.mark.parametrize("ds", DATASETS)
def test_subscribe_requests(spark, ds):
    pairs = set()
    for m in _msgs(ds):
        o = brute.parse(m["value"]) if m["frame"] == "text" else None
        ch = o.get("channel") if o else None
        if isinstance(ch, str) and ch.startswith("live_orders_") and len(ch) > len("live_orders_"):
            pairs.add(ch[len("live_orders_"):])
    got = {r.pair: r.request for r in fd.render_subscribe_requests(_feed(spark, ds)).collect()}
    assert set(got) == pairs
    for p, req in got.items():
        esc = p.replace("\\", "\\\\").replace('"', '\\"')
        assert req == ('{\n    "event": "feed:subscribe",\n    "data": {\n'
                       f'        "channel": "live_orders_{esc}"\n    }}\n}}')


@pytest.mark.parametrize("ds", DATASETS)
def test_ohlc_lag_and_notional(spark, ds):
    msgs = sorted(_msgs(ds), key=brute.arrival_key)
    ohlc = collections.defaultdict(list)
    lag = collections.defaultdict(list)
    notional = collections.defaultdict(list)
    for m in msgs:
        d = brute.declared(m["value"])
        if d["event_time"] is not None:
            lag[m["timestamp"].replace(second=0, microsecond=0)].append(
                (m["timestamp"] - d["event_time"]).total_seconds())
            if d["price"] is not None and d["amount"] is not None:
                notional[d["event_time"].replace(second=0)].append(d)
        s = brute.strict(m)
        if s is None:
            continue
        t = brute.event_time(s["datetime"])
        if t is None:
            continue
        ch = s["channel"]
        pair = ch[len("live_orders_"):] if ch and ch.startswith("live_orders_") else None
        ohlc[(pair, t.replace(second=0))].append(((t, *brute.arrival_key(m)), s))
    got = {(r.pair, r.window.start): r for r in fd.order_price_ohlc_per_minute(_feed(spark, ds)).collect()}
    assert set(got) == set(ohlc)
    for k, items in ohlc.items():
        items.sort(key=lambda x: x[0])
        prices = [s["price"] for _, s in items]
        g = got[k]
        assert (g.open, g.high, g.low, g.close, g.orders) == (
            prices[0], max(prices), min(prices), prices[-1], len(items))
        assert _approx(g.amount, sum(s["amount"] for _, s in items))
    got_lag = {r.minute: r for r in fd.feed_arrival_lag(_feed(spark, ds)).collect()}
    assert set(got_lag) == set(lag)
    for k, v in lag.items():
        assert got_lag[k].messages == len(v)
        assert _approx(got_lag[k].mean_lag_seconds, sum(v) / len(v))
        assert _approx(got_lag[k].max_lag_seconds, max(v))
    got_n = {r.window.start: r for r in fd.order_notional_per_minute(_feed(spark, ds)).collect()}
    assert set(got_n) == set(notional)
    for k, v in notional.items():
        amount = sum(d["amount"] for d in v)
        value = sum(d["price"] * d["amount"] for d in v)
        g = got_n[k]
        assert g.orders == len(v) and _approx(g.amount, amount) and _approx(g.notional, value)
        assert _approx(g.vwap, value / amount if amount else None)


def test_streaming_top_priced_orders_equals_batch(spark):
    got = reports.top_priced_orders(spark, data_dir("sf0.01")).orderBy("rank").collect()
    msgs = sorted(_msgs("sf0.01"), key=brute.arrival_key)
    acc = [(-s["price"], brute.arrival_key(m), m, s) for m in msgs if (s := brute.strict(m))]
    exp = [(i, m["partition"], m["offset"], s["id"], s["price"])
           for i, (_, _, m, s) in enumerate(sorted(acc, key=lambda x: x[:2])[:10], 1)]
    assert [(r["rank"], r.partition, r.offset, r.id, r.price) for r in got] == exp


@pytest.mark.parametrize("ds", DATASETS)
def test_order_flow_by_pair_per_hour(spark, ds):
    groups = collections.defaultdict(list)
    for m in _msgs(ds):
        s = brute.strict(m)
        if s is None or s["event"] != "order_created":
            continue
        t = brute.event_time(s["datetime"])
        if t is None:
            continue
        ch = s["channel"]
        pair = ch[len("live_orders_"):] if ch and ch.startswith("live_orders_") else None
        groups[(pair, t.replace(minute=0, second=0), s["order_type"])].append(s)
    got = {(r.pair, r.window.start, r.order_type): r
           for r in fd.order_flow_by_pair_per_hour(_feed(spark, ds)).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        g = got[k]
        assert g.orders == len(v)
        assert _approx(g.amount, sum(s["amount"] for s in v))
        assert _approx(g.notional, sum(s["price"] * s["amount"] for s in v))
