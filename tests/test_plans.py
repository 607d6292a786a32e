"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from tarmac.functions.feed import decode_declared, decode_strict
from tarmac.operators.joins import lookup_with_default
from tarmac.operators.ranking import top_k, top_per_group
from tarmac.plans import destinations as dest
from tarmac.plans import feed as fd
from tarmac.plans import flight_stats as fs
from tarmac.schemas import FLIGHTS_SCHEMA
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _flights(spark):
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(f"{data_dir()}/flights.parquet")


def _feed(spark):
    return spark.read.parquet(f"{data_dir()}/feed_messages.parquet")


def test_destination_join_is_broadcast_after_pre_aggregation(spark):
    airports = spark.read.parquet(f"{data_dir()}/airports.parquet")
    p = plan(dest.busiest_destination_by_month(_flights(spark), airports))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "ReadSchema: struct<year:int,month:int,destination_airport:string>" in p
    # Flights are counted per month and code (map-side first) before the join.
    assert re.search(r"Keys \[3\]: \[year#\d+, month#\d+, destination_airport#\d+\]\n"
                     r"Functions \[1\]: \[partial_count\(1\)\]", p)


def test_lookup_is_broadcast_left_join(spark):
    dim = spark.createDataFrame([("A", "x")], "k string, v string")
    p = plan(lookup_with_default(_flights(spark), dim, "airline", "k", "v", "name"))
    assert "BroadcastHashJoin LeftOuter" in p


def test_global_top_k_keeps_k_per_task(spark):
    p = plan(top_k(_flights(spark), [F.desc("departure_delay")], 5, alias=None))
    assert "TakeOrderedAndProject" in p


def test_top_per_group_limits_before_the_shuffle(spark):
    p = plan(top_per_group(_flights(spark), ["airline"], [F.desc("departure_delay")], 3))
    assert p.count("WindowGroupLimit") >= 2


def test_every_message_is_parsed_once(spark):
    for df in (decode_declared(_feed(spark), []).where("event_time is not null"),
               decode_strict(_feed(spark), []).where("accepted"),
               fd.order_stats_per_minute_batch(_feed(spark))):
        p = plan(df)
        assert p.count("from_json(") == 1, p


def test_filters_reach_the_scan(spark):
    p = plan(fs.cancellation_reasons_by_month(_flights(spark)))
    assert "PushedFilters: [IsNotNull(cancelled), EqualTo(cancelled,1)]" in p


def test_duplicate_summary_shuffles_no_whole_rows(spark):
    p = plan(fs.flight_duplicate_summary(_flights(spark)))
    widths = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", p)]
    assert len(widths) == 2 and max(widths) <= 5, p
    assert "Join" not in p


def test_no_python_evaluation_in_sql_jobs(spark):
    for df in (fs.busiest_routes(_flights(spark)), fd.top_priced_orders_per_pair(_feed(spark)),
               fd.feed_quality_report(_feed(spark))):
        p = plan(df)
        assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p
