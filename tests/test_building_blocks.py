"""Readers, joins, aggregates and text helpers on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tarmac.functions.text import join_fields, parse_or_drop, strict_int, strict_long
from tarmac.operators.joins import fits_broadcast
from tarmac.sources.catalog import external_table, sql_over_views
from tarmac.sources.files import (NotReady, scan_csv_inferred, scan_delimited, scan_ready_partition,
                                  scan_skip_header, scan_text)


def test_broadcast_check_stops_early_on_a_large_table(spark):
    # 2,000 partitions of 50,000 rows: the check needs the first partition only.
    big = spark.range(0, 10**8, 1, 2000)
    sc = spark.sparkContext
    sc.setJobGroup("broadcast-size-check", "size check")
    try:
        assert not fits_broadcast(big, 1000)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    tasks = sum(tracker.getStageInfo(s).numTasks
                for j in tracker.getJobIdsForGroup("broadcast-size-check")
                for s in tracker.getJobInfo(j).stageIds)
    assert 0 < tasks < 100


def test_text_readers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,name,n\nA1,\"Alder, Air\",3\nB2,Birch,x\n")
    (tmp_path / "b.csv").write_text("code,name,n\nC3,Cedar,5\n")
    lines = scan_text(spark, str(tmp_path / "*.csv"))
    assert lines.count() == 5 and set(lines.columns) == {"path", "value"}
    typed = scan_skip_header(spark, str(tmp_path / "*.csv"), "code string, name string, n int")
    assert sorted(tuple(r) for r in typed.collect()) == [
        ("A1", "Alder, Air", 3), ("B2", "Birch", None), ("C3", "Cedar", 5)]
    unquoted = scan_delimited(spark, str(tmp_path / "a.csv"), "c string, d string, e string",
                              header=True, quote="")
    assert unquoted.where("c = 'A1'").first().d == '"Alder'
    inferred = scan_csv_inferred(spark, str(tmp_path / "b.csv"))
    assert dict(inferred.dtypes) == {"code": "string", "name": "string", "n": "int"}


def test_ready_partition_reads_only_marked_hours(spark, tmp_path):
    hour = tmp_path / "2025" / "01" / "06" / "13"
    hour.mkdir(parents=True)
    (hour / "x.csv").write_text("a,b\n1,2\n")
    with pytest.raises(NotReady):
        scan_ready_partition(spark, str(tmp_path), "2025/01/06/13", "a int, b int")
    (hour / "_SUCCESS").write_text("")
    assert scan_ready_partition(spark, str(tmp_path), "2025/01/06/13", "a int, b int").collect()[0].b == 2


def test_catalog_and_sql_views(spark, tmp_path):
    spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string").write.parquet(str(tmp_path / "t"))
    t = external_table(spark, "blocks_db", "t", str(tmp_path / "t"))
    assert t.count() == 2
    again = external_table(spark, "blocks_db", "t", str(tmp_path / "elsewhere"))
    assert again.count() == 2
    left = spark.createDataFrame([(1,), (3,)], "k int")
    out = sql_over_views(spark, "SELECT l.k, t.v FROM l LEFT JOIN t ON l.k = t.k", l=left, t=t)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (3, None)]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [(" 12", "a", None), ("+7", None, "b"), ("5.0", "c", "d"), ("99999999999", "e", "f")],
        "n string, x string, y string")
    row = {r.n: r for r in df.select("n", strict_int("n").alias("i"), strict_long("n").alias("l"),
                                     join_fields(["x", "y"], ",").alias("j")).collect()}
    assert (row[" 12"].i, row["+7"].i, row["5.0"].i) == (12, 7, None)
    assert (row["99999999999"].i, row["99999999999"].l) == (None, 99999999999)
    assert (row[" 12"].j, row["+7"].j) == ("a,", ",b")
    assert parse_or_drop(df, "n").count() == 2


def test_route_messages(spark):
    from tarmac.operators.routing import route_messages
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "n int, s string")
    routes = [("small", F.col("n") < 2), ("has_b", F.col("s") == "b")]
    got = {r.n: r.route for r in route_messages(df, routes).collect()}
    assert got == {1: "small", 2: None, 3: "has_b"}
    kept = route_messages(df, routes, drop_unrouted=True)
    assert sorted(r.n for r in kept.collect()) == [1, 3]
