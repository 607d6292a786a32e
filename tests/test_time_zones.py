"""Hour, minute and folder labels are UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from tarmac import reports
from tests.conftest import data_dir

JOBS = [reports.archive_feed_manifest, reports.order_events_by_type, reports.feed_arrival_lag,
        reports.approx_distinct_orders_per_hour, reports.late_landing_flights,
        reports.order_stats_per_hour, reports.landing_readiness]


def _rows(df):
    # Instants as epoch microseconds: independent of the zone used to show them.
    cols = [f"unix_micros(`{c}`)" if t == "timestamp" else
            (f"transform_values(map('s', `{c}`.start, 'e', `{c}`.end), (k, v) -> unix_micros(v))"
             if t.startswith("struct<start:timestamp") else f"`{c}`")
            for c, t in df.dtypes]
    return {tuple(str(x) for x in r) for r in df.selectExpr(*cols).collect()}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_in_another_session_time_zone(spark, job):
    root = data_dir("sf0.01")
    expected = _rows(job(spark, root))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = _rows(job(spark, root))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected
