"""Both feed decoders agree with the plain-Python rules on generated messages.

All messages here are generated for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.plans import feed as fd
from tarmac.schemas import FEED_DDL
from tests import brute

_ints = st.one_of(st.integers(-10**6, 10**6), st.sampled_from([2**63 - 1, 2**63, -2**63, -2**63 - 1, 10**20]))
_decimals = st.builds(lambda a, b: f"{a}.{b}", st.integers(-999, 999), st.sampled_from(["0", "5", "25", "000"]))
_numbers_text = st.one_of(_ints.map(str), _decimals, st.sampled_from(["1e3", "1E+2", "2.5e-1", "1e400", "-0"]))
_raw = st.one_of(
    _numbers_text,                                   # bare JSON numbers
    _numbers_text.map(json.dumps),                   # numbers written as strings
    st.sampled_from(['"NaN"', '"abc"', '""', "true", "null", "[1]", '{"x":1}', '" 5"', '"0x10"']),
)
_datetime = st.one_of(
    st.integers(0, 2_000_000_000).map(lambda s: json.dumps(str(s))),
    st.sampled_from(['" 1704067200 "', '"+1704067200"', '"1704067200.5"', '"soon"', '""',
                     '"99999999999999999"', "1704067200", "null", '"-62135596800"']),
)


@st.composite
def messages(draw):
    fields = {}
    for name, strat in (("id", _raw), ("order_type", _raw), ("amount", _raw), ("price", _raw),
                        ("datetime", _datetime)):
        if draw(st.booleans()) or draw(st.booleans()):
            fields[name] = draw(strat)
    data = "{" + ",".join(f'"{k}":{v}' for k, v in fields.items()) + "}"
    text = '{"data":%s,"channel":"live_orders_ab","event":"order_created"}' % data
    if draw(st.integers(0, 9)) == 0:
        text = text[: draw(st.integers(0, len(text) - 1))]  # truncated on purpose
    return text


def _frame(spark, payloads):
    rows = [("t", 0, i, dt.datetime(2024, 1, 1), "text", bytearray(p.encode()))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_DDL)


def _same(a, b):
    if a is None or b is None:
        return a is b
    if a == b:
        return True
    if isinstance(b, float):
        return abs(a - b) <= 1e-12 * max(1.0, abs(b))
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(messages(), min_size=30, max_size=60))
def test_decoders_match_rules(spark, payloads):
    feed = _frame(spark, payloads)
    # Event times as epoch seconds: year-1 instants do not survive conversion
    # to Python datetimes, and the rules allow them.
    declared = {r.offset: r for r in fd.decode_order_feed(feed)
                .withColumn("event_time", F.unix_seconds("event_time")).collect()}
    strict = {r.offset: r for r in fd.decode_orders_strict(feed).collect()}
    for i, p in enumerate(payloads):
        exp = brute.declared(p.encode())
        if exp["event_time"] is not None:
            exp["event_time"] = int((exp["event_time"] - brute.EPOCH).total_seconds())
        for k in ("id", "order_type", "amount", "price", "event_time"):
            assert _same(getattr(declared[i], k), exp[k]), (p, k, getattr(declared[i], k), exp[k])
        s = brute.strict({"frame": "text", "value": p.encode()})
        if s is None:
            assert i not in strict, p
        else:
            g = strict[i]
            assert (g.id, g.order_type) == (s["id"], s["order_type"]), p
            assert _same(g.amount, s["amount"]) and _same(g.price, s["price"]), p
