"""Landing-line parsing agrees with Python's csv module on generated lines.

All lines here are generated for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.plans import landing as ld
from tarmac.schemas import FLIGHT_COLUMNS
from tests import brute

_int_text = st.one_of(st.integers(-10**10, 10**10).map(str),
                      st.sampled_from(["", " 12", "+7", "5.0", "late", "７", "\t3", "1 2", "00042",
                                       "2147483648", "-2147483648"]))
_str_text = st.sampled_from(["", "AB", "N123", '"A, ATC"', '"say ""hi"""', "x y", "é"])


@st.composite
def lines(draw):
    fields = [draw(_int_text) if t == "int" else draw(_str_text) for _, t in FLIGHT_COLUMNS]
    n = draw(st.sampled_from([31, 31, 31, 5, 12, 33]))
    fields = (fields + ["9", "9"])[:n]
    text = ",".join(fields)
    return text + ("\r" if draw(st.booleans()) else "")


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(lines(), min_size=20, max_size=40))
def test_typed_lines_match_csv_module(spark, values):
    header = ",".join(n.upper() for n, _ in FLIGHT_COLUMNS)
    rows = [("landing/flights/2025/01/06/10/a.csv", 1, header)] + [
        ("landing/flights/2025/01/06/10/a.csv", i + 2, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "path string, line_no int, value string")
    got = {r.line_no: r.asDict() for r in ld.parse_flight_lines(df).collect()}
    for line in (dict(zip(("path", "line_no", "value"), r)) for r in rows[1:]):
        if not brute.is_data(line):
            assert line["line_no"] not in got
            continue
        fields = brute.csv_fields(brute.text_of(line))
        exp = {}
        for i, (name, typ) in enumerate(FLIGHT_COLUMNS):
            raw = fields[i] if i < len(fields) else None
            exp[name] = brute.strict_int(raw) if typ == "int" else (raw or None)
        g = got[line["line_no"]]
        assert {k: g[k] for k in exp} == exp, line["value"]
