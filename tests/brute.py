"""Plain-Python restatements of the feed and landing rules, row by row.

They are slow and simple on purpose: the tests compare the Spark jobs with
them on the small sample datasets.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import re

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)
MIN_S, MAX_S = -62135596800, 253402300799


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def parse(value) -> dict | None:
    if value is None:
        return None
    try:
        o = json.loads(bytes(value).decode("utf-8", "replace"), parse_constant=_not_json)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63


def _is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def event_time(dtext):
    if not isinstance(dtext, str):
        return None
    t = dtext.strip(" \t\r\n")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    s = int(t)
    if not MIN_S <= s <= MAX_S:
        return None
    return EPOCH + dt.timedelta(seconds=s)


def declared(value) -> dict:
    o = parse(value)
    d = o.get("data") if o else None
    d = d if isinstance(d, dict) else {}
    get = d.get
    dtext = get("datetime") if isinstance(get("datetime"), str) else None
    return {
        "id": get("id") if _is_int(get("id")) else None,
        "order_type": get("order_type") if _is_int(get("order_type")) else None,
        "amount": float(get("amount")) if _is_num(get("amount")) else None,
        "price": float(get("price")) if _is_num(get("price")) else None,
        "channel": o.get("channel") if o and isinstance(o.get("channel"), str) else None,
        "event": o.get("event") if o and isinstance(o.get("event"), str) else None,
        "event_time": event_time(dtext),
    }


_NUM = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _num_text(v):
    if _is_num(v):
        return repr(v) if isinstance(v, float) else str(v)
    if isinstance(v, str) and _NUM.fullmatch(v.strip(" \t\n\v\f\r")):
        return v.strip(" \t\n\v\f\r")
    return None


def _whole(v):
    t = _num_text(v)
    if t is None:
        return None
    if re.fullmatch(r"-?[0-9]+", t):
        n = int(t)
    else:
        f = float(t)
        if not math.isfinite(f) or f != math.floor(f):
            return None
        n = int(f)
    return n if -2**63 <= n < 2**63 else None


def _finite(v):
    t = _num_text(v)
    if t is None:
        return None
    f = float(t)
    return f if math.isfinite(f) else None


def strict(msg: dict) -> dict | None:
    """Accepted order fields of a text message, or None when rejected."""
    if msg["frame"] != "text":
        return None
    o = parse(msg["value"])
    d = o.get("data") if o else None
    if not isinstance(d, dict):
        return None
    vals = {"id": _whole(d.get("id")), "order_type": _whole(d.get("order_type")),
            "amount": _finite(d.get("amount")), "price": _finite(d.get("price"))}
    if any(v is None for v in vals.values()):
        return None
    vals["channel"] = o.get("channel") if isinstance(o.get("channel"), str) else None
    vals["event"] = o.get("event") if isinstance(o.get("event"), str) else None
    vals["datetime"] = d.get("datetime")
    return vals


def arrival_key(m: dict):
    return (m["timestamp"], m["partition"], m["offset"])


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


# --- landing lines ------------------------------------------------------------

def strict_int(s):
    if s is None:
        return None
    t = s.strip(" \t")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -2**31 <= n < 2**31 else None


def text_of(line: dict) -> str:
    v = line["value"]
    return v[:-1] if v.endswith("\r") else v


def is_data(line: dict) -> bool:
    return line["line_no"] != 1 and text_of(line) != ""


def csv_fields(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text), delimiter=",", quotechar='"', doublequote=True))
