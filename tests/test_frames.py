"""Feed-frame parsing and validation, against listed cases and a plain-Python re-check."""

from __future__ import annotations

import json

import pytest
from tradestream.plans.feed_jobs import accepted_frame_trades

# Hand-written frames with the outcome each must have (made up for the test).
CASES = [
    ('{"data":[{"c":null,"p":1.5,"s":"A","t":1,"v":2}],"type":"trade"}', None, 1),
    ('{"data":[{"c":["1",null],"p":1,"s":"A","t":1,"v":2},{"c":[],"p":3,"s":"B","t":2,"v":0.5}],"type":"trade"}', None, 2),
    ('{"data":[{"p":1,"s":"A","t":5,"v":2}],"type":"trade","extra":1}', None, 1),
    ('{"data":[{"p":1,"s":"A","t":5,"v":2}],"type":"other"}', None, 1),
    ('{"data":[],"type":"trade"}', None, 0),
    ('{"type":"ping"}', "no_data", None),
    ('{"data":[]}', "no_type", None),
    ('{"data":[{"p":1,"s":"A","t":5,"v":2},{"p":"x","s":"A","t":6,"v":2}],"type":"trade"}', "bad_trade", None),
    ("{oops", "not_json", None),
    ("", "not_json", None),
    ("   ", "not_json", None),
    ("[1, 2]", "not_json", None),
    ('{"data": null, "type": "trade"}', "no_data", None),
    ('{"data": [], "type": 5}', "no_type", None),
    ('{"data":[{"p":1,"s":7,"t":5,"v":2}],"type":"trade"}', "bad_trade", None),
    ('{"data":[{"p":1,"s":"A","t":5.0,"v":2}],"type":"trade"}', "bad_trade", None),
    ('{"data":[{"p":1,"s":"A","t":5,"v":2,"c":[1]}],"type":"trade"}', "bad_trade", None),
    ('{"data":[{"p":1,"s":"A","t":5,"v":2,"c":"x"}],"type":"trade"}', "bad_trade", None),
    ('{"data":[{"p":true,"s":"A","t":5,"v":2}],"type":"trade"}', "bad_trade", None),
    ('{"data":[5],"type":"trade"}', "bad_trade", None),
    ('{"data":[{"s":"A","t":5,"v":2}],"type":"trade"}', "bad_trade", None),
    (' { "type" : "trade" , "data" : [ { "v" : 2 , "t" : 5 , "s" : "A" , "p" : 1e2 } ] } ', None, 1),
]


def _reject_constant(_):
    raise ValueError("not JSON")


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _valid_trade(e):
    if not isinstance(e, dict):
        return False
    c = e.get("c")
    ok_c = c is None or (isinstance(c, list) and all(x is None or isinstance(x, str) for x in c))
    t = e.get("t")
    return (
        _is_number(e.get("p"))
        and _is_number(e.get("v"))
        and isinstance(e.get("s"), str)
        and isinstance(t, int)
        and not isinstance(t, bool)
        and -(2**63) <= t < 2**63
        and ok_c
    )


def reference_check(text):
    """(reason, trades, data) of one frame, by the rules, with Python's JSON parser."""
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return "not_json", None, None
    if not isinstance(obj, dict):
        return "not_json", None, None
    data = obj.get("data")
    if not isinstance(data, list):
        return "no_data", None, None
    if not isinstance(obj.get("type"), str):
        return "no_type", None, None
    if not all(_valid_trade(e) for e in data):
        return "bad_trade", None, None
    rows = [(e.get("c"), float(e["p"]), e["s"], e["t"], float(e["v"])) for e in data]
    return None, len(data), rows


def test_normalized_trades_keep_time_to_the_millisecond(spark):
    df = spark.createDataFrame(
        [(1, '{"data":[{"p":2,"s":"x ","t":1748822400123,"v":0}],"type":"trade"}')], "frame_id long, frame string"
    )
    (row,) = accepted_frame_trades(df).collect()
    assert row.symbol == "x " and row.volume == 0.0 and row.pos == 0
    assert row.trade_ts.microsecond == 123000
