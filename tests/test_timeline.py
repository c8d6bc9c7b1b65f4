"""Sessions and the price grid cut timelines into slices; they must equal a plain sequential pass."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from tradestream.operators.timeline import activity_sessions, last_price_grid

T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)


def _trades():
    """A hot symbol with dense trades and gaps on slice borders, a sparse one, and odd symbols."""
    rnd = random.Random(7)
    rows = []
    t = 0.0
    for _ in range(3000):
        t += rnd.choice([0.2, 1.5, 30.0, 299.0, 300.0, 301.0, 900.0])
        rows.append(("HOT", T0 + dt.timedelta(seconds=round(t, 3)), rnd.random() * 100, rnd.random()))
    for k in range(40):
        rows.append(("sparse", T0 + dt.timedelta(hours=k * 1.7, seconds=k), float(k), 1.0))
    rows.append(("hot ", T0 + dt.timedelta(minutes=59, seconds=59, microseconds=999999), 5.0, 0.0))
    rows.append(("edge", T0 + dt.timedelta(hours=1), 7.0, 1.0))
    rows.append(("edge", T0 - dt.timedelta(hours=5), 6.0, 1.0))
    return rows


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _sessions_by_scan(rows, gap):
    out = []
    by_symbol = {}
    for s, ts, _, v in rows:
        by_symbol.setdefault(s, []).append((ts, v))
    for s, items in by_symbol.items():
        items.sort()
        start, last, n, vol = None, None, 0, 0.0
        for ts, v in items:
            if last is None or (ts - last).total_seconds() > gap:
                if start is not None:
                    out.append((s, _naive(start), _naive(last), n, round(vol, 9)))
                start, n, vol = ts, 0, 0.0
            last = ts
            n += 1
            vol += v
        out.append((s, _naive(start), _naive(last), n, round(vol, 9)))
    return sorted(out)


def test_sessions_equal_sequential_scan(spark):
    rows = _trades()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (r.symbol, _naive(r.session_start), _naive(r.session_end), r.trades, round(r.total_volume, 9))
        for r in activity_sessions(df, gap_seconds=300, slice_seconds=60).collect()
    )
    assert [g[:4] for g in got] == [e[:4] for e in _sessions_by_scan(rows, 300)]


def test_price_grid_equals_scan(spark):
    rows = _trades()
    df = spark.createDataFrame(rows, SCHEMA)
    start, end = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=30)
    got = sorted(
        (r.symbol, r.grid_ts, r.last_trade_ts, r.last_price)
        for r in last_price_grid(df, start, end, 3600).collect()
    )
    want = []
    marks = [start + dt.timedelta(hours=h) for h in range(30)]
    for s in {r[0] for r in rows}:
        items = sorted((ts, p) for sym, ts, p, _ in rows if sym == s)
        for m in marks:
            before = [it for it in items if it[0] <= m]
            if before:
                want.append((s, m, before[-1][0], before[-1][1]))
    def norm(xs):
        return sorted((a, _naive(b), _naive(c), d) for a, b, c, d in xs)

    assert norm(got) == norm(want)
