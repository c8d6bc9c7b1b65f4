"""Per-symbol sequences over time: activity sessions and a carried-forward price grid.

A sequential scan per symbol would put a hot symbol's whole history into
one task.  Both operators instead cut each symbol's timeline into fixed time
slices, work inside the slices in parallel, and stitch the slices together
through a small per-(symbol, slice) table whose size depends on the time
span, not on the number of trades.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradestream.functions.time import to_utc_timestamp_literal, utc_floor

_MICROS = 1_000_000


def activity_sessions(
    stored: DataFrame, gap_seconds: int = 300, slice_seconds: int = 60
) -> DataFrame:
    """Split each symbol's trades into sessions separated by gaps longer than ``gap_seconds``.

    A session starts at a symbol's first trade and at every trade more than
    the gap after the previous one.  Output: one row per session with its
    first and last trade time, trade count and total volume.

    Inside each (symbol, slice) a window pass cuts the rows into segments at
    every gap and at the slice's first row, and the segments are summed.
    The same gap rule then runs over the segments, ordered per symbol: a
    segment starts a session when it begins more than the gap after the
    previous segment ended.  Every segment begins at a slice start or after
    a gap, so a symbol has at most span / slice + span / gap segments,
    however many trades it has.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    rows = stored.select("symbol", "trade_ts", "volume").withColumn("_slice", utc_floor("trade_ts", slice_seconds))
    in_slice = Window.partitionBy("symbol", "_slice").orderBy("trade_ts")
    prev = F.lag("trade_ts").over(in_slice)
    cut = F.when(prev.isNull() | (F.col("trade_ts") > prev + gap), F.col("trade_ts"))
    rows = rows.withColumn("_segment", F.max(cut).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    segments = rows.groupBy("symbol", "_slice", "_segment").agg(
        F.max("trade_ts").alias("_last"),
        F.count(F.lit(1)).alias("_trades"),
        F.sum("volume").alias("_volume"),
    )
    per_symbol = Window.partitionBy("symbol").orderBy("_segment")
    prev_last = F.lag("_last").over(per_symbol)
    starts = F.when(prev_last.isNull() | (F.col("_segment") > prev_last + gap), F.col("_segment"))
    sessions = segments.withColumn(
        "session_start", F.max(starts).over(per_symbol.rowsBetween(Window.unboundedPreceding, 0))
    )
    return sessions.groupBy("symbol", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("_trades").alias("trades"),
        F.sum("_volume").alias("total_volume"),
    )


def _ceil_to(ts: Column, seconds: int) -> Column:
    step = seconds * _MICROS
    return F.timestamp_micros(-F.floor(-F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def last_price_grid(
    stored: DataFrame,
    start: str | _dt.datetime | Column,
    end: str | _dt.datetime | Column,
    step_seconds: int = 3600,
) -> DataFrame:
    """Last known price of each symbol at every grid mark from ``start`` to ``end``.

    Each trade belongs to the first mark at or after it; the last trade per
    (symbol, mark) is kept, and it stays the answer for every later mark up
    to the symbol's next traded mark.  Marks before a symbol's first trade
    give no row.  No symbol-by-mark cross product is built: each kept row
    expands only over the marks it covers.
    """
    grid_start = to_utc_timestamp_literal(start)
    grid_end = to_utc_timestamp_literal(end)
    step = F.make_dt_interval(secs=F.lit(step_seconds))
    per_mark = (
        stored.withColumn("_mark", _ceil_to(F.col("trade_ts"), step_seconds))
        .groupBy("symbol", "_mark")
        .agg(F.max("trade_ts").alias("last_trade_ts"), F.max_by("price", "trade_ts").alias("last_price"))
    )
    w = Window.partitionBy("symbol").orderBy("_mark")
    spans = per_mark.withColumn("_next", F.lead("_mark").over(w)).select(
        "symbol",
        "last_trade_ts",
        "last_price",
        F.greatest("_mark", grid_start).alias("_lo"),
        F.least(F.coalesce(F.col("_next") - step, grid_end), grid_end).alias("_hi"),
    )
    return spans.filter(F.col("_lo") <= F.col("_hi")).select(
        "symbol",
        F.explode(F.sequence("_lo", "_hi", step)).alias("grid_ts"),
        "last_trade_ts",
        "last_price",
    )
