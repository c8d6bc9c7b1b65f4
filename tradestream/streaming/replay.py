"""Batch equivalents of the windowed streaming means, for backfills and audits.

A windowed stream with a watermark drops a row of micro-batch ``b`` when its
window ended at or before the watermark after batch ``b - 1``, that is the
greatest event time seen in batches up to ``b - 1`` minus the delay.  Given
the micro-batch of every row (the write log records it), these functions
compute exactly what the live stream emits, without running one micro-batch
per batch: the per-batch maxima are a small table (one row per batch), and
their running maximum is joined back to the rows.  That per-batch table
grows with the time span covered (one row per 5-second batch, 17,280 a
day), not with the number of trades; its running maximum is taken per day
of batches and then across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestream.functions.columns import notional
from tradestream.functions.time import utc_floor

_MICROS = 1_000_000
# Rows that one micro-batch of a replayed write log takes, and the fewest micro-batches a log is cut into.
ROWS_PER_CHUNK = 250_000
LEAST_CHUNKS = 12


def _running_watermarks(per_batch: DataFrame, batch_col: str, delay_micros: int, group_size: int) -> DataFrame:
    """Watermark before and after each batch and after the last one, and the number of rows before the batch.

    A running maximum and sum over the batches, computed in two levels so
    that no single task orders every batch: within groups of ``group_size``
    consecutive batch ids, then across the (far fewer) groups.
    """
    delay = F.lit(delay_micros)
    grouped = per_batch.withColumn("_group", F.floor(F.col(batch_col) / F.lit(group_size)))
    in_group = Window.partitionBy("_group").orderBy(batch_col)
    earlier = in_group.rowsBetween(Window.unboundedPreceding, -1)
    grouped = grouped.select(
        batch_col,
        "_group",
        F.max("_batch_max").over(earlier).alias("_before_in_group"),
        F.max("_batch_max").over(in_group.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto_in_group"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before_in_group"),
    )
    groups = per_batch.groupBy(F.floor(F.col(batch_col) / F.lit(group_size)).alias("_group")).agg(
        F.max("_batch_max").alias("_group_max"), F.sum("_rows").alias("_group_rows")
    )
    across = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    carried = groups.select(
        "_group",
        F.max("_group_max").over(across).alias("_before_group"),
        F.max("_group_max").over(Window.partitionBy()).alias("_final"),
        F.coalesce(F.sum("_group_rows").over(across), F.lit(0)).alias("_rows_before_group"),
        F.sum("_group_rows").over(Window.partitionBy()).alias("_all_rows"),
    )
    joined = grouped.join(carried, "_group")
    before = F.greatest("_before_group", "_before_in_group")
    after = F.greatest("_before_group", "_upto_in_group")
    return joined.select(
        batch_col,
        (before - delay).alias("_watermark_before"),
        (after - delay).alias("_watermark_after"),
        (F.col("_final") - delay).alias("_final_watermark"),
        (F.col("_rows_before_group") + F.col("_rows_before_in_group")).alias("_rows_before"),
        "_all_rows",
    )


def _batch_marks(trades: DataFrame, batch_col: str, delay_seconds: int, group_size: int) -> DataFrame:
    per_batch = trades.groupBy(batch_col).agg(
        F.max(F.unix_micros("trade_ts")).alias("_batch_max"), F.count(F.lit(1)).alias("_rows")
    )
    return _running_watermarks(per_batch, batch_col, delay_seconds * _MICROS, group_size)


def accepted_rows(
    trades: DataFrame,
    batch_col: str = "batch_id",
    width_seconds: int = 10,
    delay_seconds: int = 10,
    group_size: int = 17280,
) -> DataFrame:
    """Rows the live stream keeps, each with its window start and the watermark it met.

    Adds ``window_start``, ``_watermark_after`` (the watermark after the
    row's own batch) and ``_final_watermark`` (after the last batch), and
    drops rows whose window ended at or before the
    watermark after the previous batch.
    """
    marks = _batch_marks(trades, batch_col, delay_seconds, group_size)
    start = utc_floor("trade_ts", width_seconds)
    window_end_micros = F.unix_micros(F.col("window_start")) + F.lit(width_seconds * _MICROS)
    return (
        trades.withColumn("window_start", start)
        .join(marks, batch_col)
        .filter(F.col("_watermark_before").isNull() | (window_end_micros > F.col("_watermark_before")))
        .drop("_watermark_before", "_rows_before", "_all_rows")
    )


def windowed_means_as_streamed(
    trades: DataFrame,
    batch_col: str = "batch_id",
    width_seconds: int = 10,
    delay_seconds: int = 10,
    output_mode: str = "update",
    group_size: int = 17280,
) -> DataFrame:
    """Final windowed means per symbol as a live stream with a watermark reports them.

    ``update``: the last value of every window that accepted a row.
    ``append``: only windows closed by the final watermark, each emitted once;
    windows still open after the last batch are absent.
    """
    kept = accepted_rows(trades, batch_col, width_seconds, delay_seconds, group_size)
    windows = kept.groupBy("symbol", "window_start").agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg(notional()).alias("avg_price_x_volume"),
        F.max("_final_watermark").alias("_final_watermark"),
    )
    out = windows.select(
        "symbol",
        "window_start",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(width_seconds))).alias("window_end"),
        "trades",
        "avg_price_x_volume",
        "_final_watermark",
    )
    if output_mode == "append":
        out = out.filter(F.unix_micros("window_end") <= F.col("_final_watermark"))
    elif output_mode != "update":
        raise ValueError(f"unsupported output mode {output_mode!r}")
    return out.drop("_final_watermark")


def exact_replay_chunks(
    trades: DataFrame,
    batch_col: str = "batch_id",
    width_seconds: int = 10,
    delay_seconds: int = 10,
    group_size: int = 17280,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    least_chunks: int = LEAST_CHUNKS,
) -> DataFrame:
    """Each row's replay chunk: rows that one live micro-batch may take together without changing any window.

    A chunk holds consecutive batches with about ``rows_per_chunk`` rows, or
    fewer where the log would make up less than ``least_chunks``.  Their
    number follows the volume, not the time span or the late rows.

    A micro-batch compares all its rows with the watermark from before its
    first batch, so it would take in a row that is late only against the
    earlier batches of its own chunk.  Such rows, and all others whose window
    ended at or before the watermark their batch met, therefore come with the
    next chunk.  The watermark never falls, so the stream drops them there,
    and a row that was in time stays in its chunk and is kept.
    """
    marks = _batch_marks(trades, batch_col, delay_seconds, group_size)
    size = F.least(F.lit(rows_per_chunk), F.ceil(F.col("_all_rows") / F.lit(least_chunks)))
    chunks = marks.select(batch_col, "_watermark_before", F.floor(F.col("_rows_before") / size).alias("_chunk_of_batch"))
    window_end = (F.floor(F.unix_micros("trade_ts") / F.lit(width_seconds * _MICROS)) + F.lit(1)) * F.lit(
        width_seconds * _MICROS
    )
    late = F.coalesce(window_end <= F.col("_watermark_before"), F.lit(False))
    return (
        trades.join(chunks, batch_col)
        .withColumn("_replay_chunk", F.col("_chunk_of_batch") + late.cast("long"))
        .drop("_watermark_before", "_chunk_of_batch")
    )
