"""The keyed trade store: write-log deduplication and last-write-wins per key.

The trade store keys rows by ``(symbol, trade_ts)``; a later write to a key
replaces the earlier one.  Its write log holds every write with its micro
batch and write sequence, and a retried batch may repeat rows exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STORE_KEY = ("symbol", "trade_ts")
WRITE_ORDER = ("batch_id", "write_seq")


def distinct_writes(writes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats of a write, keeping ``uuid`` and the named columns.

    Rows with the same ``uuid`` are whole-row copies, so a plain distinct over
    the uuid and any other columns keeps exactly one row per write.  Unlike
    ``dropDuplicates(["uuid"])``, which keeps the other columns through
    ``first()`` buffers and sorts on both sides of the shuffle, this runs as a
    hash aggregate with a map-side combine and reads only the named columns.
    """
    keep = ["uuid", *[c for c in (columns or writes.columns) if c != "uuid"]]
    return writes.select(*keep).distinct()


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order`` (last write wins).

    One hash shuffle on the key and a sort inside each partition.  Keys that
    include a timestamp cannot be hot, so the shuffle stays balanced.
    """
    order_cols = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def stored_trades(writes: DataFrame) -> DataFrame:
    """The trade table as the store holds it: per key, the greatest (batch_id, write_seq).

    Exact repeats share both values and collapse with the rest of the key.
    Filters on ``symbol`` or ``trade_ts`` may be applied before this call (or
    are pushed below it by the optimizer), since both are part of the key.
    """
    return last_per_key(writes, STORE_KEY, WRITE_ORDER)


def without_repeated_emissions(means: DataFrame, span_seconds: int = 30, slice_seconds: int = 3600) -> DataFrame:
    """The mean history without rows that a retried emission wrote again under a new id.

    A row is a repeat when the row before it of the same symbol and value, by
    time and then id, is at most ``span_seconds`` older; in a chain of repeats
    only the first row stays.  Time is cut into slices, each of which also
    sees the last ``span_seconds`` before it, so a value that never changes
    does not gather in one task.
    """
    micros = F.unix_micros("ingestion_ts")
    span, width = F.lit(span_seconds * 1_000_000), F.lit(slice_seconds * 1_000_000)
    own = F.floor(micros / width)
    seen_by = F.array_distinct(F.array(own, F.floor((micros + span) / width)))
    before = Window.partitionBy("symbol", "avg_price_x_volume", "_slice").orderBy("ingestion_ts", "uuid")
    gap = micros - F.lag(micros).over(before)
    return (
        means.withColumn("_slice", F.explode(seen_by))
        .withColumn("_repeat", F.coalesce(gap <= span, F.lit(False)))
        .filter((F.col("_slice") == own) & ~F.col("_repeat"))
        .select(*means.columns)
    )
