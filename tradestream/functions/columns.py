"""Scalar column expressions shared by batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trade_time(t_ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond.

    ``timestamp_millis`` avoids the detour through a double, which loses a
    microsecond for some far-future values.
    """
    return F.timestamp_millis(_col(t_ms))


def notional(price: Column | str = "price", volume: Column | str = "volume") -> Column:
    """Trade value: price times volume, the quantity every mean is taken of."""
    return _col(price) * _col(volume)


def conditions_text(conditions: Column | str) -> Column:
    """A condition list as compact JSON text: ``["1",null,"12"]``; null stays null."""
    c = _col(conditions)
    return F.when(c.isNotNull(), F.to_json(c))


def stable_uuid(*parts: Column | str) -> Column:
    """A lower-case UUID-shaped id derived only from ``parts``.

    Replaying the same input gives the same ids, which makes re-run micro
    batches idempotent.  The digest is MD5 of the parts' JSON form, so
    different part tuples cannot be confused by separators.
    """
    h = F.md5(F.to_json(F.array(*[_col(p).cast("string") for p in parts])))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def symbol_bucket(symbol: Column | str = "symbol", buckets: int = 16) -> Column:
    """Hash bucket of a symbol, for partitioning tables by symbol with a bounded folder count."""
    return F.pmod(F.xxhash64(_col(symbol)), F.lit(buckets)).cast("int")


def with_id(df, keys: list[str] | None = None, name: str = "uuid"):
    """Add an id column: random v4 UUIDs, or, with ``keys``, ids derived from those columns.

    Derived ids give a replayed row the same id, which makes writes idempotent.
    """
    return df.withColumn(name, F.expr("uuid()") if not keys else stable_uuid(*keys))
