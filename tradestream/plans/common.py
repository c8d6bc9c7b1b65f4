"""Shared inputs of the named jobs and their dashboard defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradestream.operators.store import distinct_writes, stored_trades
from tradestream.sources.tables import read_table

# Defaults the dashboards and live views use: the symbol and short name they
# show, the moment they are evaluated at, and the hourly price grid's span.
DEFAULT_SYMBOL = "VALDEX:QRVUSD"
DEFAULT_ALIAS = "QRV"
DEFAULT_AS_OF = "2025-06-05 00:00:00"
GRID_START = "2025-06-02 01:00:00"
GRID_END = "2025-06-05 00:00:00"

# SQL fragments for the reference statements: the write log without exact
# repeats, and the store's view of it (last write per key).
SQL_DISTINCT_WRITES = "(SELECT DISTINCT ON (uuid) * FROM trade_writes)"
SQL_STORED = (
    "(SELECT * FROM trade_writes QUALIFY row_number() OVER "
    "(PARTITION BY symbol, trade_ts ORDER BY batch_id DESC, write_seq DESC) = 1)"
)
SQL_AS_OF = "TIMESTAMPTZ '2025-06-05 00:00:00+00'"


def writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_writes")


def unique_writes(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The write log without exact repeats: ``uuid`` plus the named columns (all when none)."""
    return distinct_writes(writes(spark, root), columns or None)


def stored(spark: SparkSession, root: str) -> DataFrame:
    return stored_trades(writes(spark, root))


def means(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mean_writes")


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_messages")


def frames(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_frames")


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbol_catalogue")


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticker_requests")


def aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "symbol_aliases")
