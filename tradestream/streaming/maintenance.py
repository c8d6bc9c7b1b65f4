"""A keyed trade table kept current by folding in newly written micro-batches.

The table lies under ``<root>/table``, partitioned by UTC trade date and a
hash bucket of the symbol, files sorted by symbol and trade time.  A fold
reads and rewrites only the (date, bucket) partitions that receive writes; all
others keep their files.

Each fold first writes its merged partitions to ``<root>/folds/batch_id=N``,
N being the last micro-batch it takes, and then puts them into the table.  The
newest such folder that is complete is also the record of what has been folded
in.  If a run dies while it puts partitions into the table, the next run puts
the same ones in again before it does anything else, so no batch is lost or
counted twice.  Run one fold of a table at a time.  Folds before the newest
are only kept as a history of changes and may be deleted.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestream.functions.columns import symbol_bucket
from tradestream.functions.time import utc_date
from tradestream.operators.store import STORE_KEY, WRITE_ORDER
from tradestream.schemas import TRADE_WRITE_SCHEMA
from tradestream.sources.tables import complete_batches, write_batch

SYMBOL_BUCKETS = 16
_PARTITION = ("trade_date", "symbol_bucket")
_PARTITION_FIELDS = [T.StructField("trade_date", T.DateType()), T.StructField("symbol_bucket", T.IntegerType())]
TABLE_SCHEMA = T.StructType([*TRADE_WRITE_SCHEMA.fields, *_PARTITION_FIELDS])
# A fold also says of each row whether its key was stored before, and whether the fold wrote it.
FOLD_SCHEMA = T.StructType(
    [
        *TRADE_WRITE_SCHEMA.fields,
        T.StructField("was_stored", T.BooleanType()),
        T.StructField("is_new", T.BooleanType()),
        *_PARTITION_FIELDS,
    ]
)


def _table(root: str) -> str:
    return posixpath.join(root, "table")


def _folds(root: str) -> str:
    return posixpath.join(root, "folds")


def read_maintained_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as it stands: one row per (symbol, trade_ts), with its partition columns."""
    return spark.read.schema(TABLE_SCHEMA).parquet(_table(root))


def read_fold(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The partitions that the fold up to ``batch_id`` rewrote, with what it did to each row."""
    return spark.read.schema(FOLD_SCHEMA).parquet(posixpath.join(_folds(root), f"batch_id={batch_id}"))


def _laid_out(df: DataFrame) -> DataFrame:
    """Rows in partition order; a range of keys, not a whole partition, goes to one task."""
    keys = (*_PARTITION, *STORE_KEY)
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _put_into_table(spark: SparkSession, root: str, batch_id: int) -> None:
    merged = read_fold(spark, root, batch_id).select(*TABLE_SCHEMA.names)
    (
        _laid_out(merged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*_PARTITION)
        .parquet(_table(root))
    )


def _same_partition(touched: list) -> Column:
    """Rows of the given (date, bucket) partitions; plain comparisons, so that the scan skips the others."""
    buckets: dict = {}
    for row in touched:
        buckets.setdefault(row.trade_date, []).append(row.symbol_bucket)
    found = F.lit(False)
    for date, of_date in buckets.items():
        same_date = F.col("trade_date").isNull() if date is None else F.col("trade_date") == F.lit(date)
        found = found | (same_date & F.col("symbol_bucket").isin(of_date))
    return found


def fold_new_batches(spark: SparkSession, writes: DataFrame, root: str, last_batch: int | None = None) -> int | None:
    """Fold every micro-batch not yet in the table at ``root`` into it, up to ``last_batch`` if given.

    Per (symbol, trade_ts) the write with the greatest (batch_id, write_seq)
    stays; exact repeats count once.  Returns the last batch folded in by this
    run, or None when there was nothing new, in which case no file changes.
    """
    folded = complete_batches(spark, _folds(root))
    if not folded:
        # An empty fold lays the table out, so that it can be read before it holds a row.
        write_batch(spark.createDataFrame([], FOLD_SCHEMA), _folds(root), -1, list(_PARTITION))
        folded = [-1]
    done = max(folded)
    _finish_fold(spark, root, done)

    new = writes.filter(F.col("batch_id") > done)
    if last_batch is not None:
        new = new.filter(F.col("batch_id") <= last_batch)
    newest = new.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    new = new.filter(F.col("batch_id") <= newest).select(
        *TRADE_WRITE_SCHEMA.names,
        utc_date("trade_ts").alias("trade_date"),
        symbol_bucket("symbol", SYMBOL_BUCKETS).alias("symbol_bucket"),
        F.lit(True).alias("is_new"),
    )
    # At most one row per calendar day and bucket, however many trades there are.
    touched = new.select(*_PARTITION).distinct().collect()
    stored = read_maintained_table(spark, root).filter(_same_partition(touched)).withColumn("is_new", F.lit(False))
    key = Window.partitionBy(*_PARTITION, *STORE_KEY)
    last_first = key.orderBy(*[F.col(c).desc() for c in WRITE_ORDER])
    merged = (
        stored.unionByName(new)
        .withColumn("was_stored", F.max(~F.col("is_new")).over(key))
        .withColumn("_rank", F.row_number().over(last_first))
        .filter("_rank = 1")
        .select(*FOLD_SCHEMA.names)
    )
    write_batch(_laid_out(merged), _folds(root), newest, list(_PARTITION))
    _finish_fold(spark, root, newest)
    return newest


def _finish_fold(spark: SparkSession, root: str, batch_id: int) -> None:
    """Put a fold's partitions into the table unless that was done, and note that it was."""
    done = posixpath.join(root, "done")
    if batch_id not in complete_batches(spark, done):
        _put_into_table(spark, root, batch_id)
        write_batch(spark.range(0), done, batch_id)


def table_changes(table: DataFrame, fold: DataFrame) -> DataFrame:
    """Rows before and after a fold, keys it added and keys it replaced, per symbol and trade date."""
    keys = ["symbol", "trade_date"]
    new = F.col("is_new")
    changed = fold.filter(new).groupBy(*keys).agg(
        F.count_if(~F.col("was_stored")).alias("inserted"), F.count_if("was_stored").alias("replaced")
    )
    after = table.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.sum("volume").alias("volume_after"),
        F.lit(0).cast("long").alias("inserted"),
        F.lit(0).cast("long").alias("replaced"),
    )
    # Both sides are small sums per symbol and day; adding them up treats null keys like any other.
    total = after.unionByName(changed, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("inserted", "replaced", "rows_after", "volume_after")]
    )
    return total.select(
        *keys,
        (F.col("rows_after") - F.col("inserted")).alias("rows_before"),
        "inserted",
        "replaced",
        "rows_after",
        "volume_after",
    )
