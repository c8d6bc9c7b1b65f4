"""Reading landed Parquet tables and writing versioned or per-batch tables."""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The project's tables as they land in one folder, one Parquet file or folder each.
TRADE_TABLES = (
    "feed_frames",
    "trade_messages",
    "trade_writes",
    "mean_writes",
    "symbol_catalogue",
    "ticker_requests",
    "symbol_aliases",
)


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write one micro-batch to its own folder, replacing an earlier attempt.

    A replayed batch overwrites exactly the folder it wrote before, so the
    table never gains the batch twice.
    """
    path = posixpath.join(root, f"batch_id={int(batch_id)}")
    # The whole folder is replaced, also in sessions that overwrite single partitions by default.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches that :func:`write_batch` has finished writing under ``root``."""
    fs, folder = _hadoop_fs(spark, posixpath.join(root, "batch_id=*", "_SUCCESS"))
    found = fs.globStatus(folder) or []
    return [int(f.getPath().getParent().getName().split("=", 1)[1]) for f in found]


def replace_table(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``root`` and switch to it.

    Readers follow a one-line pointer file; the switch is a single rename of
    that file, so a reader sees either the old or the new version, never a
    half-written one.  Older versions stay in place for readers still using
    them.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    target = posixpath.join(root, "versions", version)
    out = df
    if partition_by:
        # Range partitioning on the partition columns plus the sort columns
        # splits a hot partition value over several tasks and files instead
        # of sending all of it to one writer.
        out = out.repartitionByRange(*partition_by, *(sort_within or []))
    if sort_within:
        out = out.sortWithinPartitions(*(partition_by or []), *sort_within)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)

    fs, pointer = _hadoop_fs(spark, posixpath.join(root, "CURRENT"))
    jvm = spark.sparkContext._jvm
    staged = jvm.org.apache.hadoop.fs.Path(posixpath.join(root, f".CURRENT-{version}"))
    stream = fs.create(staged, True)
    stream.write(bytearray(f"{version}\n{df.schema.json()}\n".encode()))
    stream.close()
    # Renaming over the old pointer is one step, so a crash leaves the old or the new version.
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(pointer.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    files.rename(staged, pointer, options)
    return target


def _pointer_lines(spark: SparkSession, root: str) -> list[str]:
    fs, pointer = _hadoop_fs(spark, posixpath.join(root, "CURRENT"))
    stream = fs.open(pointer)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = [reader.readLine(), reader.readLine()]
    reader.close()
    return lines


def current_version_path(spark: SparkSession, root: str) -> str:
    """Folder of the version the table's pointer names."""
    return posixpath.join(root, "versions", _pointer_lines(spark, root)[0].strip())


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table written by :func:`replace_table`, with the schema it was written with.

    The stated schema keeps partition values such as ``0700`` as text, and lets an empty table be read.
    """
    version, schema = _pointer_lines(spark, root)
    stated = T.StructType.fromJson(json.loads(schema))
    return spark.read.schema(stated).parquet(posixpath.join(root, "versions", version.strip())).select(*stated.names)
