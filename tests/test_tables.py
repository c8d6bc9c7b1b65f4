"""Table creation, versioned replacement and in-place merges."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tradestream.sources.catalog import create_tables
from tradestream.sources.tables import read_current, replace_table


def test_create_tables_keeps_rows_unless_reset(spark):
    db = "tradestream_test_db"
    create_tables(spark, db, location=tempfile.mkdtemp(prefix="db-"))
    spark.sql(f"INSERT INTO {db}.run_10_s_avg VALUES ('u1', TIMESTAMP '2025-06-02 00:00:10', 2.5, 'A')")
    create_tables(spark, db)
    assert spark.table(f"{db}.run_10_s_avg").count() == 1
    create_tables(spark, db, reset=True)
    assert spark.table(f"{db}.run_10_s_avg").count() == 0
    assert spark.table(f"{db}.trades").columns[-1] == "symbol"


def test_replace_table_switches_versions(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")
    replace_table(spark.range(3).withColumn("symbol", F.lit("A")), root, partition_by=["symbol"], sort_within=["id"])
    assert read_current(spark, root).count() == 3
    replace_table(spark.range(5).withColumn("symbol", F.lit("B")), root, partition_by=["symbol"])
    after = read_current(spark, root)
    assert after.count() == 5 and {r.symbol for r in after.collect()} == {"B"}


def _partition_files(path):
    out = {}
    for d in os.listdir(path):
        if d.startswith("symbol="):
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out
