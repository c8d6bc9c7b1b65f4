"""The maintained trade table: what a fold rewrites, repeats and recovers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of_spark
from tradestream.operators.store import stored_trades
from tradestream.schemas import TRADE_WRITE_SCHEMA
from tradestream.sources.tables import read_table
from tradestream.streaming import maintenance
from tradestream.streaming.maintenance import fold_new_batches, read_fold, read_maintained_table, table_changes


def _writes(spark, rows):
    """Write-log rows from (symbol, time, price, batch, sequence)."""
    df = spark.createDataFrame(rows, "symbol string, ts string, price double, batch_id long, write_seq long")
    return df.select(
        F.concat_ws("-", "batch_id", "write_seq").alias("uuid"),
        "symbol",
        F.to_timestamp("ts").alias("trade_ts"),
        F.to_timestamp("ts").alias("ingestion_ts"),
        "price",
        F.lit(1.0).alias("volume"),
        F.lit(None).cast("array<string>").alias("trade_conditions"),
        F.lit("trade").alias("type"),
        "batch_id",
        "write_seq",
    )


FIRST = [
    ("A", "2025-06-02 10:00:00", 1.0, 1, 1),
    ("", "2025-06-02 10:00:00", 2.0, 1, 2),
    ("0700", "2025-06-03 10:00:00", 3.0, 2, 3),
]
LATER = [
    ("0700", "2025-06-03 10:00:00", 4.0, 3, 4),
    ("0700", "2025-06-03 10:00:00", 4.0, 3, 4),
    ("0700", "2025-06-03 11:00:00", 5.0, 3, 5),
    ("A", "2025-06-04 10:00:00", 6.0, 3, 6),
]


def _files(root):
    return {
        os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
        for folder, _, files in os.walk(os.path.join(root, "table"))
        for f in files
        if f.endswith(".parquet")
    }


def _prices(spark, root):
    return sorted((r.symbol, r.trade_ts.day, r.trade_ts.hour, r.price) for r in read_maintained_table(spark, root).collect())


def test_fold_rewrites_only_days_with_new_writes_and_a_second_run_nothing(spark, tmp_path):
    root = str(tmp_path)
    assert fold_new_batches(spark, _writes(spark, FIRST), root) == 2
    before = _files(root)
    assert fold_new_batches(spark, _writes(spark, FIRST + LATER), root) == 3
    after = _files(root)
    first_day = {f: t for f, t in before.items() if "trade_date=2025-06-02" in f}
    assert first_day and all(after[f] == t for f, t in first_day.items())
    hour = _writes(spark, FIRST).first().trade_ts.hour
    assert _prices(spark, root) == [
        ("", 2, hour, 2.0), ("0700", 3, hour, 4.0), ("0700", 3, hour + 1, 5.0), ("A", 2, hour, 1.0), ("A", 4, hour, 6.0)
    ]
    changes = table_changes(read_maintained_table(spark, root), read_fold(spark, root, 3))
    got = {(r.symbol, r.trade_date.day): (r.rows_before, r.inserted, r.replaced, r.rows_after) for r in changes.collect()}
    assert got == {("", 2): (1, 0, 0, 1), ("A", 2): (1, 0, 0, 1), ("0700", 3): (1, 1, 1, 2), ("A", 4): (0, 1, 0, 1)}
    assert fold_new_batches(spark, _writes(spark, FIRST + LATER), root) is None
    assert _files(root) == after


def test_fold_that_stopped_before_the_table_was_written_is_finished_by_the_next_run(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    fold_new_batches(spark, _writes(spark, FIRST), root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(maintenance, "_put_into_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            fold_new_batches(spark, _writes(spark, FIRST + LATER), root)
    assert len(_prices(spark, root)) == 3
    assert fold_new_batches(spark, _writes(spark, FIRST + LATER), root) is None
    assert len(_prices(spark, root)) == 5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_maintained_table_equals_the_compacted_write_log(spark, tmp_path, scale):
    writes = read_table(spark, data_root(scale), "trade_writes")
    for last in (10000, 30000, None):
        fold_new_batches(spark, writes, str(tmp_path), last)
    columns = TRADE_WRITE_SCHEMA.names
    assert rows_of_spark(read_maintained_table(spark, str(tmp_path)).select(*columns)) == rows_of_spark(
        stored_trades(writes).select(*columns)
    )


def test_no_writes_give_an_empty_table(spark, tmp_path):
    assert fold_new_batches(spark, _writes(spark, FIRST).limit(0), str(tmp_path)) is None
    assert read_maintained_table(spark, str(tmp_path)).collect() == []
