"""Streaming jobs: micro-batch semantics on hand-built batches, and whole-log runs against batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of_spark
from tradestream.plans import feed_jobs, log_jobs, stream_jobs
from tradestream.schemas import TRADE_WRITE_SCHEMA
from tradestream.streaming import jobs
from tradestream.streaming.replay import windowed_means_as_streamed

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Four micro-batches: (batch, symbol, seconds after T0, price, volume); the
# last row is late.
SCENARIO = [
    (0, "A", 0, 10.0, 1.0), (0, "A", 1, 20.0, 2.0), (0, "B", 2, 5.0, 4.0),
    (1, "A", 60, 30.0, 1.0),
    (2, "B", 61, 10.0, 1.0),
    (3, "A", 3, 100.0, 1.0),
]


def _scenario_writes(spark):
    rows = [
        (f"u{i}", s, T0 + dt.timedelta(seconds=sec), T0 + dt.timedelta(seconds=100 + b), p, v, None, "trade", b, i)
        for i, (b, s, sec, p, v) in enumerate(SCENARIO)
    ]
    return spark.createDataFrame(rows, TRADE_WRITE_SCHEMA)


def _secs(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int((ts - T0).total_seconds())


def _without(df, *cols):
    return rows_of_spark(df.drop(*cols))


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trade_branch_equals_batch_last_write(spark, scale):
    folder = data_root(scale)
    streamed = stream_jobs.message_log_to_trade_table_job(spark, folder)
    batch = log_jobs.latest_per_key_job(spark, folder)
    cols = ["symbol", "trade_ts", "price", "volume", "trade_conditions", "type"]
    assert rows_of_spark(streamed.select(*cols)) == rows_of_spark(batch.select(*cols))
    assert streamed.select("uuid").distinct().count() == streamed.count()


def test_trade_branch_restart_with_replayed_batch(spark, small):
    restarted = stream_jobs.trade_stream_restart_job(spark, small)
    straight = stream_jobs.message_log_to_trade_table_job(spark, small)
    assert _without(restarted, "ingestion_ts") == _without(straight, "ingestion_ts")


def test_mean_branch_survives_restart(spark, small):
    from tradestream.operators.aggregates import running_average
    from tradestream.operators.trades import message_trades
    from tradestream.plans import common

    expected = running_average(message_trades(common.messages(spark, small)))
    for job in (stream_jobs.message_log_to_mean_history_job, stream_jobs.mean_stream_restart_job):
        got = {r.symbol: (r.trades, r.avg_price_x_volume) for r in job(spark, small).collect()}
        want = {r.symbol: (r.trades, r.avg_price_x_volume) for r in expected.collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k][0] == want[k][0] and got[k][1] == pytest.approx(want[k][1], rel=1e-12)


def test_processor_run_stored_never_exceeds_decoded(spark, small):
    rows = stream_jobs.stream_processor_run_job(spark, small).collect()
    assert rows and all(r.stored_trades <= r.trades for r in rows)
    assert sum(r.trades for r in rows) > sum(r.stored_trades for r in rows)


def test_history_has_one_row_per_symbol_and_trigger(spark, small):
    hist = stream_jobs.stream_rate_limited_history_job(spark, small)
    assert hist.groupBy("symbol", "batch_id").count().filter("count > 1").count() == 0


def test_running_average_stream_equals_batch(spark, small, duck):
    got = {r.symbol: (r.trades, r.last_batch_id) for r in stream_jobs.stream_running_average_job(spark, small).collect()}
    w = spark.read.parquet(os.path.join(small, "trade_writes.parquet")).dropDuplicates(["uuid"])
    want = {r.symbol: (r.n, r.b) for r in w.groupBy("symbol").agg(F.count("*").alias("n"), F.max("batch_id").alias("b")).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_frame_intake_equals_batch_normalization(spark, scale):
    folder = data_root(scale)
    streamed = stream_jobs.frames_stream_to_trades_job(spark, folder)
    assert rows_of_spark(streamed) == rows_of_spark(feed_jobs.normalize_trades_job(spark, folder))


def test_producer_messages_decode_to_parsed_frames(spark, small):
    from tradestream.operators.trades import decode_messages

    log = stream_jobs.frames_to_message_log_job(spark, small)
    decoded = decode_messages(log.withColumn("topic_partition", F.lit(0)).withColumn("msg_offset", F.col("frame_id")))
    assert decoded.filter(~F.col("ok")).count() == 0
    parsed = feed_jobs.validate_frames_job(spark, small).filter("accepted")
    assert log.count() == parsed.count() == log.select("frame_id").distinct().count()


def _frame_rows(items):
    # Feed frames made up for the test: (chunk, frame_id, seconds after T0, text).
    return [(chunk, fid, T0 + dt.timedelta(seconds=sec), text) for chunk, fid, sec, text in items]


FRAME_A = '{"data":[{"p":1,"s":"A","t":1,"v":2},{"p":2,"s":"A","t":2,"v":1}],"type":"trade"}'
FRAME_B = '{"data":[{"p":3,"s":"B","t":3,"v":1}],"type":"trade"}'


@pytest.mark.parametrize("mode", ["update", "append"])
def test_live_windowed_stream_on_real_batches_equals_replay(spark, small, mode):
    from tradestream.plans import common

    writes = common.unique_writes(spark, small)
    live = jobs.run_windowed_mean_replay(spark, writes, tempfile.mkdtemp(prefix="live-windows-"), mode)
    replay = windowed_means_as_streamed(writes, output_mode=mode)
    assert rows_of_spark(live) == rows_of_spark(replay)


@pytest.mark.parametrize("mode", ["update", "append"])
def test_windowed_replay_runs_few_micro_batches_however_many_rows_are_late(spark, mode):
    # Made-up writes: each batch is ten seconds on, and its second row is late by just over the allowed delay.
    rows = []
    for b in range(400):
        for k, sec in enumerate((10 * b, 10 * b - 35, 10 * b - 12)):
            ts = T0 + dt.timedelta(seconds=sec)
            rows.append((f"u{b}-{k}", "AB"[b % 2], ts, ts, 1.0 + b, 1.0 + k, None, "trade", b, k))
    writes = spark.createDataFrame(rows, TRADE_WRITE_SCHEMA)
    work = tempfile.mkdtemp(prefix="late-windows-")
    live = jobs.run_windowed_mean_replay(spark, writes, work, mode)
    assert rows_of_spark(live) == rows_of_spark(windowed_means_as_streamed(writes, output_mode=mode))
    assert len(os.listdir(os.path.join(work, "out", "_checkpoint", "offsets"))) < 60


def _landed_halves(spark, folder, work):
    from tradestream.plans import common

    messages = common.messages(spark, folder)
    middle = messages.agg(((F.min("msg_offset") + F.max("msg_offset")) / 2).cast("long")).first()[0]
    return messages.filter(F.col("msg_offset") <= middle), messages.filter(F.col("msg_offset") > middle)


def _scattered(files=3):
    """Chunk id that deals rows over files regardless of time, so copies also land in different files."""
    return F.pmod(F.monotonically_increasing_id(), F.lit(files))
