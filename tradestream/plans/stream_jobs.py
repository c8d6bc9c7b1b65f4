"""Streaming jobs run end to end over landed tables replayed as file streams.

Each job lays its input table out as ordered files (see
``streaming.sources.land_for_replay``), runs the live streaming query over
them with ``availableNow`` (which keeps the per-trigger rate limit and stops
once the input is drained), and returns the tables the query wrote.  Every
run works in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.operators.aggregates import corrected_windows, window_corrections, windowed_average
from tradestream.operators.store import last_per_key
from tradestream.operators.symbols import invalid_tickers, subscribed_symbols
from tradestream.plans import common as c
from tradestream.schemas import FRAME_SCHEMA, MESSAGE_SCHEMA, TRADE_WRITE_SCHEMA
from tradestream.session import new_work_dir
from tradestream.sources.frames import distinct_frames, frame_checks
from tradestream.sources.tables import read_current, replace_table
from tradestream.streaming import jobs
from tradestream.streaming.publishing import append_in_order, subscribed_messages
from tradestream.streaming.sources import files_per_chunk, land_for_replay, message_chunk, read_replay, time_chunk
from tradestream.streaming.tables import read_trade_table

DRAIN = {"availableNow": True}
# How far the windowed stream's watermark trails the newest trade.
WATERMARK_SECONDS = 10
# Write-log columns the windowed means read.
_WINDOW_COLUMNS = ("symbol", "trade_ts", "price", "volume", "batch_id")
# Records per replayed micro-batch of the message log: the live job's cap.
MAX_RECORDS_PER_BATCH = 1000
# Frames replayed per micro-batch: twelve hours of arrivals.
FRAME_CHUNK_SECONDS = 12 * 3600
# Trade writes replayed per micro-batch: six hours of 5-second batches.
WRITE_BATCHES_PER_CHUNK = 6 * 720


def _land_messages(spark: SparkSession, root: str, work: str) -> str:
    src = posixpath.join(work, "source")
    land_for_replay(c.messages(spark, root), src, message_chunk(MAX_RECORDS_PER_BATCH))
    return src


def message_log_to_trade_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade branch over the whole log: the final keyed trade table."""
    work = new_work_dir(spark, "trade_branch")
    src = _land_messages(spark, root, work)
    out = jobs.Outputs(posixpath.join(work, "out"))
    q = jobs.start_trade_branch(read_replay(spark, src, MESSAGE_SCHEMA), out, DRAIN)
    jobs.await_all(spark, [q])
    return read_trade_table(spark, out.path("trades"))


def message_log_to_mean_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean branch over the whole log: the final running mean per symbol."""
    work = new_work_dir(spark, "mean_branch")
    src = _land_messages(spark, root, work)
    out = jobs.Outputs(posixpath.join(work, "out"))
    q = jobs.start_mean_branch(read_replay(spark, src, MESSAGE_SCHEMA), out, DRAIN)
    jobs.await_all(spark, [q])
    return jobs.latest_means(jobs.read_mean_history(spark, out))


def stream_rate_limited_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The mean history as the live job appends it, at most 1000 log records per micro-batch."""
    work = new_work_dir(spark, "mean_history")
    src = _land_messages(spark, root, work)
    out = jobs.Outputs(posixpath.join(work, "out"))
    q = jobs.start_mean_branch(read_replay(spark, src, MESSAGE_SCHEMA), out, DRAIN)
    jobs.await_all(spark, [q])
    return jobs.read_mean_history(spark, out).select(
        "uuid", "ingestion_ts", "avg_price_x_volume", "symbol", "trades", "batch_id"
    )


def stream_processor_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Both branches on one log with separate checkpoints; stored rows against decoded trades per symbol."""
    work = new_work_dir(spark, "processor")
    src = _land_messages(spark, root, work)
    out = posixpath.join(work, "out")
    queries = jobs.run_pipeline(
        read_replay(spark, src, MESSAGE_SCHEMA), read_replay(spark, src, MESSAGE_SCHEMA), out, DRAIN, DRAIN
    )
    jobs.await_all(spark, list(queries))
    trade_out = jobs.Outputs(posixpath.join(out, "trades"))
    mean_out = jobs.Outputs(posixpath.join(out, "means"))
    stored = read_trade_table(spark, trade_out.path("trades")).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("stored_trades")
    )
    means = jobs.latest_means(jobs.read_mean_history(spark, mean_out))
    return stored.join(means, "symbol", "full_outer").select(
        "symbol",
        F.coalesce("stored_trades", F.lit(0)).cast("long").alias("stored_trades"),
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        "avg_price_x_volume",
    )


def _split_landing(spark: SparkSession, root: str, work: str) -> tuple[str, DataFrame, DataFrame]:
    """The log split at its middle offset into a first and a second part, and the stream folder."""
    messages = c.messages(spark, root)
    middle = messages.agg(((F.min("msg_offset") + F.max("msg_offset")) / 2).cast("long")).first()[0]
    first = messages.filter(F.col("msg_offset") <= F.lit(middle))
    second = messages.filter(F.col("msg_offset") > F.lit(middle))
    return posixpath.join(work, "source"), first, second


def rerun_last_batch_on_restart(spark: SparkSession, checkpoint: str) -> None:
    """Forget that the last micro-batch finished, so the restarted query runs it again."""
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(posixpath.join(checkpoint, "commits"))
    fs = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(commits):
        return
    ids = [int(s.getPath().getName()) for s in fs.listStatus(commits) if s.getPath().getName().isdigit()]
    if ids:
        fs.delete(jvm.org.apache.hadoop.fs.Path(posixpath.join(checkpoint, "commits", str(max(ids)))), False)


def trade_stream_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade branch stopped midway, its last micro-batch replayed, then restarted from the checkpoint."""
    work = new_work_dir(spark, "trade_restart")
    src, first, second = _split_landing(spark, root, work)
    out = jobs.Outputs(posixpath.join(work, "out"))
    land_for_replay(first, src, message_chunk(MAX_RECORDS_PER_BATCH))
    jobs.await_all(spark, [jobs.start_trade_branch(read_replay(spark, src, MESSAGE_SCHEMA), out, DRAIN)])
    rerun_last_batch_on_restart(spark, out.checkpoint)
    land_for_replay(second, src, message_chunk(MAX_RECORDS_PER_BATCH))
    jobs.await_all(spark, [jobs.start_trade_branch(read_replay(spark, src, MESSAGE_SCHEMA), out, DRAIN)])
    return read_trade_table(spark, out.path("trades"))


def mean_stream_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean branch stopped midway and restarted from its checkpoint with its state."""
    work = new_work_dir(spark, "mean_restart")
    src, first, second = _split_landing(spark, root, work)
    out = jobs.Outputs(posixpath.join(work, "out"))
    land_for_replay(first, src, message_chunk(MAX_RECORDS_PER_BATCH))
    jobs.await_all(spark, [jobs.start_mean_branch(read_replay(spark, src, MESSAGE_SCHEMA), out, DRAIN)])
    land_for_replay(second, src, message_chunk(MAX_RECORDS_PER_BATCH))
    jobs.await_all(spark, [jobs.start_mean_branch(read_replay(spark, src, MESSAGE_SCHEMA), out, DRAIN)])
    return jobs.latest_means(jobs.read_mean_history(spark, out))


def stream_running_average_job(spark: SparkSession, root: str) -> DataFrame:
    """Streaming running mean over the write log replayed in batch order; the last emission per symbol."""
    work = new_work_dir(spark, "running_average")
    src = posixpath.join(work, "source")
    writes = c.writes(spark, root)
    files = land_for_replay(writes, src, F.floor(F.col("batch_id") / WRITE_BATCHES_PER_CHUNK), spread_by="uuid")
    out = jobs.Outputs(posixpath.join(work, "out"))
    q = jobs.start_running_average(read_replay(spark, src, TRADE_WRITE_SCHEMA, files_per_chunk(files)), out, DRAIN)
    jobs.await_all(spark, [q])
    emissions = spark.read.parquet(out.path("emissions"))
    return last_per_key(emissions, ("symbol",), ("batch_id",)).select(
        "symbol", "trades", "avg_price_x_volume", "last_batch_id"
    )


def _live_windows(spark: SparkSession, root: str, mode: str) -> DataFrame:
    """The windowed stream run over the write log, exact repeats taken once."""
    work = new_work_dir(spark, f"windowed_mean_{mode}")
    return jobs.run_windowed_mean_replay(spark, c.unique_writes(spark, root, *_WINDOW_COLUMNS), work, mode)


def stream_windowed_average_update_job(spark: SparkSession, root: str) -> DataFrame:
    """10-second windowed means as the live stream last reports them in update mode, late trades dropped."""
    return _live_windows(spark, root, "update")


def stream_windowed_average_append_job(spark: SparkSession, root: str) -> DataFrame:
    """10-second windowed means as the live stream emits them in append mode, each window once when it closes."""
    return _live_windows(spark, root, "append")


def windowed_mean_correction_job(spark: SparkSession, root: str) -> DataFrame:
    """Closed live windows that missed late trades, corrected in the stored windows; returns the corrections.

    The stream writes its windows as it emits them.  Windows still open when
    it ends are left alone.
    """
    live = _live_windows(spark, root, "append")
    trades = c.unique_writes(spark, root, *_WINDOW_COLUMNS)
    newest = trades.agg(F.max(F.unix_micros("trade_ts"))).first()[0]
    closed = F.unix_micros("window_end") <= F.lit(newest).cast("long") - F.lit(WATERMARK_SECONDS * 1_000_000)
    work = new_work_dir(spark, "corrected_windows")
    corrections = posixpath.join(work, "corrections")
    replace_table(window_corrections(live, windowed_average(trades, 10).filter(closed)), corrections)
    found = read_current(spark, corrections)
    replace_table(corrected_windows(live, found), posixpath.join(work, "windows"))
    return found


def _frame_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The landed frames as a stream, about one time block per micro-batch."""
    src = posixpath.join(work, "source")
    blocks = time_chunk("received_at", FRAME_CHUNK_SECONDS)
    files = land_for_replay(c.frames(spark, root), src, blocks, spread_by="frame_id")
    return read_replay(spark, src, FRAME_SCHEMA, files_per_chunk(files))


def frames_stream_to_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Streaming frame intake: the final trade table, rejects quarantined, re-deliveries taken once."""
    work = new_work_dir(spark, "frame_intake")
    frames = _frame_stream(spark, root, work)
    out = jobs.Outputs(posixpath.join(work, "out"))
    q = jobs.start_frame_intake(frames, out, trigger=DRAIN)
    jobs.await_all(spark, [q])
    return spark.read.parquet(out.path("trades")).select(
        "frame_id", "pos", "symbol", "trade_ts", "price", "volume", "trade_conditions", "type"
    )


def frames_to_message_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Producer: accepted frames appended to the message log as binary envelopes."""
    work = new_work_dir(spark, "producer")
    frames = _frame_stream(spark, root, work)
    out = jobs.Outputs(posixpath.join(work, "out"))
    q = jobs.start_producer(frames, out, trigger=DRAIN)
    jobs.await_all(spark, [q])
    return spark.read.parquet(out.path("messages")).select("frame_id", "value")


def feed_to_store_run_job(
    spark: SparkSession, root: str, records_per_batch: int = MAX_RECORDS_PER_BATCH
) -> DataFrame:
    """The whole system on the landed frames: the final trade table, each symbol's final running mean beside it.

    Rejected frames are stored with their reason and invalid tickers with
    their request counts.  Accepted frames are published in order of arrival
    and both branches consume that log.
    """
    work = new_work_dir(spark, "whole_system")
    requests, catalogue = c.requests(spark, root), c.catalogue(spark, root)
    replace_table(invalid_tickers(requests, catalogue), posixpath.join(work, "invalid_tickers"))
    checked = frame_checks(distinct_frames(c.frames(spark, root))).persist()
    rejected = checked.filter(F.col("reject_reason").isNotNull()).select("frame_id", "received_at", "reject_reason")
    replace_table(rejected, posixpath.join(work, "quarantine"))

    symbols = [r.symbol for r in subscribed_symbols(requests, catalogue).collect()]
    messages = subscribed_messages(checked.filter(F.col("reject_reason").isNull()), symbols)
    log = append_in_order(messages, ["received_at", "frame_id"], posixpath.join(work, "published"))
    src = posixpath.join(work, "source")
    land_for_replay(log, src, message_chunk(records_per_batch))
    checked.unpersist()

    out = posixpath.join(work, "out")
    streams = [read_replay(spark, src, MESSAGE_SCHEMA) for _ in range(2)]
    jobs.await_all(spark, list(jobs.run_pipeline(*streams, out, DRAIN, DRAIN)))
    trades = read_trade_table(spark, jobs.Outputs(posixpath.join(out, "trades")).path("trades"))
    history = jobs.read_mean_history(spark, jobs.Outputs(posixpath.join(out, "means")))
    means = jobs.latest_means(history).select("symbol", "avg_price_x_volume")
    return trades.join(means, "symbol").select(
        "symbol", "trade_ts", "ingestion_ts", "price", "trade_conditions", "type", "uuid", "volume", "avg_price_x_volume"
    )


# A row of micro-batch b is dropped when its 10-second window ended at or
# before the watermark after batch b - 1 (greatest trade time so far minus 10 s).
_ACCEPTED_WINDOW_ROWS_SQL = """
WITH t AS (SELECT DISTINCT ON (uuid) * FROM trade_writes),
b AS (SELECT batch_id, max(epoch_us(trade_ts)) AS m FROM t GROUP BY batch_id),
wm AS (SELECT batch_id,
              max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS before,
              max(m) OVER () - 10000000 AS final
       FROM b),
r AS (SELECT t.symbol, (epoch_us(t.trade_ts) // 10000000) * 10000000 AS ws, t.price * t.volume AS x, wm.final
      FROM t JOIN wm USING (batch_id)
      WHERE wm.before IS NULL OR (epoch_us(t.trade_ts) // 10000000) * 10000000 + 10000000 > wm.before)
"""

STREAM_WINDOWED_AVERAGE_UPDATE_SQL = _ACCEPTED_WINDOW_ROWS_SQL + """
SELECT symbol, to_timestamp(ws / 1000000) AS window_start, to_timestamp((ws + 10000000) / 1000000) AS window_end,
       count(*) AS trades, avg(x) AS avg_price_x_volume
FROM r GROUP BY symbol, ws
"""

STREAM_WINDOWED_AVERAGE_APPEND_SQL = _ACCEPTED_WINDOW_ROWS_SQL + """
SELECT symbol, to_timestamp(ws / 1000000) AS window_start, to_timestamp((ws + 10000000) / 1000000) AS window_end,
       count(*) AS trades, avg(x) AS avg_price_x_volume
FROM r GROUP BY symbol, ws HAVING ws + 10000000 <= max(final)
"""

WINDOWED_MEAN_CORRECTION_SQL = _ACCEPTED_WINDOW_ROWS_SQL + """
, live AS (SELECT symbol, ws, count(*) AS n, avg(x) AS m FROM r GROUP BY symbol, ws HAVING ws + 10000000 <= max(final)),
whole AS (SELECT symbol, (epoch_us(trade_ts) // 10000000) * 10000000 AS ws, count(*) AS n, avg(price * volume) AS m
          FROM t GROUP BY 1, 2)
SELECT w.symbol, to_timestamp(w.ws / 1000000) AS window_start, to_timestamp((w.ws + 10000000) / 1000000) AS window_end,
       w.n AS trades, w.m AS avg_price_x_volume, coalesce(live.n, 0) AS live_trades, live.m AS live_avg_price_x_volume
FROM whole w LEFT JOIN live ON w.symbol IS NOT DISTINCT FROM live.symbol AND w.ws = live.ws
WHERE w.n > coalesce(live.n, 0) AND w.ws + 10000000 <= (SELECT max(final) FROM wm)
"""

STREAM_RUNNING_AVERAGE_SQL = f"""
SELECT symbol, count(*) AS trades, avg(price * volume) AS avg_price_x_volume, max(batch_id) AS last_batch_id
FROM {c.SQL_DISTINCT_WRITES} GROUP BY symbol
"""
