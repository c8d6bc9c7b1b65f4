"""The live streaming jobs.

* Trade branch: message log -> decode -> explode -> rename -> stamp -> keyed
  trade table (one folder per micro-batch), corrupt records quarantined.
* Mean branch: message log -> running mean of price * volume per symbol
  (update output) -> appended mean history, one row per symbol per trigger.
* Frame intake and producer: landed feed frames -> validation -> trades or
  binary messages, rejects quarantined with their reason.

Each job writes through ``foreachBatch`` into a folder named by the batch id,
so a micro-batch that is re-run after a failure replaces its own output
instead of adding to it.  Ids come from the input's position and times from
the micro-batch clock, which the checkpoint records, so a re-run writes the
same rows.
"""

from __future__ import annotations

import posixpath
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradestream.functions.columns import notional, stable_uuid
from tradestream.operators.store import last_per_key
from tradestream.operators.trades import decode_messages, explode_trades, normalize_trades
from tradestream.sources.avro import encode_envelope
from tradestream.sources.frames import frame_checks
from tradestream.sources.tables import write_batch
from tradestream.streaming.replay import exact_replay_chunks
from tradestream.streaming.sources import land_for_replay, read_replay
from tradestream.streaming.tables import trade_log_layout

# Cadence of the live jobs: trades every 5 seconds, means every 10 seconds.
TRADE_TRIGGER = {"processingTime": "5 seconds"}
MEAN_TRIGGER = {"processingTime": "10 seconds"}
# Declared event-time lateness on trade time.
WATERMARK_DELAY = "10 seconds"
# State partitions of the running mean, which keeps one small row per symbol.  Every trigger
# loads and commits all of them, however few records it takes.
MEAN_STATE_PARTITIONS = 2


@dataclass
class Outputs:
    """Where a job keeps its tables and checkpoint."""

    root: str

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")


@contextmanager
def _settings(spark: SparkSession, **conf: str):
    """Session settings for the queries started inside the block, restored afterwards."""
    previous = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _start(df: DataFrame, name: str, fn, outputs: Outputs, trigger: dict, mode: str = "append") -> StreamingQuery:
    # An empty batch lays out the output tables, so they can be read before, or without, any input.
    fn(df.sparkSession.createDataFrame([], df.schema), -1)
    return (
        df.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(fn)
        .option("checkpointLocation", outputs.checkpoint)
        .trigger(**trigger)
        .start()
    )


def _stamped(messages: DataFrame) -> DataFrame:
    """Decoded records stamped with the micro-batch time (replayed batches keep their time)."""
    return decode_messages(messages).withColumn("ingestion_ts", F.current_timestamp())


def start_trade_branch(messages: DataFrame, outputs: Outputs, trigger: dict = TRADE_TRIGGER) -> StreamingQuery:
    """Start the trade branch: keyed trade table under ``trades``, corrupt records under ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        corrupt = batch.filter(~F.col("ok")).select(
            "topic_partition", "msg_offset", "broker_ts", F.length("value").alias("bytes")
        )
        if not corrupt.isEmpty():
            write_batch(corrupt, outputs.path("quarantine"), batch_id)
        exploded = explode_trades(
            batch.filter("ok"), keep=["broker_ts", "topic_partition", "msg_offset", "ingestion_ts"]
        )
        trades = normalize_trades(
            exploded, keep=["broker_ts", "topic_partition", "msg_offset", "pos", "ingestion_ts"]
        ).select(
            "trade_ts",
            "ingestion_ts",
            "price",
            "trade_conditions",
            "type",
            stable_uuid("topic_partition", "msg_offset", "pos").alias("uuid"),
            "volume",
            "broker_ts",
            "topic_partition",
            "msg_offset",
            "pos",
            "symbol",
        )
        write_batch(trade_log_layout(trades), outputs.path("trades"), batch_id, partition_by=["symbol_bucket"])
        batch.unpersist()

    return _start(_stamped(messages), "trade_branch", write, outputs, trigger)


def running_mean_stream(trades: DataFrame) -> DataFrame:
    """Streaming running mean per symbol over all trades so far (state: count and sum per symbol).

    The watermark is declared on trade time but no key carries event time,
    so no trade is ever dropped as late and the state is never evicted.
    """
    return (
        trades.withWatermark("trade_ts", WATERMARK_DELAY)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), F.sum(notional()).alias("_sum"))
        .select(
            "symbol",
            "trades",
            (F.col("_sum") / F.col("trades")).alias("avg_price_x_volume"),
            F.current_timestamp().alias("ingestion_ts"),
        )
    )


def _write_history(outputs: Outputs):
    def write(batch: DataFrame, batch_id: int) -> None:
        history = batch.select(
            stable_uuid(F.lit(batch_id), "symbol").alias("uuid"),
            "ingestion_ts",
            "avg_price_x_volume",
            "symbol",
            "trades",
        )
        write_batch(history, outputs.path("history"), batch_id)

    return write


def start_mean_branch(messages: DataFrame, outputs: Outputs, trigger: dict = MEAN_TRIGGER) -> StreamingQuery:
    """Start the mean branch: each emission appended to the mean history under ``history``."""
    decoded = decode_messages(messages).filter("ok")
    means = running_mean_stream(normalize_trades(explode_trades(decoded)))
    with _settings(messages.sparkSession, **{"spark.sql.shuffle.partitions": str(MEAN_STATE_PARTITIONS)}):
        return _start(means, "mean_branch", _write_history(outputs), outputs, trigger, "update")


def read_mean_history(spark: SparkSession, outputs: Outputs) -> DataFrame:
    """The appended mean history: one row per symbol per emitting micro-batch."""
    history = spark.read.parquet(outputs.path("history"))
    return history.withColumn("batch_id", F.col("batch_id").cast("long"))


def latest_means(history: DataFrame) -> DataFrame:
    """The last emission per symbol: its trade count and running mean."""
    return last_per_key(history, ("symbol",), ("batch_id",)).select("symbol", "trades", "avg_price_x_volume")


def start_running_average(trades: DataFrame, outputs: Outputs, trigger: dict = MEAN_TRIGGER) -> StreamingQuery:
    """Running mean over a stream of stored trade writes, exact repeats dropped.

    The result does not depend on the order in which writes arrive.  The
    watermark is declared after the de-duplication, which would otherwise
    drop late writes, and no key carries event time, so nothing is dropped
    as late.  The state keeps every write id and one row per symbol.
    """
    distinct = trades.dropDuplicates(["uuid"]).withWatermark("trade_ts", WATERMARK_DELAY)
    agg = (
        distinct.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum(notional()).alias("_sum"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .select("symbol", "trades", (F.col("_sum") / F.col("trades")).alias("avg_price_x_volume"), "last_batch_id")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, outputs.path("emissions"), batch_id)

    return _start(agg, "running_average", write, outputs, trigger, "update")


def windowed_mean_stream(trades: DataFrame, width: str = "10 seconds", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming mean per symbol in event-time windows, late rows dropped behind the watermark.

    Spark drops a row of micro-batch N whose window ended at or before the
    watermark in effect during micro-batch N-1 (the greatest event time up
    to micro-batch N-2, minus the delay), and evicts and emits windows
    against the current watermark.
    """
    return (
        trades.withWatermark("trade_ts", delay)
        .groupBy("symbol", F.window("trade_ts", width))
        .agg(F.count(F.lit(1)).alias("trades"), F.avg(notional()).alias("avg_price_x_volume"))
        .select(
            "symbol",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "trades",
            "avg_price_x_volume",
        )
    )


def start_windowed_mean(
    trades: DataFrame, outputs: Outputs, mode: str = "update", trigger: dict = MEAN_TRIGGER
) -> StreamingQuery:
    """Windowed means written per micro-batch under ``emissions`` (update or append output)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id)), outputs.path("emissions"), batch_id)

    return _start(windowed_mean_stream(trades), f"windowed_mean_{mode}", write, outputs, trigger, mode)


def _deduped_frames(frames: DataFrame) -> DataFrame:
    """Frames with each frame id taken once, in whatever order files and re-deliveries arrive.

    There is no watermark: it would drop first deliveries that arrive late
    along with the copies.  The state keeps every frame id taken so far.
    """
    return frames.dropDuplicates(["frame_id"])


def start_frame_intake(frames: DataFrame, outputs: Outputs, trigger: dict = TRADE_TRIGGER) -> StreamingQuery:
    """Validate landed frames; typed trades under ``trades``, rejects with reason under ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = frame_checks(batch).persist()
        rejects = checked.filter(F.col("reject_reason").isNotNull()).select("frame_id", "received_at", "reject_reason")
        write_batch(rejects, outputs.path("quarantine"), batch_id)
        accepted = checked.filter(F.col("reject_reason").isNull())
        trades = normalize_trades(explode_trades(accepted, keep=["frame_id"]), keep=["frame_id", "pos"])
        write_batch(trades, outputs.path("trades"), batch_id)
        checked.unpersist()

    return _start(_deduped_frames(frames), "frame_intake", write, outputs, trigger)


def start_producer(frames: DataFrame, outputs: Outputs, trigger: dict = TRADE_TRIGGER) -> StreamingQuery:
    """Validate landed frames and append accepted ones as binary messages under ``messages``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = frame_checks(batch).persist()
        rejects = checked.filter(F.col("reject_reason").isNotNull()).select("frame_id", "received_at", "reject_reason")
        write_batch(rejects, outputs.path("quarantine"), batch_id)
        accepted = checked.filter(F.col("reject_reason").isNull()).select(
            "frame_id", encode_envelope("data", "type").alias("value")
        )
        write_batch(accepted, outputs.path("messages"), batch_id)
        checked.unpersist()

    return _start(_deduped_frames(frames), "producer", write, outputs, trigger)


def run_pipeline(
    trade_messages: DataFrame,
    mean_messages: DataFrame,
    root: str,
    trade_trigger: dict = TRADE_TRIGGER,
    mean_trigger: dict = MEAN_TRIGGER,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the trade and mean branches on one message log, each with its own checkpoint.

    The two streams are separate reads of the same log (each query tracks
    its own offsets).  Pass the queries to :func:`await_all` to wait for both.
    """
    trades = start_trade_branch(trade_messages, Outputs(posixpath.join(root, "trades")), trade_trigger)
    means = start_mean_branch(mean_messages, Outputs(posixpath.join(root, "means")), mean_trigger)
    return trades, means


def _wait_a_second(query: StreamingQuery) -> None:
    try:
        query.awaitTermination(1)
    except StreamingQueryException:
        pass  # the caller reports it with the query's name


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query has stopped; if one fails, stop the others and raise its error."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                if not q.isActive and q.exception() is not None:
                    raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
                # Wait on the given queries only: the session also remembers earlier ones that failed.
                if q.isActive:
                    _wait_a_second(q)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def run_windowed_mean_replay(
    spark: SparkSession, writes: DataFrame, work_dir: str, mode: str = "update"
) -> DataFrame:
    """Run the live windowed query over a write log, as if one micro-batch took each batch, and return its windows.

    The log is cut into chunks that one micro-batch may take together, late
    rows coming one chunk later (see ``streaming.replay.exact_replay_chunks``).  With a single stateful
    operator, Spark can drop late rows against the watermark that the
    previous micro-batch left, which the setting below asks for; its default
    is one micro-batch behind.  A query keeps the settings it was started
    with.  The state gets one partition per core, since every micro-batch
    commits all of them.

    Returns the last emitted value of each window in update mode, and every
    emitted row (each window once) in append mode.
    """
    src = posixpath.join(work_dir, "source")
    land_for_replay(exact_replay_chunks(writes), src, F.col("_replay_chunk"))
    out = Outputs(posixpath.join(work_dir, "out"))
    conf = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with _settings(spark, **conf):
        query = start_windowed_mean(read_replay(spark, src, writes.schema), out, mode, {"availableNow": True})
    await_all(spark, [query])
    emitted = spark.read.parquet(out.path("emissions"))
    if mode == "append":
        return emitted.select("symbol", "window_start", "window_end", "trades", "avg_price_x_volume")
    last = emitted.groupBy("symbol", "window_start").agg(
        F.max_by(F.struct("window_end", "trades", "avg_price_x_volume"), "batch_id").alias("_last")
    )
    return last.select("symbol", "window_start", "_last.*")
