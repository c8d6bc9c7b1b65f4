"""Data-quality reports over the write log, the message log and the feed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestream.functions.time import seconds_between, utc_floor
from tradestream.sources.frames import frame_checks


def key_collision_report(writes: DataFrame) -> DataFrame:
    """Per symbol: writes, distinct keys, writes lost to the key, and keys with conflicting values.

    A key conflicts when its writes hold more than one distinct (price,
    volume) pair, which is exactly when price or volume is not constant.
    """
    per_key = writes.groupBy("symbol", "trade_ts").agg(
        F.count(F.lit(1)).alias("_writes"),
        ((F.min("price") != F.max("price")) | (F.min("volume") != F.max("volume"))).alias("_conflict"),
    )
    return per_key.groupBy("symbol").agg(
        F.sum("_writes").alias("writes"),
        F.count(F.lit(1)).alias("keys"),
        (F.sum("_writes") - F.count(F.lit(1))).alias("lost_writes"),
        F.count(F.when(F.col("_conflict"), 1)).alias("conflicting_keys"),
    )


def replayed_write_report(writes: DataFrame) -> DataFrame:
    """Micro-batches whose writes reached the store more than once."""
    per_uuid = writes.groupBy("batch_id", "uuid").agg(F.count(F.lit(1)).alias("_n"))
    per_batch = per_uuid.groupBy("batch_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_batch.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")).filter(
        "repeated_rows > 0"
    )


def late_trade_report(trades: DataFrame, delay_seconds: float = 10.0) -> DataFrame:
    """Per symbol: trades stored more than ``delay_seconds`` after they happened, and the worst lag."""
    lag = seconds_between("ingestion_ts", "trade_ts")
    return trades.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > delay_seconds, 1)).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
    )


def ingestion_lag_stats(trades: DataFrame) -> DataFrame:
    """Per hour of ingestion time: rows, mean and max lag, and trades stamped ahead of ingestion."""
    lag = seconds_between("ingestion_ts", "trade_ts")
    return (
        trades.withColumn("hour", utc_floor("ingestion_ts", 3600))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            F.count(F.when(F.col("trade_ts") > F.col("ingestion_ts"), 1)).alias("future_rows"),
        )
    )


def batch_write_stats(trades: DataFrame) -> DataFrame:
    """Per micro-batch: its time, rows, distinct symbols and trade-time spread."""
    return trades.groupBy("batch_id").agg(
        F.min("ingestion_ts").alias("ingestion_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("trade_ts").alias("min_trade_ts"),
        F.max("trade_ts").alias("max_trade_ts"),
    )


def frame_reject_report(frames: DataFrame) -> DataFrame:
    """Rejected frames per hour of arrival and reason."""
    checked = frame_checks(frames).filter(F.col("reject_reason").isNotNull())
    return (
        checked.withColumn("hour", utc_floor("received_at", 3600))
        .groupBy("hour", "reject_reason")
        .agg(F.count(F.lit(1)).alias("frames"))
    )


def message_decode_errors(decoded: DataFrame) -> DataFrame:
    """Per log partition: records, corrupt records, empty records and the first corrupt offset."""
    bad = ~F.col("ok")
    return decoded.groupBy("topic_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(bad, 1)).alias("corrupt"),
        F.count(F.when(F.length("value") == 0, 1)).alias("empty_values"),
        F.min(F.when(bad, F.col("msg_offset"))).alias("first_corrupt_offset"),
    )


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Payloads held by two or more records, with copy count and arrival spread.

    Records are grouped by a SHA-256 digest of the payload, so the shuffle
    moves 32 bytes per record instead of the payload; only the payloads of
    duplicated digests are read back.
    """
    digested = messages.withColumn("_digest", F.sha2("value", 256))
    dup = (
        digested.groupBy("_digest")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .filter("copies >= 2")
    )
    payloads = digested.join(dup.select("_digest"), "_digest", "left_semi").select("_digest", "value").distinct()
    return dup.join(payloads, "_digest").select("value", "copies", "first_broker_ts", "last_broker_ts")


def offset_gap_report(messages: DataFrame) -> DataFrame:
    """Per log partition: offset range, record count and offsets missing in the range."""
    agg = messages.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.withColumn(
        "missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    )


def message_throughput_per_minute(decoded: DataFrame) -> DataFrame:
    """Per log partition and minute of broker time: records, decoded trades and corrupt records."""
    return (
        decoded.withColumn("minute", utc_floor("broker_ts", 60))
        .groupBy("topic_partition", "minute")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum(F.when(F.col("ok"), F.size("data"))), F.lit(0)).cast("long").alias("trades"),
            F.count(F.when(~F.col("ok"), 1)).alias("corrupt"),
        )
    )


def mean_emission_gaps(means: DataFrame, writes: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Stretches where a symbol's mean history went quiet, and the trades written meanwhile.

    A gap is a pair of consecutive emission times of one symbol more than
    ``max_gap_seconds`` apart; ``trades_in_gap`` counts the symbol's distinct
    trade writes ingested strictly between them.  Emissions per symbol are
    bounded by the number of triggers, and trades are first counted per
    (symbol, ingestion time), one row per symbol and micro-batch, so no step
    scales with the trades of a hot symbol.  Gaps are spread over the hours
    they cover for an equi-join with those counts.
    """
    times = means.select("symbol", "ingestion_ts").distinct()
    per_symbol = Window.partitionBy("symbol").orderBy("ingestion_ts")
    gaps = (
        times.select("symbol", F.lag("ingestion_ts").over(per_symbol).alias("gap_start"), F.col("ingestion_ts").alias("gap_end"))
        .filter(F.col("gap_start").isNotNull())
        .withColumn("gap_seconds", seconds_between("gap_end", "gap_start"))
        .filter(F.col("gap_seconds") > max_gap_seconds)
    )
    step = F.make_dt_interval(hours=F.lit(1))
    gap_hours = gaps.select(
        "symbol", "gap_start", "gap_end",
        F.explode(F.sequence(utc_floor("gap_start", 3600), utc_floor("gap_end", 3600), step)).alias("_hour"),
    )
    arrivals = (
        writes.select("uuid", "symbol", "ingestion_ts").distinct()
        .groupBy("symbol", "ingestion_ts").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_hour", utc_floor("ingestion_ts", 3600))
    )
    inside = (
        gap_hours.join(arrivals, ["symbol", "_hour"])
        .filter((F.col("ingestion_ts") > F.col("gap_start")) & (F.col("ingestion_ts") < F.col("gap_end")))
        .groupBy("symbol", "gap_start").agg(F.sum("_n").alias("trades_in_gap"))
    )
    return gaps.join(inside, ["symbol", "gap_start"], "left").select(
        "symbol", "gap_start", "gap_end", "gap_seconds",
        F.coalesce("trades_in_gap", F.lit(0)).cast("long").alias("trades_in_gap"),
    )


def trade_table_freshness(stored: DataFrame, log_trades: DataFrame) -> DataFrame:
    """Per symbol, the newest trade time in the trade table against the newest in the message log.

    ``lag_seconds`` is how far the table's newest trade trails the log's
    (null when the symbol is missing on one side).  Both sides are per-symbol
    maxima combined before the shuffle, joined on one row per symbol.
    """
    table = stored.groupBy("symbol").agg(F.max("trade_ts").alias("table_last_trade_ts"))
    log = log_trades.groupBy("symbol").agg(F.max("trade_ts").alias("log_last_trade_ts"))
    return table.join(log, "symbol", "full_outer").select(
        "symbol",
        "table_last_trade_ts",
        "log_last_trade_ts",
        seconds_between("log_last_trade_ts", "table_last_trade_ts").alias("lag_seconds"),
    )
