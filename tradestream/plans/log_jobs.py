"""Jobs over the binary message log: decoding, round trips, trades and log audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.operators import quality
from tradestream.operators import trades as tr
from tradestream.operators.store import stored_trades
from tradestream.plans import common as c
from tradestream.session import new_work_dir
from tradestream.sources.avro import encode_envelope
from tradestream.streaming.tables import merge_into_trade_table, write_trade_table

# The clock injected when stamping trades, so that a re-run stamps them the same way.
DEFAULT_CLOCK = "2025-06-05 00:00:00"


def decode_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Every log record decoded, corrupt ones flagged instead of failing the job."""
    return tr.decode_messages(c.messages(spark, root)).select("topic_partition", "msg_offset", "ok", "data", "type")


def avro_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Each decodable record encoded again; the bytes must equal the original."""
    decoded = tr.decode_messages(c.messages(spark, root)).filter("ok")
    return decoded.select("topic_partition", "msg_offset", encode_envelope("data", "type").alias("value"))


def explode_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per trade of every decodable record, with its position."""
    decoded = tr.decode_messages(c.messages(spark, root)).filter("ok")
    return tr.explode_trades(decoded, keep=["topic_partition", "msg_offset"])


def stamp_trades_job(spark: SparkSession, root: str, clock: str = DEFAULT_CLOCK) -> DataFrame:
    """Replay-stable ids and an injected ingestion time for every decoded trade."""
    decoded = tr.decode_messages(c.messages(spark, root)).filter("ok")
    exploded = tr.explode_trades(decoded, keep=["topic_partition", "msg_offset"])
    return tr.stamp_trades(exploded, clock).select("topic_partition", "msg_offset", "pos", "uuid", "ingestion_ts")


def latest_per_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Last trade per store key in log order, for trades decoded from the log."""
    latest = tr.latest_per_log_key(tr.message_trades(c.messages(spark, root)))
    return latest.select(
        "symbol", "trade_ts", "price", "volume", "trade_conditions", "type", "topic_partition", "msg_offset", "pos"
    )


def message_decode_errors_job(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: corrupt and empty records and the first corrupt offset."""
    return quality.message_decode_errors(tr.decode_messages(c.messages(spark, root)))


def message_throughput_per_minute_job(spark: SparkSession, root: str) -> DataFrame:
    """Records, decoded trades and corrupt records per log partition and minute."""
    return quality.message_throughput_per_minute(tr.decode_messages(c.messages(spark, root)))


def duplicate_message_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Byte-identical payloads held by several records, with their arrival spread."""
    return quality.duplicate_message_report(c.messages(spark, root))


DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT value, count(*) AS copies, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM trade_messages GROUP BY value HAVING count(*) >= 2
"""


def offset_gap_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per log partition: offset range, records and missing offsets."""
    return quality.offset_gap_report(c.messages(spark, root))


OFFSET_GAP_REPORT_SQL = """
SELECT topic_partition, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset, count(*) AS records,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing
FROM trade_messages GROUP BY topic_partition
"""


def trade_upsert_merge_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge trades decoded from the log into the compacted trade table, in place.

    The compacted table is first written from the write log (partitioned by
    symbol); the merge then rewrites only the symbol partitions that have
    incoming keys.  Returns the merged table read back.
    """
    target = target or new_work_dir(spark, "merged_trade_table")
    base = stored_trades(c.writes(spark, root)).select(
        "symbol", "trade_ts", "ingestion_ts", "price", "trade_conditions", "type", "uuid", "volume"
    ).withColumn("from_log", F.lit(False))
    write_trade_table(base, target)
    incoming = tr.latest_per_log_key(tr.message_trades(c.messages(spark, root)))
    return merge_into_trade_table(spark, incoming, target)


def trade_table_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """How far the stored trade table trails the message log, per symbol."""
    return quality.trade_table_freshness(c.writes(spark, root), tr.message_trades(c.messages(spark, root)))
