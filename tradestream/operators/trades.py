"""From envelopes to trade rows: explode, normalize, stamp and order by the log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradestream.functions.columns import stable_uuid, trade_time
from tradestream.functions.time import to_utc_timestamp_literal
from tradestream.operators.store import last_per_key
from tradestream.sources.avro import decode_envelope

LOG_POSITION = ("topic_partition", "msg_offset")
LOG_ORDER = ("broker_ts", "topic_partition", "msg_offset", "pos")


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode each log record; corrupt records get ``ok = false`` and null fields."""
    keep = list(messages.columns)
    return messages.select(*keep, decode_envelope(value_col).alias("_d")).select(
        *keep, F.col("_d.ok").alias("ok"), F.col("_d.data").alias("data"), F.col("_d.type").alias("type")
    )


def explode_trades(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per trade with its 0-based ``pos``; the envelope type goes to every trade.

    An empty or null ``data`` gives no row.  ``keep`` names envelope columns to
    carry along (for example the log position).
    """
    keep = keep or []
    return envelopes.select(*keep, F.posexplode("data").alias("pos", "_t"), "type").select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("_t.c").alias("c"),
        F.col("_t.p").alias("p"),
        F.col("_t.s").alias("s"),
        F.col("_t.t").alias("t"),
        F.col("_t.v").alias("v"),
        "type",
    )


def normalize_trades(trades: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename wire fields to the store's columns and read ``t`` as a timestamp."""
    keep = keep or []
    return trades.select(
        *keep,
        F.col("s").alias("symbol"),
        trade_time("t").alias("trade_ts"),
        F.col("p").alias("price"),
        F.col("v").alias("volume"),
        F.col("c").alias("trade_conditions"),
        "type",
    )


def message_trades(messages: DataFrame) -> DataFrame:
    """Typed trades of every decodable log record, with their log position."""
    decoded = decode_messages(messages).filter("ok")
    exploded = explode_trades(decoded, keep=["broker_ts", *LOG_POSITION])
    return normalize_trades(exploded, keep=["broker_ts", *LOG_POSITION, "pos"])


def latest_per_log_key(trades: DataFrame) -> DataFrame:
    """Last trade per (symbol, trade_ts) in log order: broker time, partition, offset, position."""
    return last_per_key(trades, ("symbol", "trade_ts"), LOG_ORDER)


def stamp_trades(
    trades: DataFrame,
    clock: str | _dt.datetime | Column | None = None,
    id_parts: tuple[str, ...] = ("topic_partition", "msg_offset", "pos"),
) -> DataFrame:
    """Give each trade a replay-stable UUID-shaped id and an ingestion time.

    The id depends only on ``id_parts``; the clock defaults to the current
    time (the micro-batch time inside a streaming query).
    """
    ts = F.current_timestamp() if clock is None else to_utc_timestamp_literal(clock)
    return trades.withColumn("uuid", stable_uuid(*id_parts)).withColumn("ingestion_ts", ts)
