"""Schemas of the feed envelope, the message log and the two stored tables."""

from pyspark.sql import types as T

# One trade inside an envelope, in wire order: conditions, price, symbol,
# epoch-millisecond time, volume.
TRADE_STRUCT = T.StructType(
    [
        T.StructField("c", T.ArrayType(T.StringType(), containsNull=True), nullable=True),
        T.StructField("p", T.DoubleType(), nullable=True),
        T.StructField("s", T.StringType(), nullable=True),
        T.StructField("t", T.LongType(), nullable=True),
        T.StructField("v", T.DoubleType(), nullable=True),
    ]
)

DATA_ARRAY = T.ArrayType(TRADE_STRUCT, containsNull=True)

# The message envelope: an array of trades and a type string.
ENVELOPE = T.StructType(
    [
        T.StructField("data", DATA_ARRAY, nullable=True),
        T.StructField("type", T.StringType(), nullable=True),
    ]
)

# DDL form of the data array, used when extracting it from parsed JSON.
DATA_DDL = "array<struct<c:array<string>,p:double,s:string,t:bigint,v:double>>"

# Column order of the stored trade table.
TRADE_COLUMNS = [
    "symbol",
    "trade_ts",
    "ingestion_ts",
    "price",
    "trade_conditions",
    "type",
    "uuid",
    "volume",
]

# Column order of the stored mean history.
MEAN_COLUMNS = ["uuid", "ingestion_ts", "avg_price_x_volume", "symbol"]

# The trade-store write log (one row per write) as the store's change feed lands it.
TRADE_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_ts", T.TimestampType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trade_conditions", T.ArrayType(T.StringType())),
        T.StructField("type", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("write_seq", T.LongType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)
