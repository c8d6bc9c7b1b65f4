"""The binary envelope codec: reference bytes, corrupt records and exact round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from tradestream.plans import common
from tradestream.operators.trades import decode_messages
from tradestream.sources.avro import decode_envelope_bytes, encode_envelope, encode_envelope_value

# Envelopes and their bytes as written by the Apache Avro library for this schema.
GOLDEN = [
    ("000a7472616465", [], "trade"),
    ("0202000000000000f83f0241020000000000000040000a7472616465",
     [{"c": None, "p": 1.5, "s": "A", "t": 1, "v": 2.0}], "trade"),
    ("0200040202310000000000000000f83f0241020000000000000040000a7472616465",
     [{"c": ["1", None], "p": 1.5, "s": "A", "t": 1, "v": 2.0}], "trade"),
]


def test_reference_bytes_decode_and_encode():
    for hexed, data, type_ in GOLDEN:
        raw = bytes.fromhex(hexed)
        assert decode_envelope_bytes(raw) == {"ok": True, "data": data, "type": type_}
        assert encode_envelope_value(data, type_) == raw
        assert decode_envelope_bytes(raw[:-1])["ok"] is False


def test_negative_block_count_and_leftover_bytes():
    # One trade written as a block with a negative count and its byte size.
    body = bytes.fromhex("02000000000000f83f0241020000000000000040")
    raw = bytes([0x01]) + bytes([len(body) * 2]) + body + bytes.fromhex("000a7472616465")
    decoded = decode_envelope_bytes(raw)
    assert decoded["ok"] and decoded["data"][0]["s"] == "A"
    assert decode_envelope_bytes(raw + b"\x00")["ok"] is False
    assert decode_envelope_bytes(b"")["ok"] is False
    assert decode_envelope_bytes(b"\xff" * 12)["ok"] is False


def test_spark_decode_flags_corrupt_records(spark):
    rows = [(0, bytes.fromhex(h)) for h, _, _ in GOLDEN] + [(1, b""), (2, bytes.fromhex(GOLDEN[1][0])[:-2])]
    df = spark.createDataFrame(rows, "msg_offset long, value binary").withColumn("topic_partition", F.lit(0))
    out = decode_messages(df).collect()
    assert [r.ok for r in out] == [True, True, True, False, False]
    assert out[2].data[0].c == ["1", None] and out[3].data is None and out[3].type is None


def test_every_decodable_record_round_trips(spark, root):
    decoded = decode_messages(common.messages(spark, root))
    again = decoded.filter("ok").select("value", encode_envelope("data", "type").alias("again"))
    assert again.filter(F.col("value") != F.col("again")).count() == 0
    assert again.count() > 0
    assert decoded.filter(~F.col("ok")).count() > 0
