"""Binary Avro codec for the one fixed trade envelope.

The message log holds bare Avro datums (no container header, no schema id)
of this schema, fields in this order:

    record {
      data: array<record {
        c: union[array<union[null, string]>, null],
        p: double, s: string, t: long, v: double }>,
      type: string }

Spark's Avro module is an optional package that this runtime may not carry,
so the codec is a small Arrow-batched column function: Spark partitions the
log and calls it on whole Arrow batches, one Python call per batch rather
than per row.  Everything around it (exploding, keys, aggregation) stays in
the JVM.
"""

from __future__ import annotations

import struct
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradestream.schemas import DATA_ARRAY

# Ship this module's code with the column functions, so executors need no
# installed copy of the package to decode or encode.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


DECODED_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType(), nullable=False),
        T.StructField("data", DATA_ARRAY, nullable=True),
        T.StructField("type", T.StringType(), nullable=True),
    ]
)

_PA_TRADE = pa.struct(
    [
        ("c", pa.list_(pa.string())),
        ("p", pa.float64()),
        ("s", pa.string()),
        ("t", pa.int64()),
        ("v", pa.float64()),
    ]
)
_PA_DECODED = pa.struct(
    [
        pa.field("ok", pa.bool_(), nullable=False),
        ("data", pa.list_(_PA_TRADE)),
        ("type", pa.string()),
    ]
)


class CorruptRecord(ValueError):
    """The bytes are not exactly one datum of the envelope schema."""


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    """Zig-zag varint; at most 10 bytes and 64 bits, as Avro requires."""
    n = 0
    shift = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise CorruptRecord("bad long")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            break
    if n >> 64:
        raise CorruptRecord("long out of range")
    return (n >> 1) ^ -(n & 1), pos


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    size, pos = _read_long(buf, pos)
    end = pos + size
    if size < 0 or end > len(buf):
        raise CorruptRecord("bad string length")
    try:
        return buf[pos:end].decode("utf-8"), end
    except UnicodeDecodeError as exc:
        raise CorruptRecord("string is not UTF-8") from exc


def _read_small(buf: bytes, pos: int) -> tuple[int, int]:
    """A long, with a fast path for the one-byte values (counts, branches, short lengths)."""
    b = buf[pos]
    if b < 0x80:
        return (b >> 1) ^ -(b & 1), pos + 1
    return _read_long(buf, pos)


def _read_conditions(buf: bytes, pos: int) -> tuple[list, int]:
    """The array of nullable condition strings."""
    items: list = []
    n = len(buf)
    while True:
        count, pos = _read_small(buf, pos)
        if count == 0:
            return items, pos
        if count < 0:
            count = -count
            _, pos = _read_long(buf, pos)
        for _ in range(count):
            branch, pos = _read_small(buf, pos)
            if branch == 0:
                items.append(None)
            elif branch == 1:
                size, pos = _read_small(buf, pos)
                end = pos + size
                if size < 0 or end > n:
                    raise CorruptRecord("bad string length")
                items.append(buf[pos:end].decode("utf-8"))
                pos = end
            else:
                raise CorruptRecord("bad union branch in conditions")


def _read_trades(buf: bytes, pos: int) -> tuple[list, int]:
    """The data array: blocks of trades ended by a zero count.

    A negative count means the block also carries its size in bytes, which is
    read and not needed here.
    """
    trades: list = []
    append = trades.append
    unpack = struct.unpack_from
    n = len(buf)
    while True:
        count, pos = _read_small(buf, pos)
        if count == 0:
            return trades, pos
        if count < 0:
            count = -count
            _, pos = _read_long(buf, pos)
        for _ in range(count):
            branch, pos = _read_small(buf, pos)
            if branch == 0:
                conditions, pos = _read_conditions(buf, pos)
            elif branch == 1:
                conditions = None
            else:
                raise CorruptRecord("bad union branch for c")
            if pos + 8 > n:
                raise CorruptRecord("short double")
            p = unpack("<d", buf, pos)[0]
            size, pos = _read_small(buf, pos + 8)
            end = pos + size
            if size < 0 or end > n:
                raise CorruptRecord("bad string length")
            symbol = buf[pos:end].decode("utf-8")
            t, pos = _read_long(buf, end)
            if pos + 8 > n:
                raise CorruptRecord("short double")
            v = unpack("<d", buf, pos)[0]
            pos += 8
            append({"c": conditions, "p": p, "s": symbol, "t": t, "v": v})


def decode_envelope_bytes(buf: bytes | None) -> dict:
    """Decode one record into ``{ok, data, type}``; corrupt records give ``ok=False``."""
    if buf is None:
        return {"ok": False, "data": None, "type": None}
    try:
        data, pos = _read_trades(buf, 0)
        type_, pos = _read_string(buf, pos)
        if pos != len(buf):
            raise CorruptRecord("bytes left over")
    except (CorruptRecord, IndexError, UnicodeDecodeError):
        return {"ok": False, "data": None, "type": None}
    return {"ok": True, "data": data, "type": type_}


def _write_long(out: bytearray, n: int) -> None:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _write_string(out: bytearray, s: str) -> None:
    raw = s.encode("utf-8")
    _write_long(out, len(raw))
    out += raw


def encode_envelope_value(data: list | None, type_: str | None) -> bytes | None:
    """Encode one envelope; each non-empty array is one block then a zero.

    Returns None when a required field is missing, since such an envelope
    cannot be written with this schema.
    """
    if data is None or type_ is None:
        return None
    out = bytearray()
    if data:
        _write_long(out, len(data))
        for trade in data:
            if trade is None:
                return None
            c, p, s, t, v = trade["c"], trade["p"], trade["s"], trade["t"], trade["v"]
            if p is None or s is None or t is None or v is None:
                return None
            if c is None:
                _write_long(out, 1)
            else:
                _write_long(out, 0)
                if c:
                    _write_long(out, len(c))
                    for code in c:
                        if code is None:
                            _write_long(out, 0)
                        else:
                            _write_long(out, 1)
                            _write_string(out, code)
                _write_long(out, 0)
            out += struct.pack("<d", p)
            _write_string(out, s)
            _write_long(out, t)
            out += struct.pack("<d", v)
    _write_long(out, 0)
    _write_string(out, type_)
    return bytes(out)


@F.arrow_udf(DECODED_TYPE)
def _decode_batch(values: pa.Array) -> pa.Array:
    return pa.array([decode_envelope_bytes(b) for b in values.to_pylist()], type=_PA_DECODED)


@F.arrow_udf(T.BinaryType())
def _encode_batch(envelopes: pa.Array) -> pa.Array:
    out = []
    for env in envelopes.to_pylist():
        out.append(None if env is None else encode_envelope_value(env["data"], env["type"]))
    return pa.array(out, type=pa.binary())


def decode_envelope(value: Column | str) -> Column:
    """Decode a binary column into ``struct<ok, data, type>``; never fails a job.

    The decoder counts as nondeterministic, which keeps Spark from running it again for each filter.
    """
    return _decode_batch.asNondeterministic()(F.col(value) if isinstance(value, str) else value)


def encode_envelope(data: Column | str = "data", type_: Column | str = "type") -> Column:
    """Encode ``data`` and ``type`` columns as a bare Avro datum of the envelope."""
    d = F.col(data) if isinstance(data, str) else data
    t = F.col(type_) if isinstance(type_, str) else type_
    return _encode_batch(F.struct(d.alias("data"), t.alias("type")))
