"""Fast word and byte helpers shared by the corpus operators.

Tasks receive texts as Arrow columns and work on one flat byte array per slice of
rows, so the cost per document is a few array passes and memory stays bounded by
the slice (a single longer text makes a slice of its own).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from tradestream.session import new_work_dir

SLICE_BYTES = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"

_RADIX = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20250602).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
LOWER_CODES = BYTE_CODES[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the true size
    of the table, so that it only broadcasts what is small.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset of each row; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``limit`` bytes together."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def over_slices(df: DataFrame, column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``work`` to bounded slices of ``df`` inside its own partitions."""

    def run(batches):
        for part in slices(batches, column):
            yield work(part)

    return df.mapInArrow(run, schema)


def extended(df: DataFrame, **added: DataType) -> StructType:
    """The schema of ``df`` with further columns behind its own."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in added.items())])


def _recoded(df: DataFrame, columns: tuple[str, ...], kind: DataType, code: Callable[[pa.Array], pa.Array]) -> DataFrame:
    schema = StructType([StructField(f.name, kind) if f.name in columns else f for f in df.schema.fields])

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        made = [code(c) if n in columns else c for n, c in zip(part.schema.names, part.columns)]
        return pa.RecordBatch.from_arrays(made, names=part.schema.names)

    return over_slices(df, columns[0], work, schema)


def packed(df: DataFrame, *columns: str) -> DataFrame:
    """Compress each value of these string columns, so that a shuffle or sort moves about half as much."""
    return _recoded(df, columns, BinaryType(), lambda c: pa.array([None if v is None else zlib.compress(v.encode(), 1) for v in c.to_pylist()], pa.binary()))


def unpacked(df: DataFrame, *columns: str) -> DataFrame:
    """The strings that :func:`packed` compressed."""
    return _recoded(df, columns, StringType(), lambda c: pa.array([None if v is None else zlib.decompress(v).decode() for v in c.to_pylist()], pa.string()))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash radix and of its inverse, modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _RADIX), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums, one longer than ``codes``; see :func:`span_hashes`."""
    out = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end) of the bytes behind ``sums``, wherever it stands."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row (plus one) the index of its first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    gap = space[data]
    edges = offsets[offsets < len(data)]
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, gap[:-1]
    before[edges] = True
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, gap[1:]
    after[edges[edges > 0] - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with A-Z lower-cased, and the index of each row's first word."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(prefix_sums(LOWER_CODES[data]), starts, ends), first
