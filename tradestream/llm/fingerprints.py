"""Document fingerprints from content-defined chunks.

A rolling gear hash cuts a text where its last 32 bytes say so, so an edit only changes
the chunks around it.  Cuts are rarer before the normal chunk size and more frequent
after it, which keeps sizes close together.  A fingerprint lists the distinct chunks by
digest and length; shared length measures how much of one text another contains.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradestream.llm.text import BYTE_CODES, extended, flat, over_slices, prefix_sums, span_hashes

LEAST, NORMAL, MOST = 32, 64, 256  # bytes a chunk
_STRICT, _LOOSE = np.uint32(0x7F << 25), np.uint32(0x0F << 28)
_GEAR = (BYTE_CODES >> np.uint64(20)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of it and the 31 before it."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        h[step:] = h[step:] + (h[:-step] << np.uint32(step))
    return h


def chunk_ends(strict: list[int], loose: list[int], start: int, end: int) -> list[int]:
    """Ends of the chunks of the text at [start, end), given where a cut is allowed."""
    ends = []
    while end - start > LEAST:
        at = bisect_left(strict, start + LEAST)
        cut = strict[at] if at < len(strict) else end
        if cut >= start + NORMAL:
            at = bisect_left(loose, start + NORMAL)
            cut = min(loose[at] if at < len(loose) else end, start + MOST)
        start = min(cut, end)
        ends.append(start)
    if start < end:
        ends.append(end)
    return ends


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add column ``name``: the fingerprint of column ``text``; empty for null or empty text.

    Each chunk is 12 hex digits of its digest and 3 of its length; chunks are distinct, sorted
    and parted by blanks, so equal texts have equal fingerprints.  Other columns pass through.
    """

    def add(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat(part.column(text))
        h = gear_hashes(data)
        strict, loose = (np.flatnonzero((h & mask) == 0) + 1 for mask in (_STRICT, _LOOSE))
        edges = [np.searchsorted(x, offsets).tolist() for x in (strict, loose)]
        strict, loose, at = strict.tolist(), loose.tolist(), offsets.tolist()
        ends, owners = [], []
        for i in range(len(at) - 1):
            own = chunk_ends(strict[edges[0][i] : edges[0][i + 1]], loose[edges[1][i] : edges[1][i + 1]], at[i], at[i + 1])
            ends += own
            owners.append(len(ends))
        stops = np.array(ends, dtype=np.int64)
        begins = np.concatenate([[0], stops[:-1]]).astype(np.int64) if len(stops) else stops
        digests = (span_hashes(prefix_sums(BYTE_CODES[data]), begins, stops) >> np.uint64(16)).tolist()
        items = [f"{d:012x}{n:03x}" for d, n in zip(digests, (stops - begins).tolist())]
        made = [" ".join(sorted(set(items[a:b]))) for a, b in zip([0, *owners], owners)]
        return pa.RecordBatch.from_arrays([*part.columns, pa.array(made, pa.string())], names=[*part.schema.names, name])

    df = df.drop(name)
    return over_slices(df, text, add, extended(df, **{name: StringType()}))


def _length(chunks: Column) -> Column:
    return F.aggregate(chunks, F.lit(0).cast("long"), lambda n, c: n + F.coalesce(F.conv(F.substring(c, 13, 3), 16, 10).cast("long"), F.lit(0)))


def containment(a: Column, b: Column) -> Column:
    """Share of text ``a``'s chunk length that ``b`` has too: 0 to 1; two empty texts are alike."""
    own, other = F.split(a, " "), F.split(b, " ")
    return F.when(a == b, 1.0).when(a == "", 0.0).otherwise(_length(F.array_intersect(own, other)) / _length(own))
