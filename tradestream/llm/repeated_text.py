"""Removing long passages that occur more than once in a corpus, to the byte.

Every window of ``length`` bytes has an anchor: its 32-byte run of least hash.  Equal windows
have equal anchors in equal places, so text is cut into pieces of windows with one anchor, and
only pieces that agree in the anchor and the text on its longer side can share a window.

* Equal pieces are counted, not compared: a piece that occurs twice is repeated as a whole.
* One copy of each distinct piece goes to the few others it may share text with, where a
  run-length index marks the matches of full length.
* Where very many distinct pieces would meet, their windows are hashed and counted instead,
  which spreads over all tasks and finds the same matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from tradestream.llm.run_length_index import RunLengthIndex
from tradestream.llm.text import BYTE_CODES, extended, flat, over_slices, prefix_sums, saved, span_hashes
from tradestream.sources.tables import read_table

LENGTH = 400
ANCHOR = 32
INDEX_BYTES = 1 << 19  # text in one index, about; a task needs some 150 times as much memory
CROWDED = 1_000  # distinct pieces behind one key
SEGMENT = 1 << 22


def _least_in_window(key: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(key) - width + 1
    rows = np.concatenate([key, np.full(-len(key) % width, np.uint64(0xFFFFFFFFFFFFFFFF))]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_pieces(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Pieces of the texts in ``data``: owner, start, n (windows), piece, left and right (hashes).

    ``start`` counts from the owner's first byte.  ``left`` and ``right`` hash the anchor with
    half of a window's other bytes before or after it, or are 0 where the piece has fewer.
    """
    side = (length - ANCHOR) // 2
    names = ("owner", "start", "n", "piece", "left", "right")
    if len(data) < length:
        return {k: np.zeros(0, np.int64) for k in names}
    sums = prefix_sums(BYTE_CODES[data])
    at = np.arange(len(data) - ANCHOR + 1)
    key = span_hashes(sums, at, at + ANCHOR) >> np.uint64(24) << np.uint64(24) | at.astype(np.uint64)
    anchor = (_least_in_window(key, length - ANCHOR + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + length <= offsets[1:][owner]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))
    starts = np.flatnonzero(new & inside)
    changes = np.append(np.flatnonzero(new | ~inside), len(anchor))
    n = changes[np.searchsorted(changes, starts, "right")] - starts
    ends, anchor = starts + n - 1 + length, anchor[starts]
    left, right = np.maximum(anchor - side, 0), np.minimum(anchor + ANCHOR + side, len(data))
    sides = (
        np.where(anchor - side >= starts, span_hashes(sums, left, anchor + ANCHOR), np.uint64(0)),
        np.where(anchor + ANCHOR + side <= ends, span_hashes(sums, anchor, right) ^ np.uint64(1), np.uint64(0)),
    )
    found = (owner[starts], starts - offsets[owner[starts]], n, span_hashes(sums, starts, ends), *sides)
    return {k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in zip(names, found)}


def _segments(offsets: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of rows (first, last, 0) or, for a long text, its overlapping parts (row, row, shift)."""
    out, at = [], 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SEGMENT, "right")) - 1)
        if offsets[end] - offsets[at] <= SEGMENT:
            out.append((at, end, 0))
        else:
            out += [(at, end, shift) for shift in range(0, int(offsets[end] - offsets[at]), SEGMENT)]
        at = end
    return out


def text_pieces(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row, start, n, piece, left, right`` for every piece of the texts of ``row, text``."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat(part.column("text"))
        rows = part.column("row").to_numpy(zero_copy_only=False)
        made = []
        for a, b, shift in _segments(offsets):
            own = offsets[a : b + 1] - offsets[a]
            if own[-1] > SEGMENT:
                own = np.array([0, min(SEGMENT + length - 1, own[-1] - shift)])
            found = anchored_pieces(data[offsets[a] + shift : offsets[a] + shift + own[-1]], own, length)
            made.append([rows[a + found.pop("owner")], found.pop("start") + shift, *found.values()])
        columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*made)]
        return pa.RecordBatch.from_arrays(columns, names=["row", "start", "n", "piece", "left", "right"])

    return over_slices(docs.select("row", "text"), "text", work, "row long, start long, n long, piece long, left long, right long")


def _piece_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` (row, start, n and more) with ``text``, the bytes of each piece."""
    other = [c for c in wanted.columns if c != "row"]
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct(*other)).alias("pieces"))
    cut = F.substring(F.col("text"), (F.col("p.start") + 1).cast("int"), (F.col("p.n") + length - 1).cast("int"))
    joined = docs.join(lists, "row").dropDuplicates(["row"]).select("row", "text", F.explode("pieces").alias("p"))
    return joined.select("row", "p.*", cut.alias("text"))


def _indexed_matches(pieces: DataFrame, length: int) -> DataFrame:
    """``row, start, end``: bytes of single pieces that match another piece of their index."""
    bucketed = saved(pieces, "repeat_index_pieces")
    total = bucketed.agg(F.sum(F.length("text"))).first()[0] or 0
    bucketed = bucketed.withColumn("bucket", F.pmod("key", F.lit(max(1, total // INDEX_BYTES))))

    def mark(table: pa.Table) -> pa.Table:
        frame = table.to_pandas().drop_duplicates("piece", ignore_index=True)
        index = RunLengthIndex([bytes(t) for t in frame["text"]])
        hits = np.flatnonzero(index.matching_statistics(length) >= length)
        owner = np.searchsorted(index.starts, hits, "right") - 1
        single = frame["single"].to_numpy(bool)[owner]
        hits, owner = hits[single], owner[single]
        new = np.flatnonzero(np.append(True, (np.diff(hits) > 1) | (np.diff(owner) > 0))) if len(hits) else hits
        last = np.append(new[1:], len(hits)) - 1 if len(hits) else hits
        shift = frame["start"].to_numpy() - index.starts[:-1]
        begin, end = hits[new] + shift[owner[new]], hits[last] + shift[owner[new]] + length
        return pa.table({"row": frame["row"].to_numpy()[owner[new]], "start": begin, "end": end})

    return bucketed.groupBy("bucket").applyInArrow(mark, "row long, start long, end long")


def _counted_matches(pieces: DataFrame, length: int) -> DataFrame:
    """The same for pieces of crowded keys, by counting the hashes of their windows."""

    def windows(batches):
        for batch in batches:
            data, offsets = flat(batch.column("text"))
            for i in range(batch.num_rows):
                sums = prefix_sums(BYTE_CODES[data[offsets[i] : offsets[i + 1]]])
                at = np.arange(len(sums) - length)
                row = batch.slice(i, 1)
                same = [pa.array(np.full(len(at), row.column(c)[0].as_py())) for c in ("key", "piece", "row", "single")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(at + row.column("start")[0].as_py()), pa.array(span_hashes(sums, at, at + length).view(np.int64))],
                    names=["key", "piece", "row", "single", "start", "window"],
                )

    made = saved(pieces.mapInArrow(windows, "key long, piece long, row long, single boolean, start long, window long"), "repeat_windows")
    shared = made.groupBy("key", "window").agg(F.min("piece").alias("x"), F.max("piece").alias("y")).filter("x <> y").select("key", "window")
    return made.filter("single").join(shared, ["key", "window"]).select("row", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row, spans``: byte ranges of each text of ``row, text`` that a repeated window of ``length`` bytes covers.

    ``row`` identifies equal rows; rows that share it have equal texts and count as copies.
    """
    pieces = saved(text_pieces(docs, length), "repeat_pieces")
    distinct = pieces.groupBy("piece", "left", "right").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "n")).alias("at"))
    distinct = saved(distinct.select("piece", "left", "right", "copies", "at.*"), "repeat_distinct_pieces")
    keyed = distinct.withColumn("key", F.explode(F.array("left", "right"))).filter("key <> 0").drop("left", "right")
    met = saved(keyed.groupBy("key").agg(F.count("*").alias("met")).filter("met > 1"), "repeat_keys")
    near = keyed.join(met, "key").select("row", "start", "n", "piece", "key", (F.col("copies") == 1).alias("single"), (F.col("met") > CROWDED).alias("crowded"))
    near = saved(_piece_texts(docs, near, length), "repeat_piece_texts")
    whole = pieces.join(distinct.filter("copies > 1").select("piece"), "piece").select("row", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))
    spans = whole.unionByName(_indexed_matches(near.filter("not crowded"), length)).unionByName(_counted_matches(near.filter("crowded"), length))
    return spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add ``kept`` (the text's bytes outside repeated spans), ``n_removed`` and ``n_spans`` to ``docs``.

    A null text counts as empty.  A passage has ``length`` bytes or more; it is removed wherever it stands, its first place included,
    and judged on the text as given.  Other columns pass through.
    """
    rows = docs.drop("kept", "n_removed", "n_spans", "_row", "_spans").withColumn("_row", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select(F.col("_row").alias("row"), F.col("text").cast("binary").alias("text")), length)
    joined = rows.join(spans.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")), "_row", "left")

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat(part.column("text"))
        lists = part.column("_spans")
        owner = pc.list_parent_indices(lists).to_numpy()
        begin, end = (pc.struct_field(lists.flatten(), [i]).to_numpy(zero_copy_only=False) for i in (0, 1))
        # How many spans cover each byte: one more from where a span begins, one less where it ends.
        steps = np.zeros(len(data) + 1, np.int64)
        np.add.at(steps, offsets[owner] + begin, 1)
        np.add.at(steps, offsets[owner] + end, -1)
        gone = np.cumsum(steps)[:-1] > 0
        first = gone & np.append(True, ~gone[:-1])[: len(gone)]
        first[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
        removed, runs = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, first))
        left = np.append(0, np.cumsum(~gone))[offsets]
        whole = data[~gone].tobytes()
        kept = [whole[a:b] for a, b in zip(left, left[1:])]
        own = [(n, c) for n, c in zip(part.schema.names, part.columns) if n not in ("_row", "_spans")]
        return pa.RecordBatch.from_arrays(
            [c for _, c in own] + [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=[n for n, _ in own] + ["kept", "n_removed", "n_spans"],
        )

    return over_slices(joined, "text", cut, extended(docs.drop("kept", "n_removed", "n_spans", "_row", "_spans"), kept=BinaryType(), n_removed=LongType(), n_spans=LongType()))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once passages of 400 bytes that stand elsewhere too are removed."""
    cut = without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
