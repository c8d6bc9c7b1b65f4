"""Packing documents into training sequences of several permitted lengths.

Documents are dealt to shards by hash and packed best-fit, longest first: a piece goes to the
open bin it fills most closely.  When none has room, the bin size is opened that costs least
for each word it can still be expected to hold.  Bins that stay part-filled are opened again
and packed together with those of other shards, and at last every bin shrinks to the smallest
permitted length that holds its contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.llm.text import saved, word_count
from tradestream.sources.tables import read_table

CAPACITIES = (256, 512, 1024, 2048, 4096)  # words
BIN_COST = 8  # words that starting one more sequence is worth
FULL_ENOUGH = 0.97
SHARD_PIECES = 100_000
_PLACED = "row long, piece long, size long, bin string, capacity long, position long"


def best_fit(sizes: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, list[int]]:
    """The bin of each piece, and the capacity of each bin; no piece may exceed the largest capacity."""
    largest = max(capacities)
    open_bins: list[list[int]] = [[] for _ in range(largest + 1)]  # by room left
    rooms = 0  # bit r is set while a bin with room r is open
    bins = np.zeros(len(sizes), np.int64)
    made: list[int] = []
    ahead = int(sizes.sum())
    for at in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[at])
        ahead -= size
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: ((c + BIN_COST) / max(1, min(c, size + ahead)), c))
            chosen = len(made)
            made.append(room)
        bins[at] = chosen
        left = room - size
        if left:
            open_bins[left].append(chosen)
            rooms |= 1 << left
    return bins, made


def _packed(frame, name: str, capacities: tuple[int, ...]) -> pa.Table:
    frame = frame.sort_values(["size", "row", "piece"], ascending=[False, True, True], ignore_index=True)
    bins, _ = best_fit(frame["size"].to_numpy(), capacities)
    frame["bin"] = bins
    held = frame.groupby("bin")["size"].transform("sum")
    limits = np.array(sorted(capacities))
    frame["capacity"] = limits[np.searchsorted(limits, held)]
    frame["position"] = frame.groupby("bin")["size"].cumsum() - frame["size"]
    frame["bin"] = name + "-" + frame["bin"].astype(str)
    return pa.Table.from_pandas(frame[["row", "piece", "size", "bin", "capacity", "position"]], preserve_index=False)


def pack(pieces: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Add ``bin, capacity, position`` to ``row, piece, size``, with sizes from 1 to the largest capacity.

    Each round packs what the last one left in part-filled bins, in a quarter of its shards.
    """
    done, rest = None, saved(pieces, "packing_pieces")
    shards, level = max(1, rest.count() // SHARD_PIECES), 0
    while True:

        def place(table: pa.Table, level: int = level) -> pa.Table:
            return _packed(table.select(["row", "piece", "size"]).to_pandas(), f"{level}-{table['shard'][0]}", capacities)

        # Pieces of one document part ways too, so no document fills a shard.
        made = rest.withColumn("shard", F.pmod(F.xxhash64("row", "piece", F.lit(level)), F.lit(shards)))
        made = saved(made.groupBy("shard").applyInArrow(lambda table: place(table), _PLACED), "packing_round")
        if shards == 1:
            return made if done is None else done.unionByName(made)
        loose = made.groupBy("bin").agg((F.sum("size") < FULL_ENOUGH * F.first("capacity")).alias("loose")).filter("loose").select("bin")
        full = made.join(loose, "bin", "left_anti").select(*made.columns)
        done = full if done is None else done.unionByName(full)
        rest = saved(made.join(loose, "bin", "left_semi").select("row", "piece", "size"), "packing_pieces")
        shards, level = min(shards // 4 + 1 if shards > 4 else 1, max(1, rest.count() // SHARD_PIECES)), level + 1


def packed_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Where the words of every row of ``doc_id, text`` go.

    A document longer than the largest capacity fills whole bins and packs the rest.  Columns:
    ``doc_id``, ``piece`` (from 0), ``first_word`` of the piece in the document, ``size`` in words, ``bin``,
    ``capacity`` of the bin, ``position`` in the bin.  Repeated rows are packed once each; a document
    without words has one row of size 0 and no bin.
    """
    largest = max(capacities)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_count(F.col("text")).alias("words"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "packing_documents")
    last = F.greatest(F.floor((F.col("words") - 1) / largest), F.lit(0)).cast("long")
    parts = rows.select("row", "words", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    size = F.least(F.lit(largest).cast("long"), F.col("words") - F.col("piece") * largest)
    packed = pack(parts.filter("words > 0").select("row", "piece", size.alias("size")), capacities)
    return rows.select("doc_id", "row").join(packed, "row", "left").select(
        "doc_id", F.coalesce("piece", F.lit(0)).alias("piece"), (F.coalesce("piece", F.lit(0)) * largest).alias("first_word"), F.coalesce("size", F.lit(0)).alias("size"), "bin", "capacity", "position"
    )


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_documents(read_table(spark, root, "documents"))
