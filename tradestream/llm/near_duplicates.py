"""Near-duplicate documents by MinHash sketches, confirmed on their full shingle sets.

A sketch has one coordinate a bin.  Rounds of hashing throw every shingle into a bin; a bin
keeps the least value of the first round that reached it.  Late rounds go through the bins
in turn, so every coordinate fills however short the text, and two sets agree in a coordinate
with the probability of their similarity.  Documents that agree in a whole band of coordinates
are compared on their full sets.

Copies never meet in pairs.  Equal sets are one node, and the members of a band's bucket are
compared with the one that meets most others.  Members that this leaves outside its component
are compared with the next ``PARTNERS`` members of each bucket they are in by the same order, which
joins nearly all that belong together; those still apart are then compared with everyone else in
their buckets, so no link is lost to the order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestream.llm.graph import connected_components
from tradestream.llm.text import flat, mix, over_slices, saved, word_hashes
from tradestream.sources.tables import read_table

PERCENT = 80
BANDS, ROWS = 32, 6
BINS = BANDS * ROWS
# Two bits of each coordinate give a cheap bound: sets alike by PERCENT differ in 38 of 384 bits
# on average with a deviation of 7, so more than MOST_BITS apart means that they are not.
MOST_BITS = 86
# Every item of a set flips one of these bits, so two sets differ in at least as many items as bits.
PARITY_BITS = 1024
PARTNERS = 16
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    h = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        h = mix(h * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - size + 1 + i])
    return np.unique(h)


def sketch(items: np.ndarray) -> np.ndarray:
    """One coordinate a bin for a non-empty set of hashes."""
    bins = np.full(BINS, _EMPTY)
    step, start = -(-2 * BINS // len(items)), 0
    while start < 2 * BINS:
        rounds = np.arange(start, min(start + step, 2 * BINS), dtype=np.uint64)[:, None]
        h = mix(items[None, :] + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        place = np.where(rounds < BINS, h % np.uint64(BINS), rounds - np.uint64(BINS)).astype(np.int64)
        np.minimum.at(bins, place.ravel(), (rounds << np.uint64(55) | h >> np.uint64(9)).ravel())
        start += step
        if (bins != _EMPTY).all():
            break
    return bins


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.array(list(rows.view(np.int64)), pa.list_(pa.int64()))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, row, n_shingles, node, bands, bits, parity`` of every document of ``doc_id, row, text``.

    ``node`` is a 64-bit hash of the whole set, the same for equal sets.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        words, first = word_hashes(*flat(part.column("text")))
        sets = [shingles(words[a:b], size) for a, b in zip(first[:-1], first[1:])]
        full = np.array([len(s) for s in sets])
        coordinates = mix(np.array([sketch(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets]))
        bands = coordinates.reshape(len(sets), BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS)).copy()
        for i in range(ROWS):
            keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, i])
        bits = np.packbits(np.concatenate([coordinates & np.uint64(1), coordinates >> np.uint64(1) & np.uint64(1)], axis=1).astype(np.uint8), axis=1)
        parity = np.packbits(np.array([np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1 for s in sets], np.uint8).reshape(len(sets), PARITY_BITS), axis=1)
        node = mix(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64) + full.astype(np.uint64))
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("row"), pa.array(full, pa.int64()), pa.array(node.view(np.int64)), _lists(keys), _lists(np.ascontiguousarray(bits)), _lists(parity)],
            names=["doc_id", "row", "n_shingles", "node", "bands", "bits", "parity"],
        )

    return over_slices(docs, "text", work, "doc_id long, row long, n_shingles long, node long, bands array<long>, bits array<long>, parity array<long>")


def _bits_apart(a: str, b: str, bits: int):
    apart = F.lit(0)
    for i in range(bits // 64):
        apart = apart + F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i))))
    return apart


def _may_be_alike(a: str, b: str):
    """Bounds that no pair of alike sets breaks: set sizes, differing items, and sketch bits up to a chance of 1e-9."""
    sizes = 100 * F.least(f"{a}.n", f"{b}.n") >= PERCENT * F.greatest(f"{a}.n", f"{b}.n")
    sketched = _bits_apart(f"{a}.bits", f"{b}.bits", 2 * BINS) <= MOST_BITS
    differing = _bits_apart(f"{a}.parity", f"{b}.parity", PARITY_BITS) * (100 + PERCENT)
    return sizes & sketched & (differing <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - PERCENT))


def confirmed_links(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are alike; ``texts`` holds ``node, text`` once a node."""
    left, right = (texts.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")

    def compare(batches):
        for batch in batches:
            keep, texts_a, texts_b = [], batch.column("text_a"), batch.column("text_b")
            for at in range(0, batch.num_rows, 64):
                sets = []
                for column in (texts_a, texts_b):
                    words, first = word_hashes(*flat(column.slice(at, 64)))
                    sets.append([shingles(words[i:j], size) for i, j in zip(first[:-1], first[1:])])
                for x, y in zip(*sets):
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    Linked documents share ``component_id``, the smallest doc_id of their component, which alone
    is kept.  Words are parted by white space, A-Z lower-cased; a text of fewer than ``size`` words
    is one shingle, and a null or empty text is linked with nothing.  Equal texts under one doc_id
    stay separate rows.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    made = saved(sketches(source, size), "near_duplicate_sketches")
    full = made.filter("n_shingles > 0")
    nodes = full.groupBy("node").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id"))
    nodes = full.select("node", "row", "n_shingles", "bands", "bits", "parity").join(nodes, ["node", "row"]).dropDuplicates(["node"])
    nodes = saved(nodes, "near_duplicate_nodes")

    members = nodes.select("node", F.explode("bands").alias("band"))
    members = saved(members.join(members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"), "near_duplicate_buckets")
    # The member that meets most others is the likeliest to be what the others were edited from.
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    place = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("met"), F.desc("node")))
    members = saved(members.join(met, "node").select("band", "node", place.alias("place")), "near_duplicate_members")
    leads = members.filter("place = 1").select("band", "node")
    led = members.join(leads.withColumnRenamed("node", "lead"), "band").filter("node <> lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    brief = nodes.select("node", F.struct(F.col("n_shingles").alias("n"), "bits", "parity").alias("facts"))

    def links(pairs: DataFrame) -> DataFrame:
        near = pairs.join(brief.select(F.col("node").alias("a"), F.col("facts").alias("fa")), "a").join(brief.select(F.col("node").alias("b"), F.col("facts").alias("fb")), "b")
        return confirmed(near.filter(_may_be_alike("fa", "fb")).select("a", "b"))

    def confirmed(near: DataFrame) -> DataFrame:
        near = saved(near, "near_duplicate_pairs")
        wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "row"), "node")
        texts = source.select("row", "text").join(wanted, "row").dropDuplicates(["node"]).select("node", "text")
        return confirmed_links(near, saved(texts, "near_duplicate_texts"), size)

    def sides(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Bucket members outside the component of their bucket's lead, and all members of such buckets."""
        placed = members.join(groups, "node", "left").select("band", "node", "place", F.coalesce("component", "node").alias("component"))
        main = placed.join(leads, ["band", "node"]).select("band", F.col("component").alias("main"))
        apart = placed.join(main, "band").filter("component <> main")
        others = placed.join(apart.select("band").distinct(), "band", "left_semi")
        one, two = (d.select("band", F.col("node").alias(k), F.col("component").alias(f"c{k}"), *more) for d, k, more in ((apart, "a", []), (others, "b", ["place"])))
        return one, two

    found = saved(links(led.distinct()), "near_duplicate_links")
    one, two = sides(saved(connected_components(found), "near_duplicate_groups"))
    across = one.join(two.filter(F.col("place") <= PARTNERS), "band").filter("ca <> cb")
    found = saved(found.unionByName(links(across.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())), "near_duplicate_links")
    # Whatever is still apart meets the rest of its buckets; the bounds are tested inside the join, so only likely pairs leave it.
    one, two = sides(saved(connected_components(found), "near_duplicate_groups"))
    one = one.join(brief.select(F.col("node").alias("a"), F.col("facts").alias("fa")), "a")
    two = two.filter(F.col("place") > PARTNERS).join(brief.select(F.col("node").alias("b"), F.col("facts").alias("fb")), "b")
    rest = one.join(two, "band").filter((F.col("ca") != F.col("cb")) & _may_be_alike("fa", "fb"))
    found = found.unionByName(confirmed(rest.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()))
    groups = saved(connected_components(found), "near_duplicate_groups")

    named = nodes.select("node").join(groups, "node").join(full.groupBy("node").agg(F.min("doc_id").alias("first_id")), "node")
    lowest = saved(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "near_duplicate_names")
    linked = named.join(lowest, "component").select("node", "component_id")
    alone = full.groupBy("node").agg(F.min("doc_id").alias("first_id")).join(linked, "node", "left")
    ids = saved(alone.select("node", F.coalesce("component_id", "first_id").alias("component_id")), "near_duplicate_ids")
    named = full.select("doc_id", "n_shingles", "node").join(ids, "node").drop("node")
    empty = made.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.unionByName(empty).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose pairs of words are alike by 80 % or more, and which one to keep."""
    return near_duplicate_groups(read_table(spark, root, "documents"), size=2)
