"""Naming a document's language by rank-order n-gram profiles.

A profile lists a language's most frequent n-grams (1 to 3 bytes of UTF-8, A-Z
lower-cased, everything that is no letter as a blank).  A document's own most frequent
n-grams are ranked alike, and the language whose ranks are least out of place wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tradestream.llm.text import extended, flat, over_slices, saved
from tradestream.sources.tables import read_table

PROFILE_SIZE = 400
DOCUMENT_SIZE = 300
TRAINING_DOCS = 20_000  # a language, chosen by hash
UNKNOWN = "und"

_FOLD = np.zeros(256, dtype=np.uint32)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as numbers, and how often each occurs; blanks run together."""
    codes = _FOLD[text]
    codes = np.concatenate([[np.uint32(0)], codes[(codes > 0) | np.append(True, codes[:-1] > 0)], [np.uint32(0)]]).astype(np.uint32)
    pairs = codes[:-1] << np.uint32(8) | codes[1:]
    triples = pairs[:-1] << np.uint32(8) | codes[2:]
    every = np.concatenate([codes[codes > 0], pairs[pairs > 255] | np.uint32(1 << 24), triples[(triples >> 8 & 0xFF) > 0] | np.uint32(1 << 25)])
    every.sort()
    edge = np.flatnonzero(np.append(True, every[1:] != every[:-1])) if len(every) else np.zeros(0, np.int64)
    return every[edge], np.diff(np.append(edge, len(every)))


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, ties by number."""
    order = np.lexsort((grams, -counts))[:size]
    return grams[order]


def language_profiles(labelled: DataFrame, per_language: int = TRAINING_DOCS) -> dict[str, list[int]]:
    """Learn profiles from ``doc_id, text, lang``; rows with null text or lang teach nothing.

    About ``per_language`` documents of each language, chosen by the hash of their id, are read.  The
    counts are summed by Spark; the driver gets ``PROFILE_SIZE`` numbers a language.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("_n"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("_n") < F.lit(1_000_000 * per_language)
    sample = labelled.select("doc_id", "lang", "text").join(saved(sizes, "language_sizes"), "lang").filter(chance)

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat(part.column("text"))
        langs = np.array(part.column("lang").to_pylist(), dtype=object)
        out = {"lang": [], "gram": [], "n": []}
        for lang in sorted(set(langs)):
            own = [data[offsets[i] : offsets[i + 1]] for i in np.flatnonzero(langs == lang)]
            grams, counts = _grams(np.concatenate([x for t in own for x in (t, np.zeros(1, np.uint8))]))
            out["lang"] += [lang] * len(grams)
            out["gram"] += grams.tolist()
            out["n"] += counts.tolist()
        return pa.RecordBatch.from_pydict(out, schema=pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())]))

    counts = over_slices(sample.select("lang", "text"), "text", count, "lang string, gram long, n long")
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Profiles:
    """Ranks of every profile n-gram in every language, ready for look-ups."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p] or [0], dtype=np.uint32))
        self.ranks = np.full((len(self.names), len(self.grams) + 1), PROFILE_SIZE, dtype=np.int64)
        for row, name in enumerate(self.names):
            self.ranks[row, np.searchsorted(self.grams, np.array(profiles[name], dtype=np.uint32))] = np.arange(len(profiles[name]))

    def nearest(self, text: np.ndarray) -> tuple[str, float]:
        """The least displaced language, and 1 minus its displacement's share of the greatest possible."""
        own = _ranked(*_grams(text), DOCUMENT_SIZE)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        at = np.where(self.grams[at] == own, at, len(self.grams))
        ranks = self.ranks[:, at]
        apart = np.where(ranks == PROFILE_SIZE, PROFILE_SIZE, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(apart))
        return self.names[best], float(1 - apart[best] / (PROFILE_SIZE * len(own)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``; only ``text`` is looked at.

    Text that is null or has no letter gets ``und`` and score 0.  Other columns pass through.
    """
    known = Profiles(profiles)

    def name(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flat(part.column("text"))
        letters = part.column("_letters").to_pylist()
        found = [known.nearest(data[a:b]) if ok else (UNKNOWN, 0.0) for a, b, ok in zip(offsets[:-1], offsets[1:], letters)]
        columns = [c for n, c in zip(part.schema.names, part.columns) if n != "_letters"]
        names = [n for n in part.schema.names if n != "_letters"]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=[*names, "lang_pred", "score"],
        )

    docs = docs.drop("lang_pred", "score", "_letters")
    schema = extended(docs, lang_pred=StringType(), score=DoubleType())
    lettered = docs.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return over_slices(lettered, "text", name, schema)


def in_training(doc_id) -> F.Column:
    """Three of four documents teach; the others measure."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 != 2, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, root, "documents")
    profiles = language_profiles(docs.filter(in_training(F.col("doc_id"))))
    named = identify_languages(docs.select("doc_id", "text"), profiles)
    # The text is only needed inside the tasks that name the language.
    return named.select("doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "lang_pred", "score")
