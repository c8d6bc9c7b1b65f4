"""Grouping spelling variants: rare words beside frequent words one edit away.

Every word's possible edits are generated inside the tasks and probed against Bloom
filters of the vocabulary, one a word length.  Only edits that a filter lets through are
shuffled, to a join with the vocabulary that removes the false ones.  The filters are sized
by the vocabulary up to ``FILTER_SLOTS``; a larger vocabulary means more false candidates,
never a lost one.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradestream.llm.text import mix, powers, saved, slices

LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + "".join(map(chr, range(0xC0, 0x100)))
LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES = 5  # a form is so many times as frequent
FILTER_SLOTS = 1 << 20  # 64 bits each: 8 MB at most in all
WORDS_AT_ONCE = 500_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_RUNS = re.compile(f"[A-Za-zÀ-ÿ]{{{LEAST_LETTERS},}}")
_ALPHABET = np.array([ord(c) for c in LETTERS if not "A" <= c <= "Z"])
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n``: the runs of letters in ``text``, A-Z lower-cased, that are long and frequent enough."""

    def emit(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    def count(batches):
        seen: Counter = Counter()
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                seen.update(_RUNS.findall((text or b"").translate(_LOWER).decode()))
            if len(seen) > WORDS_AT_ONCE:
                yield emit(seen)
                seen = Counter()
        yield emit(seen)

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1).astype(np.int64)


def _probe(h: np.ndarray) -> np.ndarray:
    """Four of the 64 bits of a filter slot."""
    one = np.uint64(1)
    bits = one << (h & np.uint64(63))
    for shift in (6, 12, 18):
        bits = bits | one << (h >> np.uint64(shift) & np.uint64(63))
    return bits


def _hash(letters: np.ndarray) -> np.ndarray:
    return (_CODES[letters] * powers(letters.shape[1])[0]).sum(axis=1, dtype=np.uint64)


def bloom_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """Word length -> filter slots, merged by Spark; lengths share the slots by their word counts."""
    lengths = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    total = sum(lengths.values())
    slots = {k: max(16, min(n // 2, FILTER_SLOTS * n // total)) for k, n in lengths.items()}

    def place(batches):
        for batch in batches:
            frame = pd.DataFrame({"word": batch.column("word").to_pylist()})
            for length, own in frame.groupby(frame["word"].str.len())["word"]:
                h = mix(_hash(_letters(list(own))))
                at = (h >> np.uint64(24)) % np.uint64(slots[length])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(h), length)), pa.array(at.view(np.int64)), pa.array(_probe(h).view(np.int64))], names=["length", "slot", "bits"])

    merged = words.select("word").mapInArrow(place, "length long, slot long, bits long").groupBy("length", "slot").agg(F.bit_or("bits").alias("bits")).toPandas()
    filters = {k: np.zeros(n, np.uint64) for k, n in slots.items()}
    for length, own in merged.groupby("length"):
        filters[length][own["slot"].to_numpy()] = own["bits"].to_numpy().view(np.uint64)
    return filters


def _passing(filters: dict[int, np.ndarray], length: int, h: np.ndarray) -> np.ndarray:
    own, h = filters[length], mix(h)
    bits = _probe(h)
    return own[((h >> np.uint64(24)) % np.uint64(len(own))).astype(np.int64)] & bits == bits


def edits(words: list[str], filters: dict[int, np.ndarray]) -> list[tuple[str, str]]:
    """(word, edit) for deletions and replacements that the filters let through; words of one length."""
    letters, length = _letters(words), len(words[0])
    up = powers(length)[0]
    values = _CODES[letters]
    whole = (values * up).sum(axis=1, dtype=np.uint64)
    found = []
    for i in range(length):
        if length - 1 in filters:
            rest = np.delete(letters, i, axis=1)
            found += [(words[r], words[r][:i] + words[r][i + 1 :]) for r in np.flatnonzero(_passing(filters, length - 1, _hash(rest)))]
        others = (whole - values[:, i] * up[i])[:, None] + _CODES[_ALPHABET] * up[i]
        hit = _passing(filters, length, others) & (letters[:, i : i + 1] != _ALPHABET)
        found += [(words[r], words[r][:i] + chr(_ALPHABET[c]) + words[r][i + 1 :]) for r, c in zip(*np.nonzero(hit))]
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words of ``word, n`` that differ by one letter added, dropped or replaced."""
    filters = words.sparkSession.sparkContext.broadcast(bloom_filters(words))

    def generate(batches):
        for batch in batches:
            frame = pd.DataFrame({"word": batch.column("word").to_pylist(), "n": batch.column("n").to_pylist()})
            for _, own in frame.groupby(frame["word"].str.len()):
                counts = dict(zip(own["word"], own["n"]))
                names = list(counts)
                for at in range(0, len(names), 2_000):
                    pairs = edits(names[at : at + 2_000], filters.value)
                    yield pa.RecordBatch.from_pydict({"word": [p[0] for p in pairs], "near": [p[1] for p in pairs], "n": [counts[p[0]] for p in pairs]}, schema=shape)

    shape = pa.schema([("word", pa.string()), ("near", pa.string()), ("n", pa.int64())])
    # The vocabulary may come out of few tasks; its edits are work for all.
    spread = words.repartition(words.sparkSession.sparkContext.defaultParallelism * 4, "word")
    candidates = spread.mapInArrow(generate, "word string, near string, n long").distinct()
    true = saved(candidates.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"), "spelling_pairs")
    longer = true.filter(F.length("near") < F.length("word")).select(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return true.select("word", "near", "near_n").unionByName(longer)


def spelling_forms(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a vocabulary of distinct ``word, n``.

    A word's form is its most frequent near word (ties: the first in code-point order) if that is
    ``TIMES`` times as frequent; the root is where following forms ends.
    """
    words = saved(words, "spelling_words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= TIMES * F.col("n")
    formed = saved(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")
        ),
        "spelling_forms",
    )
    # Each pass doubles the distance followed; counts rise fivefold a step, so chains are short.
    ways = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = saved(ways.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling_roots")
        if ways.filter("moved").isEmpty():
            break
        ways = ways.drop("moved")
    return formed.join(ways.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
