"""Finding licence notices by the positions of their rarest words.

Each notice is a template of words.  How many documents hold each template word is
counted over the whole corpus; a document is only compared with a template where it
has the template's rarest word.  The place of that word fixes where the template would
start; postings of the template's other rare words vote for such starts, and the best
start is accepted when the notice's key phrase stands in the text around it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.llm.text import over_slices
from tradestream.sources.tables import read_table

# Short names: found wherever their words stand side by side.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
# Opening words of common licence notices, each with a phrase that must be present.
NOTICES = {
    "mit-notice": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        "permission is hereby granted",
    ),
    "apache-notice": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "except in compliance with the license",
    ),
    "gpl-notice": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
        "gnu general public license",
    ),
    "bsd-notice": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    "mpl-notice": (
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
    ),
    "isc-notice": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "with or without fee is hereby granted",
    ),
    "cc-notice": (
        "this work is licensed under a creative commons attribution international license",
        "creative commons attribution",
    ),
}
RARE_WORDS = 6
LEAST_SHARE = 0.6

# Bytes that separate words, and A-Z lower-cased.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_FOLD).split()


def _templates() -> dict[str, list[bytes]]:
    return {k: v.encode().split() for k, v in PHRASES.items()} | {k: v[0].encode().split() for k, v in NOTICES.items()}


def licence_word_counts(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each template word occurs; one row a template word reaches the driver."""
    vocabulary = frozenset(w for t in _templates().values() for w in t)

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        seen: Counter = Counter()
        for text in part.column("text").to_pylist():
            seen.update(vocabulary.intersection(words_of(text or b"")))
        return pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    counts = over_slices(docs.select(F.col("text").cast("binary").alias("text")), "text", count, "word binary, n long")
    found = {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: found.get(w, 0) for w in vocabulary}


class TemplateIndex:
    """Postings of each template's rarest words, and the check of a template against a text."""

    def __init__(self, counts: dict[bytes, int]):
        self.postings: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        self.templates = _templates()
        self.rare: dict[str, int] = {}
        for label, words in self.templates.items():
            order = sorted(range(len(words)), key=lambda i: (counts.get(words[i], 0), i))
            chosen = order[:1] if label in PHRASES else order[:RARE_WORDS]
            self.rare[label] = len(chosen)
            for i in chosen:
                self.postings[words[i]].append((label, i))
        self.words = frozenset(self.postings)
        self.weight = {w: math.log1p(1e12 / (1 + counts.get(w, 0))) for t in self.templates.values() for w in t}

    def match(self, words: list[bytes]) -> dict[str, tuple[list[int], float]]:
        """Label -> (starts in words, share of the template's word weight found in place)."""
        if self.words.isdisjoint(words):
            return {}
        votes: dict[str, Counter] = defaultdict(Counter)
        for at, word in enumerate(words):
            if word in self.words:
                for label, i in self.postings[word]:
                    votes[label][at - i] += 1
        found = {}
        for label, starts in votes.items():
            template = self.templates[label]
            if label in PHRASES:
                places = sorted(s for s in starts if s >= 0 and words[s : s + len(template)] == template)
                if places:
                    found[label] = (places, 1.0)
                continue
            whole = sum(self.weight[w] for w in template)
            phrase = b" " + NOTICES[label][1].encode() + b" "
            kept, best = [], 0.0
            for s, n in starts.items():
                if 2 * n < self.rare[label]:
                    continue
                near = words[max(0, s) : s + len(template)]
                share = sum(self.weight[w] for w, x in zip(template[max(0, -s) :], near) if w == x) / whole
                if share >= LEAST_SHARE and phrase in b" " + b" ".join(near) + b" ":
                    kept.append(max(0, s))
                    best = max(best, share)
            if kept:
                found[label] = (sorted(kept), best)
        return found


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of each document of ``doc_id, text``.

    Null text counts as empty and finds nothing; repeated rows each keep a row.  ``n_base``,
    ``first_word`` and ``last_word`` are about the short phrases, ``notice_starts`` about the notices.
    ``score`` is the best share of a template found in place.
    """
    index = TemplateIndex(licence_word_counts(docs))

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in part.column("text").to_pylist():
            words = words_of(text or b"")
            found = index.match(words)
            base = {k: v[0] for k, v in found.items() if k in PHRASES}
            places = [s for starts in base.values() for s in starts]
            out.append(
                {
                    "n_words": len(words),
                    "n_base": len(places),
                    "first_word": min(places, default=None),
                    "last_word": max(places, default=None),
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(found)),
                    "score": float(np.clip(max((v[1] for v in found.values()), default=0.0), 0, 1)),
                    "notice_starts": sorted({s for k, v in found.items() if k not in PHRASES for s in v[0]}),
                }
            )
        made = pa.RecordBatch.from_pylist(out, schema=shape)
        return pa.RecordBatch.from_arrays([part.column("doc_id"), *made.columns], names=["doc_id", *made.schema.names])

    shape = pa.schema(
        [(k, pa.int64()) for k in ("n_words", "n_base", "first_word", "last_word")]
        + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notice_starts", pa.list_(pa.int64()))]
    )
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, notice_starts array<long>"
    )
    return over_slices(source, "text", scan, schema)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, to keep or leave out files by their terms."""
    return find_licences(read_table(spark, root, "documents"))
