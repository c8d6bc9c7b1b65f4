"""Scoring text quality from simple statistics, learned from labelled documents.

Random Fourier features of the statistics stand in for a Gaussian kernel.  Each task adds
up its part of the normal equations; their solution is a ridge regression, and isotonic
regression turns its output into the share of good documents at that score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.llm.text import flat, over_slices, saved, word_spans
from tradestream.sources.tables import read_table

FEATURES = 160
BANDWIDTH = 4.0
RIDGE = 1e-3
TRAINING_DOCS = 100_000  # labelled documents used at most, about, chosen by hash
GOOD_FROM = 0.3

# Kinds of bytes counted in a text.
_KINDS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t",
    "line": b"\n\r",
    "stop": b".,;:?'",
    "shout": b"!",
    "mark": b"#$%&*|+=<>{}[]()\\/^~_@\"`-",
    "other": bytes(range(128, 256)),
}


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics a text: shares of byte kinds, word shapes and sizes; zeros if empty."""
    length = np.diff(offsets)
    per_byte = 1 / np.maximum(length, 1)
    columns = []
    for kind in _KINDS.values():
        table = np.zeros(256, np.int64)
        table[list(kind)] = 1
        sums = np.append(0, np.cumsum(table[data]))
        columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) * per_byte)
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    per_word = 1 / np.maximum(n_words, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.append(0.0, np.cumsum(flags.astype(float)))
        return (sums[first[1:]] - sums[first[:-1]]) * per_word

    sizes = ends - starts
    symbol = np.zeros(256, bool)
    symbol[list(_KINDS["mark"] + _KINDS["shout"])] = True
    last = data[ends - 1] if len(ends) else data
    opening = data[starts] if len(starts) else data
    columns += [share(sizes) / 10, share(sizes > 12), share(sizes == 1), share(symbol[last]), share((opening >= 65) & (opening <= 90)), np.log1p(n_words) / 5, np.log1p(length) / 5]
    return np.column_stack(columns)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, stats``: the statistics of every whole text."""

    def measure(part: pa.RecordBatch) -> pa.RecordBatch:
        stats = text_statistics(*flat(part.column("text")))
        return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(stats), pa.list_(pa.float64()))], names=["doc_id", "stats"])

    return over_slices(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "text", measure, "doc_id long, stats array<double>")


class QualityModel:
    """Centre and scale of the statistics, random features, ridge weights and calibration steps."""

    def __init__(self, mean, scale, seed: int = 7):
        self.mean, self.scale = np.asarray(mean, float), np.maximum(np.asarray(scale, float), 1e-6)
        draw = np.random.default_rng(seed)
        self.turn = draw.normal(0, 1 / BANDWIDTH, (len(self.mean), FEATURES))
        self.shift = draw.uniform(0, 2 * np.pi, FEATURES)
        self.weights = np.zeros(FEATURES + 1)
        self.steps = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -10, 10)
        return np.column_stack([np.cos(z @ self.turn + self.shift) * np.sqrt(2 / FEATURES), np.ones(len(z))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        # A small share of the uncalibrated value keeps the order inside a step.
        raw = self.raw(stats)
        return np.clip(0.999 * np.interp(raw, *self.steps) + 0.001 * np.clip(raw, 0, 1), 0, 1)


def isotonic_steps(x: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins of rising ``x`` until their share of good rows never falls."""
    pools: list[list[float]] = []
    for at, g, k in zip(x, good, n):
        pools.append([at * k, g, k])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            top = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], top)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def _stacked(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on ``stats, label`` (0 to 1).  Without rows, every score is a half.

    The driver receives sums whose size depends on the number of features alone.
    """
    spread = rows.select(F.posexplode("stats")).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("scale")).orderBy("pos").collect()
    model = QualityModel([r.mean for r in spread] or [0.0], [r.scale for r in spread] or [1.0])
    if not spread:
        return model

    def sums(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for b in batches:
            if b.num_rows:
                z, y = model.features(_stacked(b.column("stats"))), b.column("label").to_numpy(zero_copy_only=False)
                total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    found = rows.mapInArrow(sums, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    total[found["at"]] = found["value"]
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * total[-1, -2] * np.eye(FEATURES + 1) / FEATURES, total[:, -1])

    def bins(batches):
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.round(np.clip(model.raw(_stacked(b.column("stats"))), -1, 2), 3)), b.column("label")], names=["x", "label"])

    table = rows.mapInArrow(bins, "x double, label double").groupBy("x").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("x").toPandas()
    model.steps = isotonic_steps(*(table[c].to_numpy(float) for c in ("x", "good", "n")))
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of :func:`document_statistics`."""

    def apply(batches):
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(_stacked(b.column("stats"))))], names=["doc_id", "score"])

    return stats.select("doc_id", "stats").mapInArrow(apply, "doc_id long, score double")


def held_out(doc_id) -> F.Column:
    """One of five documents measures and never teaches."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out.

    Repeated labels of a document count as their mean; null labels teach nothing.
    """
    stats = saved(document_statistics(read_table(spark, root, "documents")), "quality_statistics")
    labels = read_table(spark, root, "labels").filter(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.avg("quality").alias("label")).filter("label is not null")
    n = labels.count()
    labels = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.lit(n) < F.lit(1_000_000 * TRAINING_DOCS))
    model = fit_quality(saved(stats.join(labels, "doc_id").select("stats", "label"), "quality_training"))
    scored = score_quality(stats, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
