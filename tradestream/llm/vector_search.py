"""Exact top-k search by inner product, with a KD-tree in each shard.

Vectors go to shards by median splits learned from a bounded sample, so a shard is a box.
Every query first searches its own shard.  Its k-th score then rules out the shards whose box
cannot hold a better product, and only the others are searched.  In a shard's tree the leaves
are visited from the best bound down, until none can reach the k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestream.llm.text import saved
from tradestream.sources.tables import read_table

SHARD_ROWS = 16_384
MOST_SHARDS = 4_096
SAMPLE_ROWS = 20_000  # vectors that choose the splits; every vector is searched
LEAF_ROWS = 128
QUERY_BLOCK = 2_048
SCALE = 1024
_HITS = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component as a double; null if any is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _rows(column) -> np.ndarray:
    """Vectors as a matrix; shorter ones end in zeros, which add nothing to a product."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max()) if len(sizes) else 0
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _fit(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) if matrix.shape[1] < width else matrix[:, :width]


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating-point units do the work where they are exact."""
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(1, rows.shape[1])
    if most < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def upper_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The greatest product each query can have in each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def median_splits(rows: np.ndarray, leaves: int) -> list[tuple[int, float]]:
    """Splits (dimension, value) of a balanced tree in heap order; ``leaves`` is a power of two."""
    groups, out = [rows], []
    while len(groups) < leaves:
        halves = []
        for g in groups:
            at = int(np.argmax(np.ptp(g, axis=0))) if len(g) else 0
            cut = float(np.median(g[:, at])) if len(g) else 0.0
            out.append((at, cut))
            halves += [g[g[:, at] < cut], g[g[:, at] >= cut]]
        groups = halves
    return out


def leaf_of(rows: np.ndarray, splits: list[tuple[int, float]]) -> np.ndarray:
    """The leaf each row falls into."""
    node = np.zeros(len(rows), np.int64)
    if splits:
        dims, cuts = np.array([s[0] for s in splits]), np.array([s[1] for s in splits])
        for _ in range((len(splits) + 1).bit_length() - 1):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), dims[node]] >= cuts[node])
        node -= len(splits)
    return node


class KDTree:
    """Rows ordered by median splits of the widest dimension, with a tight box for each leaf."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        groups = [np.arange(len(ids))]
        while max(map(len, groups)) > LEAF_ROWS:
            halves = []
            for g in groups:
                if len(g) <= LEAF_ROWS:
                    halves.append(g)
                    continue
                own = rows[g]
                order = np.argsort(own[:, int(np.argmax(np.ptp(own, axis=0)))], kind="stable")
                halves += [g[order[: len(g) // 2]], g[order[len(g) // 2 :]]]
            groups = halves
        self.leaves = [(ids[g], rows[g]) for g in groups]
        self.low, self.high = (np.array([f(r, axis=0) for _, r in self.leaves]) for f in (np.min, np.max))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query, row id, score) of up to ``k`` rows a query that reach its ``floor``; ties to smaller ids."""
        bounds = upper_bounds(queries, self.low, self.high)
        order = np.argsort(-bounds, axis=1)
        floor = floor.astype(np.float64)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]
        for step in range(len(self.leaves)):
            leaf = order[:, step]
            live = np.flatnonzero(bounds[np.arange(len(leaf)), leaf] >= floor)
            if not len(live):
                break
            for at in np.unique(leaf[live]):
                mine = live[leaf[live] == at]
                ids, rows = self.leaves[at]
                scores = products(queries[mine], rows)
                for q, own in zip(mine, scores):
                    good = np.flatnonzero((own >= floor[q]) & (ids != query_ids[q]))
                    if len(good):
                        found, value = np.append(best[q][0], ids[good]), np.append(best[q][1], own[good])
                        top = np.lexsort((found, -value))[:k]
                        best[q] = (found[top], value[top])
                        if len(top) == k:
                            floor[q] = max(floor[q], value[top[-1]])
        return [(int(q), int(i), int(s)) for q, (ids, scores) in zip(query_ids, best) for i, s in zip(ids, scores)]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each query row of ``vec_id, vector``.

    ``vector`` holds whole numbers as doubles; rows without one take no part.  A row is never its own
    result.  Ties go to the smaller vec_id; fewer rows than ``k`` give them all.
    """
    spark = vectors.sparkSession
    rows = saved(vectors.filter("vector is not null and vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector", is_query.alias("is_query")), "search_vectors")
    stats = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = stats.n, stats.width or 0
    leaves = 1 << max(0, min(MOST_SHARDS, -(-n // SHARD_ROWS)) - 1).bit_length()
    sample = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) * F.lit(n) < F.lit(1_000_000 * SAMPLE_ROWS)).select("vector").toArrow()
    splits = median_splits(_fit(_rows(sample["vector"]), width), leaves) if width else []

    def place(batches):
        for b in batches:
            if b.num_rows:
                leaf = leaf_of(_fit(_rows(b.column("vector")), width), splits)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf)], names=[*b.schema.names, "leaf"])

    placed = saved(rows.mapInArrow(place, "vec_id long, vector array<double>, is_query boolean, leaf long"), "search_leaves")
    # Many equal vectors share a leaf however it is split; such a leaf becomes several shards.
    sizes = {r.leaf: -(-r["count"] // (2 * SHARD_ROWS)) for r in placed.groupBy("leaf").count().collect()}
    starts = dict(zip(sizes, np.cumsum([0, *sizes.values()])[:-1].tolist()))
    spread = F.create_map(*[F.lit(x) for leaf in sizes for x in (leaf, starts[leaf] * 100_000 + sizes[leaf])]) if sizes else F.create_map(F.lit(0), F.lit(1))
    place_code = F.element_at(spread, F.col("leaf").cast("int"))
    shard = F.floor(place_code / 100_000) + F.pmod(F.xxhash64("vec_id"), place_code % 100_000)
    placed = saved(placed.withColumn("shard", shard.cast("long")), "search_shards")

    def box(table: pa.Table) -> pa.Table:
        own = _fit(_rows(table["vector"]), width)
        return pa.table({"shard": table["shard"][:1], "low": pa.array([own.min(axis=0)]), "high": pa.array([own.max(axis=0)])})

    # At most MOST_SHARDS boxes or so of one vector's size.
    boxes = placed.select("shard", "vector").groupBy("shard").applyInArrow(box, "shard long, low array<double>, high array<double>").toPandas()
    kept = spark.sparkContext.broadcast((boxes["shard"].to_numpy(), *(np.array(boxes[c].tolist()) for c in ("low", "high"))))
    blocks = max(1, -(-placed.filter("is_query").count() // (QUERY_BLOCK * max(1, leaves))))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        hits: list = []
        if rows.num_rows and queries.num_rows:
            tree = KDTree(rows["vec_id"].to_numpy(), _fit(_rows(rows["vector"]), width))
            hits = tree.search(queries["query_id"].to_numpy(), _fit(_rows(queries["query"]), width), queries["floor"].to_numpy(), k)
        return pa.table([pa.array([h[i] for h in hits], pa.int64()) for i in range(3)], names=["query_id", "vec_id", "score"])

    def searched(queries: DataFrame) -> DataFrame:
        queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
        copies = placed.select("vec_id", "vector", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"))
        return copies.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInArrow(search, _HITS)

    queries = placed.filter("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "shard")
    first = saved(searched(queries.withColumn("floor", F.lit(float("-inf")))), "search_own_shard")
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(float("-inf")).alias("floor"))

    def others(batches):
        names, low, high = kept.value
        for b in batches:
            if b.num_rows:
                bounds = upper_bounds(_fit(_rows(b.column("query")), width), low, high)
                open_ = (bounds >= b.column("floor").to_numpy()[:, None]) & (names != b.column("shard").to_numpy()[:, None])
                at, to = np.nonzero(open_)
                picked = b.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([picked.column("query_id"), picked.column("query"), pa.array(names[to]), picked.column("floor")], names=["query_id", "query", "shard", "floor"])

    known = queries.join(reached, "query_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    rest = searched(known.mapInArrow(others, "query_id long, query array<double>, shard long, floor double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches in the whole table for every hundredth embedding."""
    rows = read_table(spark, root, "embeddings").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return top_k(rows, F.col("vec_id") % 100 == 0)
