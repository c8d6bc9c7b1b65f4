"""The trie of conversations that begin alike, for sharing prompt prefixes.

Conversations are range-sorted by their turns, so each node of the trie is a run of
neighbours.  Inside a range, neighbours are joined by union-find in descending order of
the number of turns they share; what is joined at a depth is one node, and every merge
makes a branch.  A node that reaches over the border of a range is completed from the
parts of all ranges it touches; a range has at most two such nodes a depth.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradestream.llm.text import saved, word_count

CONVERSATIONS_A_RANGE = 20_000

_PART = (
    "path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends string"
)


def _shared(a: list, b: list | None) -> int:
    """Number of turns that two conversations begin with alike; -1 without a second one."""
    if b is None:
        return -1
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def _paths(turns: list[bytes]) -> list[bytes]:
    """A digest for each prefix of ``turns``, the empty one first."""
    out = [b"\0"]
    for turn in turns:
        out.append(hashlib.md5(out[-1] + turn).digest())
    return out


def range_nodes(ids: list[int], turns: list[list[bytes]], words: list[list[int]], before: list | None, after: list | None) -> list[dict]:
    """Nodes of one sorted range; those shared with the neighbouring ranges carry a ``path``.

    ``before`` and ``after`` are the turns of the conversations next to the range.
    """
    n = len(ids)
    shared = [_shared(turns[0], before)] + [_shared(turns[i], turns[i - 1]) for i in range(1, n)] + [_shared(turns[-1], after)]
    first_paths, last_paths = _paths(turns[0]), _paths(turns[-1])
    starts: dict[int, list[int]] = {}
    merges: dict[int, list[int]] = {}
    for i in range(n):
        starts.setdefault(len(turns[i]), []).append(i)
        if i:
            merges.setdefault(shared[i], []).append(i)
    top = list(range(n))  # union-find over rows; the root of a set is its first row

    def find(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    last = list(range(n))
    low: dict[int, int] = {}
    ends: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    tokens: dict[int, int] = {}
    below: dict[int, list[dict]] = {}
    live: set[int] = set()
    out = []
    for depth in range(max(map(len, turns)), -1, -1):
        ends.clear()
        for i in starts.get(depth, ()):
            live.add(i)
            low[i], leaves[i], tokens[i], below[i], ends[i] = ids[i], 0, 0, [], [ids[i]]
        for i in merges.get(depth, ()):
            a, b = find(i - 1), find(i)
            top[b], last[a] = a, last[b]
            live.discard(b)
            low[a] = min(low[a], low.pop(b))
            leaves[a] += leaves.pop(b)
            tokens[a] += tokens.pop(b)
            below[a] += below.pop(b)
            ends.setdefault(a, []).extend(ends.pop(b, ()))
        for a in live:
            z = last[a]
            from_left = a == 0 and shared[0] >= depth
            to_right = z == n - 1 and shared[n] >= depth
            size = words[a][depth - 1] if depth else 0
            # A node is counted where it begins and is known to be a leaf where it ends.
            leaves[a] += int(not to_right and len(turns[z]) == depth)
            tokens[a] += size * (z - a + 1) - (0 if from_left else size)
            node = {
                "path": first_paths[depth] if from_left else last_paths[depth] if to_right else None,
                "parent_path": None,
                "conv_id": low[a],
                "depth": depth,
                "parent_conv_id": None,
                "n_convs": z - a + 1,
                "n_children": sum(not c["from_left"] for c in below[a]),
                "n_leaves": leaves[a],
                "saved_tokens": tokens[a],
                "ends": ",".join(map(str, sorted(ends.get(a, ())))),
                "from_left": from_left,
            }
            for child in below[a]:
                child["parent_path"], child["parent_conv_id"] = node["path"], low[a]
            below[a] = [node]
            out.append(node)
    return out


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations ``conv_id, turns``.

    ``turns`` is an array of ``role, text``; null is empty, and so are null roles and texts.  The
    root (depth 0) holds every conversation.  Columns: ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that need no
    second reading in the subtree) and ``ends_sha256`` of the members that end at the node.
    Conversations without an id are left out; an empty table gives no node.
    """

    def key(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    brief = saved(
        conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, key).alias("turns"), F.transform(turns, lambda t: word_count(t["text"])).alias("words")
        ),
        "trie_conversations",
    )
    ranges = max(1, brief.count() // CONVERSATIONS_A_RANGE)
    placed = saved(brief.repartitionByRange(ranges, "turns", "conv_id").withColumn("part", F.spark_partition_id()), "trie_ranges")
    parts = Window.orderBy("part")
    borders = placed.groupBy("part").agg(F.min("turns").alias("least"), F.max("turns").alias("most"))
    borders = borders.select("part", F.lag("most").over(parts).alias("before"), F.lead("least").over(parts).alias("after"))

    def build(key, table):
        rows = sorted(zip(table["turns"].to_pylist(), table["conv_id"].to_pylist(), table["words"].to_pylist()), key=lambda r: r[:2])
        border = around.value.get(key[0].as_py(), (None, None))
        nodes = range_nodes([r[1] for r in rows], [r[0] for r in rows], [r[2] for r in rows], *border)
        return pa.Table.from_pylist([{k: v for k, v in n.items() if k != "from_left"} for n in nodes], schema=shape)

    shape = pa.schema(
        [("path", pa.binary()), ("parent_path", pa.binary())]
        + [(k, pa.int64()) for k in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
        + [("ends", pa.string())]
    )
    # Two conversations a range, as digests.
    around = brief.sparkSession.sparkContext.broadcast({r.part: tuple(None if x is None else list(map(bytes, x)) for x in (r.before, r.after)) for r in borders.collect()})
    nodes = saved(placed.groupBy("part").applyInArrow(build, _PART), "trie_parts")

    inner = nodes.filter("path is null").withColumn("ends_sha256", F.sha2("ends", 256)).drop("ends", "path")
    pieces = F.transform(F.sort_array(F.collect_list(F.when(F.col("ends") != "", F.struct(F.substring_index("ends", ",", 1).cast("long").alias("low"), "ends")))), lambda e: e["ends"])
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    wide = nodes.filter("path is not null").groupBy("path").agg(
        F.first("parent_path", ignorenulls=True).alias("parent_path"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *sums,
        F.sha2(F.array_join(pieces, ","), 256).alias("ends_sha256"),
    )
    wide = saved(wide, "trie_border_nodes")
    every = inner.unionByName(wide.drop("path"))
    above = wide.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    return every.join(above, "parent_path", "left").select(
        "conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
