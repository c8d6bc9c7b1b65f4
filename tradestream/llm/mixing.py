"""Mixing sources to target weights with an exact word budget for each source.

Every document gets a hash-random key.  Within a source, keys fall into equal ranges;
running sums inside a range plus the totals of the ranges before it give each
document's place in the source's random order.  The source is taken whole as often as
its budget allows, and the last pass is cut at the exact word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradestream.llm.text import WORD, saved, word_count
from tradestream.sources.tables import read_table

KEY_BITS = 12  # 4,096 key ranges a source
SHARE = 1.5
MOST_EPOCHS = 2.0
CYCLE = (3.0, 1.0, 2.0)


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Add ``weight``: the cycle's values by code-point order of ``source``, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), F.pmod(place, F.lit(len(cycle)))))


def source_targets(sources: DataFrame, share: float = SHARE, most: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target``: words to take from each source.

    ``share`` times all words are dealt by ``weight``; a target stops at ``most`` times its source
    and the excess goes to the others by weight until none is above.  That is one common level
    (words per unit of weight) found by going through the sources in the order in which they fill.
    ``sources`` has one row a source: ``source, source_size, weight``.
    """
    rising = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    everywhere = rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everywhere) * F.lit(float(share)) - full) / open_weight)
        .withColumn("level", F.first(F.when(F.col("level") < F.col("fills_at"), F.col("level")), True).over(everywhere))
        .withColumn("target", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap"))
        .select("source", "source_size", "weight", "target")
    )


def take_to_targets(docs: DataFrame, targets: DataFrame, key: Column) -> DataFrame:
    """Add ``source_size, target, taken`` to ``docs``, which has ``source`` and ``size`` in words.

    ``key`` is a hash of the row; rows alike in key and size are interchangeable.  ``taken`` counts
    repeats: whole passes over the source plus the document's part of the last one, so each
    source's sum is its target to the word.  Any other columns pass through.
    """
    numbered = saved(targets.withColumn("_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))), "mix_targets")
    own = numbered.withColumnRenamed("source", "_source")
    placed = (
        docs.withColumn("_key", F.coalesce(key, F.lit(0)).cast("long"))
        .withColumn("_range", F.shiftrightunsigned("_key", 64 - KEY_BITS).cast("int"))
        .join(own, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source", "weight")
    )
    before = F.sum("_words").over(Window.partitionBy("_no").orderBy("_range")) - F.col("_words")
    starts = placed.groupBy("_no", "_range").agg(F.sum("size").alias("_words")).select("_no", "_range", before.alias("_start"))
    inside = Window.partitionBy("_no", "_range").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - passes * F.col("source_size") - (F.col("_start") + F.col("_sum") - F.col("size"))
    return (
        placed.join(starts, ["_no", "_range"])
        .withColumn("_sum", F.sum("size").over(inside))
        .withColumn("taken", passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size"))))
        .drop("_no", "_range", "_key", "_start", "_sum")
    )


def source_sizes(docs: DataFrame) -> DataFrame:
    return docs.groupBy("source").agg(F.sum("size").alias("source_size"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, same columns as ``docs``.

    One document a source at most meets the end of the budget; its last copy ends at that word.
    Documents that the budget does not reach are left out.  ``n_chars`` follows the text.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    targets = source_targets(cycled_weights(source_sizes(sized)))
    taken = take_to_targets(sized, targets, F.xxhash64("doc_id", "text"))
    part = F.col("taken") % F.col("size")
    whole = F.array_repeat(F.lit(-1).cast("long"), F.floor(F.col("taken") / F.col("size")).cast("int"))
    copies = F.explode(F.when(part > 0, F.concat(whole, F.array(part))).otherwise(whole))
    head = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), 0), 1, F.col("_words").cast("int")), "")
    cut = taken.filter("taken > 0").withColumn("_words", copies).withColumn("text", F.when(F.col("_words") > 0, head).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("row_key"))
    docs = saved(docs, "mix_sizes")
    mixed = take_to_targets(docs, source_targets(cycled_weights(source_sizes(docs))), F.col("row_key"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")
