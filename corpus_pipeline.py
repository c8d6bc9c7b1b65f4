"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents that the stage before it left and returns documents with the
same columns; the last returns where each document's words go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.llm.language import UNKNOWN, identify_languages, in_training, language_profiles
from tradestream.llm.mixing import mixed_documents
from tradestream.llm.near_duplicates import near_duplicate_groups
from tradestream.llm.packing import packed_documents
from tradestream.llm.repeated_text import without_repeats
from tradestream.llm.text import saved
from tradestream.sources.tables import read_table

# Fifty words take 200 bytes even where they are short, three letters and a blank each.
PASSAGE_BYTES = 200


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents in none of the known languages go."""
    profiles = language_profiles(docs.filter(in_training(F.col("doc_id"))))
    named = identify_languages(docs, profiles).filter(F.col("lang_pred") != UNKNOWN)
    return named.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose runs of five words are alike by 80 % or more."""
    kept = near_duplicate_groups(docs.select("doc_id", "text"), size=5).filter("kept").select(F.col("doc_id").alias("_kept")).distinct()
    left = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    # The same row may stand in the table several times; one of them stays.
    same = F.xxhash64("doc_id", "text")
    twice = saved(docs.groupBy(same.alias("_same")).count().filter("count > 1").select("_same"), "repeated_rows")
    marked = left.withColumn("_same", same)
    return marked.join(twice, "_same", "left_anti").unionByName(marked.join(twice, "_same", "left_semi").dropDuplicates(["_same"])).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too out of the texts, from about 50 short words on."""
    cut = without_repeats(docs, PASSAGE_BYTES)
    # A cut may fall inside a character; what is left of it goes too.
    kept, mark = F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\uFFFD")
    whole = F.when(F.contains("text", mark), kept).otherwise(F.replace(kept, mark, F.lit("")))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents until every source has its share of the words."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its places in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("name languages", name_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop repeated passages", drop_repeated_passages),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
