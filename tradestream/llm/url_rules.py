"""Judging URLs by pattern rules that are looked up by their rarest literal word.

A rule is a regular expression over ``host + path``.  Each rule is filed under the
one of its literal words that the fewest URLs contain; a URL only runs the rules
filed under words it has.  Everything is DataFrame work: no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradestream.llm.text import saved
from tradestream.sources.tables import read_table

RULE_SCHEMA = "rule string, pattern string, words array<string>, verdict string, rank int"
HOST_PATH_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Words that mark whole sites or sections of no use as training text.
UNWANTED_WORDS = ("spam", "casino", "porn", "xxx", "torrent", "viagra", "warez", "ads", "track", "login", "signup", "cart", "checkout")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def host_path_rule(host: str, path: str, verdict: str) -> tuple:
    """A rule for a host, its subdomains and the paths that start with ``path``."""
    # The last piece of the path may continue in a URL, so only closed words are certain to be there.
    closed = re.findall(r"[A-Za-z0-9]+", host) + re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)
    pattern = rf"(?s)^(?:[^/]*\.)?\Q{host}{path}\E"
    return (host + path, pattern, sorted(set(closed)), verdict, 1_000_000 + len(host + path))


def word_rule(word: str, verdict: str = "block") -> tuple:
    """A rule for URLs that hold ``word`` between characters that are no letters or digits."""
    return (word, rf"(?s)(?:^|[^A-Za-z0-9])\Q{word}\E(?:[^A-Za-z0-9]|$)", [word], verdict, len(word))


def rules_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rules, RULE_SCHEMA)


def judge_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``host, path`` pairs with the fitting rule of highest rank.

    ``urls`` has non-null ``host`` and ``path``.  Returns ``host, path, rule, pattern,
    verdict, rank`` for the pairs that some rule fits; ties go to the smaller rule.  A rule
    without a literal word is tried on every URL.  Empty input gives an empty table.
    """
    whole = F.concat("host", "path")
    words = F.array_distinct(F.concat(F.split(whole, "[^A-Za-z0-9]+"), F.array(F.lit(""))))
    tokens = urls.select("host", "path").distinct().select("host", "path", F.explode(words).alias("word"))
    wanted = rules.select(F.explode("words").alias("word")).distinct()
    spread = tokens.join(wanted, "word", "left_semi").groupBy("word").agg(F.count("*").alias("n_urls"))
    index = (
        rules.select("*", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
        .join(spread, "word", "left")
        .groupBy("rule", "pattern", "verdict", "rank")
        .agg(F.min(F.struct(F.coalesce("n_urls", F.lit(0)), "word")).alias("rarest"))
        .select("rule", "pattern", "verdict", "rank", F.col("rarest.word").alias("word"))
    )
    index = saved(index, "url_rule_index")
    best = F.min(F.struct((-F.col("rank")).alias("order"), "rule", "pattern", "verdict", "rank")).alias("best")
    return (
        tokens.join(index, "word")
        .filter(F.rlike(whole, F.col("pattern")))
        .groupBy("host", "path")
        .agg(best)
        .select("host", "path", "best.rule", "best.pattern", "best.verdict", "best.rank")
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by its URL.

    The host and path rules decide first, the longest winning (``rule``); elsewhere a URL with an
    unwanted word is blocked (``word``) and any other is allowed.  Repeated pages each keep a row.
    """
    host, path = url_parts(F.col("url"))
    pages = read_table(spark, root, "pages").select("page_id", host.alias("host"), path.alias("path"))
    rules = [host_path_rule(*r) for r in HOST_PATH_RULES] + [word_rule(w) for w in UNWANTED_WORDS]
    found = judge_urls(pages, rules_table(spark, rules)).withColumn("fixed", F.col("rank") >= 1_000_000)
    return pages.join(found, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("fixed"), F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("fixed"), F.col("rule")).alias("word"),
    )
