"""Pages, URLs, vectors and conversations, held against plain Python over small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tradestream.llm.conversation_trie import conversation_trie
from tradestream.llm.main_text import with_main_text
from tradestream.llm.url_rules import host_path_rule, judge_urls, rules_table, url_parts, word_rule
from tradestream.llm.vector_search import top_k, whole_components


def test_url_rules_pick_the_longest_fit(spark):
    urls = ["https://A.Example.org/es/x?q=/en/1", "http://example.org", "http://badexample.org/es/", "x://org/", None, "no scheme/casino/", "http://b.com/a-casino/1#x", "http://example.org/es/"]
    host, path = url_parts(F.col("url"))
    parts = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").select("page_id", host.alias("host"), path.alias("path"))
    got = {r.page_id: (r.host, r.path) for r in parts.collect()}
    assert got[0] == ("a.example.org", "/es/x") and got[1] == ("example.org", "") and got[4] == got[5] == ("", "")
    rules = [host_path_rule("org", "/", "allow"), host_path_rule("example.org", "/es/", "block"), word_rule("casino"), ("any ###", r"#{3}", [], "block", 1)]
    found = {r.page_id: r.rule for r in parts.join(judge_urls(parts, rules_table(spark, rules)), ["host", "path"]).collect()}
    assert found == {0: "example.org/es/", 2: "org/", 3: "org/", 6: "casino", 7: "example.org/es/"}
    assert judge_urls(parts.limit(0), rules_table(spark, rules)).collect() == []


def test_main_text_leaves_the_frame_of_a_page(spark):
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div>'
        "<article><h1>Tea &amp; cake</h1><p>First\n  line <b>bold</b>.<br>Second line of it.<p>Third: 1 &lt; 2.</p><!-- <p>no</p> --></article>"
        '<div class="comments"><p>I like this story a lot, thank you.</p></div><footer>&copy; 2024</footer></body></html>'
    )
    rows = [(1, "u", page), (2, None, None), (2, None, ""), (3, "u", page[: page.index("Third") + 8])]
    got = Counter((r.page_id, r.text, r.n_chars) for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    text = "Tea & cake\nFirst line bold. Second line of it.\nThird: 1 < 2."
    assert got == Counter([(1, text, len(text)), (2, "", 0), (2, "", 0), (3, text[: text.index("Third") + 8].rstrip(), len(text[: text.index("Third") + 8].rstrip()))])


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tradestream.llm.vector_search.SHARD_ROWS", 64)
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(0, 1, (500, 8)), 1)
    vectors[100:260] = vectors[7]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, None] + [0.0] * 6), (1000, [float("nan")] * 8), (1100, [float("inf")] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    got = set(map(tuple, top_k(frame, F.col("vec_id") % 50 == 0, 10).collect()))
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = set()
    for q in range(0, 500, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == expected
    assert top_k(frame.limit(0), F.lit(True)).collect() == []


def test_trie_equals_counting_prefixes(spark, monkeypatch):
    monkeypatch.setattr("tradestream.llm.conversation_trie.CONVERSATIONS_A_RANGE", 25)
    pick = random.Random(2)
    talks = {i: [(pick.choice("ua"), pick.choice(["hi", "so be it", ""])) for _ in range(pick.randint(0, 4))] for i in range(120)}
    talks |= {i: [("u", "the same words")] * 2 for i in range(200, 260)}
    frame = spark.createDataFrame(list(talks.items()) + [(None, [("u", "x")])], "conv_id long, turns array<struct<role:string,text:string>>")
    members = defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(list)
    for p in members:
        if p:
            below[p[:-1]].append(p)
    facts = {}
    for p in sorted(members, key=len, reverse=True):
        saved = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        facts[p] = (sum(facts[c][0] for c in below[p]) or 1, saved + sum(facts[c][1] for c in below[p]))
    expected = Counter()
    for p, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(p))
        expected[min(own), len(p), min(members[p[:-1]]) if p else None, len(own), len(below[p]), *facts[p], hashlib.sha256(ends.encode()).hexdigest()] += 1
    assert Counter(map(tuple, conversation_trie(frame).collect())) == expected
    assert conversation_trie(frame.limit(0)).collect() == []
