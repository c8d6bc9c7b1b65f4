"""The stages from raw documents to sequences."""

from __future__ import annotations

import corpus_pipeline
import pytest
from tests.llm.test_documents import SCHEMA, odd_documents, text


@pytest.mark.parametrize("empty", [False, True])
def test_stages_follow_one_another(spark, empty):
    rows = [] if empty else odd_documents() + [(100 + i, text(100 + i, 50), "en", "s1", 1, 1, "", "") for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    columns = docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        seen[name] = docs.collect()
        if name != "pack sequences":
            assert docs.columns == columns
        docs = spark.createDataFrame(seen[name], docs.schema)
    if empty:
        assert not any(seen.values())
        return
    named = [r.doc_id for r in seen["name languages"]]
    assert not {0, 1, 2} & set(named) and {3, 5, 100, None} <= set(named)
    kept = [r.doc_id for r in seen["drop near-duplicates"]]
    assert len(kept) == len(set(kept)) and 7 not in kept and {3, 6, 8, 11, 100, None} <= set(kept)
    left = {r.doc_id: r for r in seen["drop repeated passages"]}
    assert len(left) == len(kept) and text(1, 90)[50:400] not in left[11].text and left[100].text == text(100, 50)
    assert seen["pack sequences"]


def test_passages_of_over_fifty_words_go(spark):
    # Made-up texts: two share 55 words, which take fewer than 400 bytes; the third shares nothing.
    passage = text(70, 55)
    assert len(passage) < 400
    texts = [f"{text(71, 40)} {passage} {text(72, 40)}", f"{text(73, 30)} {passage} {text(74, 50)}", text(75, 120)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = {r.doc_id: r for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert [passage[10:-10] in left[i].text for i in (0, 1)] == [False, False]
    # Letters beside the passage go with it where both texts happen to share them.
    assert left[0].text.startswith(text(71, 40)[:-6]) and left[0].text.endswith(text(72, 40)[6:]) and left[2].text == texts[2]
    assert all(r.n_chars == len(r.text) for r in left.values())
