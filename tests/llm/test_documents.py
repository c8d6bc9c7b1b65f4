"""Operators on documents, held against plain Python over small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tradestream.llm.fingerprints import containment, with_fingerprint
from tradestream.llm.graph import connected_components
from tradestream.llm.language import identify_languages, language_profiles
from tradestream.llm.licenses import find_licences
from tradestream.llm.mixing import cycled_weights, mixed_documents, source_sizes, source_targets, take_to_targets
from tradestream.llm.near_duplicates import near_duplicate_groups
from tradestream.llm.packing import packed_documents
from tradestream.llm.quality import document_statistics, fit_quality, score_quality
from tradestream.llm.repeated_text import without_repeats
from tradestream.llm.run_length_index import RunLengthIndex
from tradestream.llm.spelling import spelling_forms, vocabulary
from tradestream.llm.text import word_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, size string, node string"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti", "va") for b in ("ren", "sta", "lin", "dor", "mek", "pul", "wis")]


def text(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Made-up documents: nulls, empty and blank texts, copies, near copies, a shared passage, a very long text."""
    passage, long = text(1, 90), text(2, 30_000)
    near = text(3, 200).split()
    texts = [None, "", " \t\n", "one", "One", "é 漢字 — ñ", text(4, 60), text(4, 60), " ".join(near), " ".join(near[:-4] + ["x", "y"]), " ".join(near[6:])]
    texts += [f"{text(5, 30)} {passage} {text(6, 30)}", f"{text(7, 8)} {passage}", f"{text(8, 50)}\n{passage[40:]} {text(9, 9)}", long, long[:5_000] + "?" + text(10, 40)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or ""), 7, "clash", None) for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, text(11, 40), None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ascii_lower(t: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def shingle_set(t: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(t))
    size = min(size, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, size):
    rows = [(r[0], shingle_set(r[1], size)) for r in odd_documents()]
    top = {i: i for i in range(len(rows))}

    def find(i):
        return i if top[i] == i else find(top[i])

    for i, j in combinations(range(len(rows)), 2):
        a, b = rows[i][1], rows[j][1]
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            top[find(j)] = find(i)
    groups = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        groups[find(i)].append(doc_id)
    expected = Counter()
    for i, (doc_id, s) in enumerate(rows):
        low = min((d for d in groups[find(i)] if d is not None), default=None)
        expected[doc_id, len(s), low, doc_id == low] += 1
    assert Counter(map(tuple, near_duplicate_groups(docs, size).collect())) == expected


def test_near_duplicates_of_nothing(none):
    assert near_duplicate_groups(none).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 40)] + [(3, 3), (5, 4), (4, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(20, 40)}, 4: 4, 5: 4}


def kept_bytes(texts: list[bytes], length: int = 400) -> list[tuple[bytes, int, int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), len(re.findall(b"\1+", gone))))
    return out


def test_repeated_passages_go_to_the_byte(spark):
    rows = [r for r in odd_documents() if len(r[1] or "") < 20_000] + [(90, "ab" * 450, *[None] * 6), (91, "ü" * 250, *[None] * 6)]
    cut = without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = kept_bytes([(r[1] or "").encode() for r in rows])
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in cut) == Counter((r[0], *e) for r, e in zip(rows, expected))
    assert sum(r.n_removed > 0 for r in cut) >= 5


def test_repeats_behind_crowded_keys_are_counted(spark, monkeypatch):
    monkeypatch.setattr("tradestream.llm.repeated_text.CROWDED", 1)
    rows = [r for r in odd_documents() if len(r[1] or "") < 20_000]
    cut = without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(bytes(r.kept) for r in cut) == Counter(e[0] for e in kept_bytes([(r[1] or "").encode() for r in rows]))


def test_repeats_of_nothing(none):
    assert without_repeats(none).collect() == []


def test_index_measures_every_match():
    pick = random.Random(5)
    for _ in range(60):
        pieces = [bytes(pick.choice(b"ab\0") for _ in range(pick.randint(1, 12))) for _ in range(pick.randint(1, 5))]
        places = [(p, i) for p in pieces for i in range(len(p))]

        def common(a, b):
            x, y = a[0][a[1] :], b[0][b[1] :]
            return next((k for k, (m, n) in enumerate(zip(x, y)) if m != n), min(len(x), len(y)))

        expected = [max((common(a, b) for j, b in enumerate(places) if j != i), default=0) for i, a in enumerate(places)]
        assert RunLengthIndex(pieces).matching_statistics().tolist() == expected


def test_licence_phrases_count_everywhere(spark):
    filler = text(1, 3_000)
    rows = [
        (1, f"{filler} under the MIT  License, or the apache-license. mit license"),
        (2, "GNU General Public License"),
        (3, "submit license"),
        (4, None),
        (5, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the 'Software'), to deal in the Software"),
        (5, "mité license"),
    ]
    found = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found[0] == (1, 3010, 3, 3002, 3008, "apache,mit")
    assert [f[2:] for f in found[1:4]] == [(1, 1, 1, "gpl"), (0, None, None, ""), (0, None, None, "")]
    labels = {r.labels for r in find_licences(spark.createDataFrame(rows[4:], "doc_id long, text string")).collect()}
    assert labels == {"mit-notice", ""}


def test_languages_by_profile(spark, none):
    english, german = "the house of the brother and that other thing with them ", "der Bruder und das Haus nicht mit einer schönen Straße "
    known = spark.createDataFrame([(i, t * 5, lang) for i in range(20) for t, lang in ((english, "en"), (german, "de"))] + [(99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string")
    profiles = language_profiles(known)
    asked = [(1, "another brother with that thing", 5), (2, "eine Straße und der andere Bruder", 5), (3, None, 5), (4, "123 !?", 5), (5, "", 5)]
    named = identify_languages(spark.createDataFrame(asked, "doc_id long, text string, score long"), profiles).collect()
    assert [r.lang_pred for r in sorted(named)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in named)
    assert identify_languages(none, language_profiles(none)).collect() == []


def test_mix_meets_targets_to_the_word(spark, docs, none):
    sized = docs.select("doc_id", "source", word_count(docs.text).alias("size"), docs.text)
    targets = source_targets(cycled_weights(source_sizes(sized)))
    goal = {r.source: r for r in targets.collect()}
    # Deal out by hand: weights 3, 1, 2 and 3 again for the null source, which is last.
    sizes = {s: goal[s].source_size for s in ("s0", "s1", "s2", None)}
    weights, capped, left = dict(zip(sizes, (3, 1, 2, 3))), {}, 1.5 * sum(sizes.values())
    while over := [s for s in sizes if s not in capped and left * weights[s] / sum(w for x, w in weights.items() if x not in capped) > 2 * sizes[s]]:
        capped |= {s: 2 * sizes[s] for s in over}
        left = 1.5 * sum(sizes.values()) - sum(capped.values())
    share = sum(w for x, w in weights.items() if x not in capped)
    for s in sizes:
        assert goal[s].target == pytest.approx(capped.get(s, left * weights[s] / share if share else 0))
    taken = take_to_targets(sized, targets, sized.doc_id * 7919).collect()
    for s in sizes:
        assert sum(r.taken for r in taken if r.source == s) == round(goal[s].target)
    assert len(taken) == docs.count() and all(r.taken <= 2 * r.size for r in taken)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    by_source = Counter()
    for r in mixed.collect():
        by_source[r.source] += len(r.text.split())
    assert all(abs(by_source[s] - goal[s].target) <= 1 for s in sizes)
    assert mixed_documents(none).collect() == []


def test_fingerprints_notice_small_edits_only_where_they_are(spark):
    t = text(3, 2_000)
    rows = [(1, t, t), (2, t, "inserted words " + t), (3, t, text(4, 2_000)), (4, None, ""), (5, "", t), (6, t, t[: len(t) // 2])]
    pairs = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "doc_id long, text string, other string")), "other", "other_fingerprint")
    near = {r.doc_id: r.near for r in pairs.select("doc_id", containment(pairs.fingerprint, pairs.other_fingerprint).alias("near")).collect()}
    assert near[1] == near[4] == 1 and near[5] == 0
    assert near[2] > 0.95 and near[3] < 0.05 and 0.4 < near[6] < 0.6


def test_packing_places_every_word_once(docs, none):
    rows = packed_documents(docs, (64, 256)).collect()
    bins = defaultdict(list)
    for r in rows:
        if r.bin:
            bins[r.bin, r.capacity].append((r.position, r.size))
    for (_, capacity), held in bins.items():
        held.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(held, held[1:])) and held[0][0] == 0
        total = sum(held[-1])
        assert total <= capacity and (capacity == 64 or total > 64)
    words = Counter()
    for r in rows:
        words[r.doc_id] += r.size
    expected = Counter()
    for r in odd_documents():
        expected[r[0]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    assert words == expected and {r.doc_id for r in rows} == {r[0] for r in odd_documents()}
    assert packed_documents(none).collect() == []


def test_quality_separates_prose_from_symbols(spark, none):
    rows = [(i, text(i, 80) + ".", 1.0) for i in range(60)] + [(100 + i, text(i, 80).replace(" ", "### "), 0.0) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = fit_quality(document_statistics(frame.filter("doc_id % 2 = 0")).join(frame.drop("text"), "doc_id").select("stats", "label"))
    scores = {r.doc_id: r.score for r in score_quality(document_statistics(frame), model).collect()}
    assert min(scores[i] for i in range(60)) > max(scores[100 + i] for i in range(60))
    blank = score_quality(document_statistics(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")), model).collect()
    assert len(blank) == 2 and all(0 <= r.score <= 1 for r in blank)
    assert score_quality(document_statistics(none), model).collect() == []


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_forms_equal_all_pairs(spark, none):
    counts = {"garden": 200, "gardens": 40, "gardn": 9, "gardeen": 8, "gaarden": 5, "gardeens": 5, "Éardens": 6, "harden": 5, "hardén": 1000, "window": 30, "windoww": 6, "rarely": 4}
    rows = [(i, f"{w.upper() if i % 2 and w.isascii() else w}, a1") for w, n in counts.items() for i in range(n)]
    got = {r.word: r for r in spelling_forms(vocabulary(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form = {}
    for w, n in words.items():
        others = [x for x in words if near(w, x)]
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * n else None
        assert (got[w].n, got[w].n_near) == (n, len(others))
    for w in words:
        end = w
        while form[end]:
            end = form[end]
        assert (got[w].form, got[w].root, got[w].form_n) == (form[w], end, words.get(form[w]))
    assert len(got) == len(words)
    assert spelling_forms(vocabulary(none)).collect() == []

