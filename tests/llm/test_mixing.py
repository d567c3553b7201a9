"""Mixes meet targets that a direct computation with fractions gives."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction

from qalens.llm.mixing import mixed_texts, mixture, taken_words

SCHEMA = "doc_id long, text string, source string, size string, target string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(4)


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def targets(sizes):
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    stopped = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
        level = Fraction(left, sum(weight[s] for s in sizes if s not in stopped) or 1)
        more = {s for s in sizes if s not in stopped and level * weight[s] > 3 * sizes[s]}
        if not more:
            return {s: 3 * sizes[s] if s in stopped else level * weight[s] for s in sizes}
        stopped |= more


def test_sources_meet_their_targets_to_the_word(spark):
    counts = {"web": 300, "books": 40, "Éa": 25, "wiki": 90, None: 12, "tiny": 2, "nothing": 3, "z": 1}
    rows = [(1000 * n + i, " ".join(["word"] * ((i * 37) % 101 if s != "nothing" else 0)), s) for n, (s, k) in enumerate(counts.items()) for i in range(k)]
    rows += [(9_000_001, None, "web"), (9_000_002, "", None), (9_000_003, " a\tb\n\nc ", "wiki"), (9_000_004, "long " * 20_000, "books")]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += size(text)
    expected = targets(sizes)
    found = mixture(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - float(expected[r.source])) < 1e-6 * (1 + r.target)
        words = r.whole * r.size + r.part
        assert 0 <= words <= 3 * r.size
        taken[r.source] += words
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    assert sorted(taken_words(frame(spark, rows)).collect()) == sorted(taken_words(frame(spark, rows).repartition(1)).collect())


def test_texts_of_the_mix(spark):
    rows = [(i, f"\n doc {i}  has\tsome words " * (i % 4), "abc"[i % 3]) for i in range(60)]
    plan = {r.doc_id: r for r in mixture(frame(spark, rows)).collect()}
    texts = defaultdict(dict)
    for r in mixed_texts(frame(spark, rows)).collect():
        texts[r.doc_id][r.repetition] = r.text
    for doc, text, _ in rows:
        whole, part = plan[doc].whole, plan[doc].part
        assert sorted(texts[doc]) == list(range(1, whole + (part > 0) + 1))
        assert all(texts[doc][i] == text for i in range(1, whole + 1))
        if part:
            assert text.startswith(texts[doc][whole + 1]) and size(texts[doc][whole + 1]) == part


def test_copies_empty_tables_and_tables_without_words(spark):
    copies = mixture(frame(spark, [(7, "one two three", "a")] * 10 + [(8, "one", "b")])).where("doc_id = 7").distinct().collect()
    assert len(copies) == 1
    assert taken_words(frame(spark, [])).count() == 0
    assert [tuple(r) for r in taken_words(frame(spark, [(1, None, None)])).collect()] == [(1, 0, 0, 0.0, 0)]
