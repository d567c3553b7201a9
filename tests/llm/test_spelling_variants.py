"""Spelling variants equal those of a direct comparison of all words. The words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from qalens.llm import spelling_variants as variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def directly(counts):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("list_words", [variants.LIST_WORDS, 20])
def test_variants_equal_a_direct_comparison(spark, monkeypatch, list_words):
    draw = random.Random(3)
    counts = {}
    for letters, size in (("ab", 6), ("abcé", 5), ("aÿ𝒳z", 9)):
        for _ in range(150):
            counts["".join(draw.choice(letters) for _ in range(draw.randint(1, size)))] = 10 ** draw.randint(0, 4)
    for word in ("international", "decontamination"):
        for i in range(len(word)):
            counts[word[:i] + word[i + 1:]] = draw.choice((1, 12))
            counts[word[:i] + "q" + word[i:]] = 100
        counts[word] = 5000
    counts |= {"a" * 3000: 3, "a" * 2999 + "b": 50}
    pairs = variants.near_words
    monkeypatch.setattr(variants, "near_words", lambda words: pairs(words, list_words))
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert set(map(tuple, variants.spelling_variants(frame).collect())) == directly(counts)


def test_words_of_texts(spark):
    texts = ["Straße Über-all ÷× l'été", None, "", "x" * 100_000 + " UPPER upper İstanbul", "naïve NAÏVE"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = Counter(r.word for r in variants.letter_runs(frame).collect())
    assert found == Counter(["straße", "Über", "all", "÷×", "l", "été", "x" * 100_000, "upper", "upper", "stanbul", "naïve", "naÏve"])
    counted = {(r.word, r.n) for r in variants.vocabulary(variants.letter_runs(frame, 5), 5, 2).collect()}
    assert counted == {("upper", 2)}


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([(None, 3)], "word string, n long")).count() == 0
