"""Benchmark passages against a direct search of every window."""

from __future__ import annotations

import hashlib
import random
import re
from qalens.llm.decontamination import contamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, seen = _words(text), set(), []
    for item, other in items:
        pattern = _words(other)
        size = min(10, len(pattern))
        windows = {tuple(pattern[i:i + size]) for i in range(len(pattern) - size + 1)} if pattern else set()
        places = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows]
        hit.update(j for i in places for j in range(i, i + size))
        if places:
            seen.append(str(item))
    return len(words), len(hit), len(seen), hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest(), bool(hit)


def test_hits_match_a_direct_search(spark):
    draw = random.Random(5)
    vocabulary = ["a", "b", "c", "Été", "x9"]
    line = lambda n: " ".join(draw.choices(vocabulary, k=n))
    items = [(0, None), (1, ""), (2, "--"), (3, "only once"), (4, "Q")] + [(i, line(draw.randint(8, 40))) for i in range(5, 25)]
    texts = [None, "", "...", "ONLY, once", "only", "q"]
    for _ in range(200):
        text = line(draw.randint(0, 600)).split(" ")
        for _ in range(draw.randint(0, 3)):
            passage = draw.choice(items)[1]
            text[draw.randint(0, len(text)):0] = (passage or "").split(" ")[:draw.randint(5, 40)]
        texts.append(draw.choice([" ", "-", ", "]).join(text))
    texts.append("word " * 300_000 + items[7][1])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    got = {r[0]: tuple(r)[1:] for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == {i: _expected(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).first().n_hit == 0
    assert contamination(docs.limit(0), none).count() == 0
