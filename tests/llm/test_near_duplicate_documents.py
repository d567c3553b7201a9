"""MinHash groups against all pairs compared directly."""

from __future__ import annotations

import random
import re
from itertools import combinations

from qalens.llm.near_duplicates import near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_groups_match_all_pairs(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE  two"), (5, "one two three"), (6, "É"), (7, "é")]
    base = []
    for i in range(100, 400):
        if base and draw.random() < 0.7:
            words = list(draw.choice(base))
            for _ in range(draw.choice([0, 0, 1, 2, 4, 8])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        else:
            words = draw.choices(vocabulary, k=draw.choice([5, 40, 120, 400]))
        base.append(words)
        rows.append((i, " ".join(words)))
    template = draw.choices(vocabulary, k=200)
    for i in range(500, 560):  # pages of one template, about as much alike as linked documents
        own = draw.choice([18, 24, 28, 34])
        rows.append((i, " ".join([f"page{i}x{j}" for j in range(own)] + template[:draw.choice([170, 200])])))
    rows.append((900, "long " * 200_000))
    rows.append((901, "x" * 3_000_000))
    frame = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, doc long, digest string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame.repartition(3)).collect()}
    assert got == _expected(rows)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (7, "a b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False)]
