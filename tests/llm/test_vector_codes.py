"""Vector codes equal those of a direct computation that compares every vector with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from qalens.llm.vector_codes import code_errors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def directly(rows):
    kept = sorted((i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // 8
    part = lambda v, p: v[p * size:(p + 1) * size]
    books = [[part(v, p) for _, v, _ in kept[:16]] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    code = lambda v, p: min(range(len(books[p])), key=lambda e: (apart(part(v, p), books[p][e]), e))
    for _ in range(6):
        for p in range(8):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(code(v, p), []).append(part(v, p))
            for e, members in groups.items():
                books[p][e] = [sum(x) // len(members) for x in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    codes = {i: [code(v, p) for p in range(8)] for i, v, _ in kept}
    errors = {i: sum(apart(part(v, p), books[p][codes[i][p]]) for p in range(8)) for i, v, _ in kept}
    label = lambda k: sum(errors[i] for i, _, other in kept if other == k)
    return {(i, bytes(codes[i]).hex(), errors[i], label(k), digest) for i, _, k in kept}


def test_codes_equal_a_direct_computation(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=16).round(1).tolist(), int(draw.integers(3))) for i in range(200)]
    rows += [(200 + i, rows[7][1], None) for i in range(20)]
    rows += [(300, None, 1), (301, [None] * 16, 1), (302, [math.nan] * 16, None), (303, [math.inf] + [0.0] * 15, 2), (304, [0.0] * 16, 2), (305, [], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    assert set(map(tuple, code_errors(frame).collect())) == directly(rows)


def test_few_vectors_other_lengths_and_none(spark):
    few = [(3, [0.5] * 8, 1), (9, [-0.25] * 8, None)]
    frame = spark.createDataFrame([(*r, "x") for r in [*few, (12, [1.0] * 7, 1)]], SCHEMA)
    assert set(map(tuple, code_errors(frame).collect())) == directly(few)
    assert code_errors(frame.where("vec_id > 100")).count() == 0


def test_search_finds_the_first_of_the_nearest_entries():
    draw = np.random.default_rng(5)
    for high in (2, 5, 4000):
        entries, points = draw.integers(-high, high, (40, 3)), draw.integers(-high, high, (3000, 3))
        apart = ((points[:, None] - entries[None]) ** 2).sum(2)
        found, distance = nearest(points, entries)
        assert (found == apart.argmin(1)).all() and (distance == apart.min(1)).all()
