"""Embedding groups against all pairs compared directly."""

from __future__ import annotations

import numpy as np

from qalens.llm.near_embeddings import Grid, cell_ranks, near_embeddings, nearest_cells

SCHEMA = "vec_id long, embedding array<float>, label int, mark string, id long"


def _vectors(draw):
    rows = []
    for i in range(1500):
        label = int(draw.choice([0, 0, 0, 1, 2]))
        if rows and draw.random() < 0.6:
            base = np.array(rows[draw.integers(len(rows))][1]) + draw.normal(size=16) * draw.choice([0, 0.01, 0.08, 0.1])
        else:
            base = draw.normal(size=16)
        rows.append((i, base.astype(np.float32).tolist(), label))
    return rows


def test_links_match_all_pairs(spark):
    rows = _vectors(np.random.default_rng(4))
    odd = [(5000, None, 0), (5001, [], 0), (5002, [0.0] * 16, 0), (5003, [float("nan")] + [1.0] * 15, 0), (5004, [None] + [1.0] * 15, 0),
           (5005, rows[0][1], None), (5006, [float("inf")] + [1.0] * 15, 0), (5007, [1.0, 2.0, 3.0], 0), (5008, [2.0, 4.0, 6.0], 0)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    got = {r.vec_id: r for r in near_embeddings(frame).collect()}
    vectors = np.array([r[1] for r in rows], float)
    vectors /= np.sqrt((vectors ** 2).sum(1, keepdims=True))
    labels = np.array([r[2] for r in rows])
    linked = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.97 * linked.sum()
    root = np.arange(len(rows))
    while True:
        new = np.minimum(root, np.where(linked, root, len(rows)).min(1))
        if (new == root).all():
            break
        root = new
    group = np.array([got[i].component_id for i in range(len(rows))])
    assert (group >= root).all() and (group == root).mean() >= 0.97
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in range(5000, 5007))
    assert (got[5007].n_links, got[5008].n_links, got[5008].component_id) == (1, 1, 5007)


def test_groups_of_copies(spark):
    rows = [(i, [1.0, 2.0, 3.0, 4.0], 1, "x", 1) for i in range(1200)] + [(7, [1.0, 2.0, 3.0, 4.0], 1, "x", 1)]
    got = near_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 1201 and {(r.n_links, r.component_id) for r in got} == {(1199, 0)}
    assert near_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counted_ranks_match_the_order_of_visits():
    draw = np.random.default_rng(2)
    grid = Grid(draw.normal(size=(9, 4)), draw.normal(size=(9, 4)), 81)
    vectors, cells = draw.normal(size=(200, 8)), draw.integers(81, size=200)
    order = nearest_cells(vectors, grid)
    assert (np.sort(order, 1) == np.arange(81)).all()
    assert (cell_ranks(vectors, cells, grid) == (order == cells[:, None]).argmax(1) + 1).all()
    assert (nearest_cells(vectors, grid._replace(visits=7)) == order[:, :7]).all()
