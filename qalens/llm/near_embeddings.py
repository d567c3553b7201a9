"""Near-duplicate embeddings by an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells. A vector
lies in one cell and visits the nearest ones, in the order of the two halves'
summed distances. How many it visits follows from a target recall for pairs that
are exactly at the threshold. Vectors that meet in a cell are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.stored import stored
from qalens.operators.graph import connected_components

THRESHOLD = 0.93
TARGET_RECALL = 0.99
#: The codebooks are fitted to about so many vectors; all vectors are indexed.
SAMPLE = 10_000
#: Vectors in a cell, on average, and in a block of a cell that is compared at once.
CELL_VECTORS = 500
BLOCK = 500


class Grid(NamedTuple):
    """Codebooks of the first and second halves, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * points @ centres.T


def codebook(points: np.ndarray, size: int, draw: np.random.Generator) -> np.ndarray:
    """Centres of ``size`` clusters by k-means."""
    centres = points[draw.choice(len(points), size, replace=False)]
    for _ in range(12):
        nearest = _distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_cells(vectors: np.ndarray, grid: Grid) -> np.ndarray:
    """The cells that each vector visits, nearest first.

    The cell of the i-th nearest first half and the j-th nearest second half comes
    after i * j - 1 others at least, so only few combinations are looked at.
    """
    size, half = len(grid.first), grid.first.shape[1]
    sides = [_distances(vectors[:, :half], grid.first), _distances(vectors[:, half:], grid.second)]
    orders = [np.argsort(side, 1, kind="stable") for side in sides]
    ranked = [np.take_along_axis(side, order, 1) for side, order in zip(sides, orders)]
    counts = np.minimum(grid.visits // np.arange(1, min(size, grid.visits) + 1), size)
    i = np.repeat(np.arange(len(counts)), counts)
    j = np.arange(len(i)) - np.repeat(np.cumsum(counts) - counts, counts)
    pick = np.argsort(ranked[0][:, i] + ranked[1][:, j], 1, kind="stable")[:, :grid.visits]
    return np.take_along_axis(orders[0], i[pick], 1) * size + np.take_along_axis(orders[1], j[pick], 1)


def cell_ranks(vectors: np.ndarray, cells: np.ndarray, grid: Grid) -> np.ndarray:
    """How many cells each vector visits until it has visited the given one; cells are counted, not listed."""
    half, ranks = grid.first.shape[1], []
    sides = zip(_distances(vectors[:, :half], grid.first), _distances(vectors[:, half:], grid.second), cells)
    for first, second, cell in sides:
        row, column = divmod(int(cell), len(first))
        # The cell's own row is counted apart, since rounding could miss the cell itself.
        others = np.searchsorted(np.sort(second), first[row] + second[column] - np.delete(first, row), "right").sum()
        ranks.append(others + (second <= second[column]).sum())
    return np.array(ranks)


def fitted_grid(sample: np.ndarray, size: int, threshold: float, recall: float) -> Grid:
    """Codebooks for the sample, and the visits after which ``recall`` of the neighbours at ``threshold`` are met."""
    draw, half = np.random.default_rng(7), sample.shape[1] // 2
    size = min(size, len(sample))
    grid = Grid(codebook(sample[:, :half], size, draw), codebook(sample[:, half:], size, draw), 1)
    own = sample[draw.choice(len(sample), min(len(sample), 500), replace=False)]
    aside = draw.normal(size=own.shape)
    aside -= (aside * own).sum(1, keepdims=True) * own
    norms = np.sqrt((aside ** 2).sum(1, keepdims=True))
    other = threshold * own + np.sqrt(1 - threshold ** 2) * aside / np.where(norms > 0, norms, 1)
    visits = np.sort(cell_ranks(own, nearest_cells(other, grid)[:, 0], grid))
    return grid._replace(visits=int(visits[min(len(visits) - 1, int(np.ceil(recall * len(visits))))]))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _indexed(grids: dict[int, Grid]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch["width"].to_numpy()
            for size in np.unique(width):
                own = batch.filter(pa.array(width == size))
                cells = nearest_cells(unit(_matrix(own["vector"])), grids[int(size)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(list(cells), pa.list_(pa.int64()))], [*own.schema.names, "cells"])
    return run


def _compared(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links between the members and the visitors of a cell's blocks, summed up for each vector."""
        member = table["member"].to_numpy()
        members, visitors = table.filter(pa.array(member)), table.filter(pa.array(~member))
        out = {"id": np.zeros(0, np.int64), "links": np.zeros(0, np.int64), "root": np.zeros(0, np.int64)}
        if len(members) and len(visitors):
            ids, other = members["id"].to_numpy(), visitors["id"].to_numpy()
            row, column = np.nonzero(unit(_matrix(visitors["vector"])) @ unit(_matrix(members["vector"])).T >= threshold)
            # Pairs that meet in both vectors' cells count in one of them.
            cell, home = table["cell"][0].as_py(), visitors["home"].to_numpy()[row]
            visited = members["cells"].combine_chunks()
            visited = visited.flatten().to_numpy().reshape(len(visited), -1)
            both = (visited[column] == home[:, None]).any(1)
            here = np.where(home == cell, other[row] > ids[column], ~both | (home > cell))
            row, column = row[here], column[here]
            nodes, place = np.unique(np.concatenate([other[row], ids[column]]), return_inverse=True)
            a, b = place[:len(row)], place[len(row):]
            links = np.bincount(a, members["copies"].to_numpy()[column], len(nodes)) + np.bincount(
                b, visitors["copies"].to_numpy()[row], len(nodes))
            roots = np.arange(len(nodes))
            while True:
                least = np.minimum(roots[a], roots[b])
                new = roots.copy()
                np.minimum.at(new, a, least)
                np.minimum.at(new, b, least)
                if (new == roots).all():
                    break
                roots = new
            out = {"id": nodes, "links": links.astype(np.int64), "root": nodes[roots]}
        return pa.table(out)
    return run


def near_embeddings(embeddings: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """Each vector's links and group.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Vectors of one label
    and length are linked if their cosine is ``threshold`` or more. Returns a row
    per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest vec_id that links lead to) and ``kept`` (true
    for that vector). Vectors that are null, empty or zero, or hold null or
    non-finite numbers, and rows without label or vec_id, have no links. Copies
    are compared once. Rows that repeat a vec_id share its links.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label"), F.col("embedding").alias("vector"))
    number = F.expr("forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(vector, x -> x <> 0)")
    vectors = vectors.withColumn("width", F.when(number & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.size("vector")))
    copy = ["label", "width", "mark", "mark2"]
    marked = vectors.withColumn("mark", F.xxhash64("vector")).withColumn("mark2", F.xxhash64(F.lit(1), "vector"))
    classes = stored(marked.where("width is not null").groupBy(*copy).agg(
        F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"), F.min_by("vector", "vec_id").alias("vector")), "vector_classes")
    grids = {}
    for width, n in classes.groupBy("width").count().collect():  # one row for each length of vectors
        share = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000)) < 1_000_000 * min(1, SAMPLE / n)
        some = classes.where((F.col("width") == width) & share).select("vector").toArrow()
        if not len(some):
            some = classes.where(F.col("width") == width).select("vector").limit(1).toArrow()
        grids[width] = fitted_grid(unit(_matrix(some["vector"])), int(np.ceil((n / CELL_VECTORS) ** 0.5)), threshold, recall)
    kind = classes.schema["vector"].dataType.simpleString()
    label = classes.schema["label"].dataType.simpleString()
    homes = stored(classes.select("label", "width", "id", "copies", "vector").mapInArrow(
        _indexed(grids), f"label {label}, width int, id long, copies long, vector {kind}, cells array<long>"), "vector_cells")
    cell = ["label", "width", "cell"]
    places = homes.select("label", "width", "id", "copies", "vector", "cells", F.posexplode("cells").alias("turn", "cell"))
    sizes = places.groupBy(*cell).agg((F.ceil(F.count_if(F.col("turn") == 0) / BLOCK)).cast("int").alias("blocks"),
                                      (F.ceil(F.count(F.lit(1)) / BLOCK)).cast("int").alias("visits")).where("blocks > 0")
    placed = places.join(sizes, cell)
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = [*cell, "id", "copies", "vector", F.element_at("cells", 1).alias("home")]
    visitors = placed.select(*columns, F.lit(None).cast("array<long>").alias("cells"), F.lit(False).alias("member"),
                             block("visits").alias("_visit"), every("blocks").alias("_block"))
    members = placed.where("turn = 0").select(*columns, "cells", F.lit(True).alias("member"), every("visits").alias("_visit"),
                                              block("blocks").alias("_block"))
    links = stored(visitors.unionByName(members).groupBy(*cell, "_visit", "_block").applyInArrow(
        _compared(threshold), "id long, links long, root long"), "vector_links")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(totals.select(F.col("id").alias("v")), links.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    known = classes.select(*copy, "id", "copies").join(totals, "id", "left").join(
        groups.select(F.col("v").alias("id"), "label").withColumnRenamed("label", "_group"), "id", "left").select(
        *copy, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("_links"), F.coalesce("_group", "id").alias("_group"))
    return marked.select("vec_id", *copy).join(known, copy, "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("_group", "vec_id").alias("component_id"),
        F.coalesce(F.col("_group") == F.col("vec_id"), F.lit(True)).alias("kept"))


def run_near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table."""
    return near_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
