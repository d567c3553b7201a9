"""Short codes for vectors: every part of a vector is named by the nearest entry of its codebook.

Vectors are turned into integers, so that all sums and distances are exact and a
rerun gives the same codes on any number of tasks. Codebooks are improved in
rounds; each reads all vectors and brings back one sum per entry.

The nearest entry is found by Orchard's search: every entry keeps the list of the
others by distance. A search walks along the list of the best entry so far, jumps
to the list of an entry that is nearer, compares none twice and stops where the
list is farther than twice the distance reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.stored import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Components from this size on count as not finite: squared distances of larger ones would not fit into 64 bits.
LARGEST = 2.0**15


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point and its squared distance, by Orchard's search; of equal ones the first."""
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    lists = np.argsort(apart, 1, kind="stable")
    # An entry x is beyond twice the distance d from the best entry b if |x-b|^2 > 4 d^2.
    beyond = (np.take_along_axis(apart, lists, 1) - 1) // 4
    best, at = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(1)
    marked = np.zeros((len(points), len(entries)), bool)
    marked[:, 0] = True
    going = np.arange(len(points))
    while len(going):
        going = going[at[going] < len(entries)]
        going = going[beyond[best[going], at[going]] < distance[going]]
        tried = lists[best[going], at[going]]
        at[going] += 1
        new = ~marked[going, tried]
        rows, tried = going[new], tried[new]
        marked[rows, tried] = True
        reached = ((points[rows] - entries[tried]) ** 2).sum(1)
        nearer = (reached < distance[rows]) | ((reached == distance[rows]) & (tried < best[rows]))
        rows = rows[nearer]
        best[rows], distance[rows], at[rows] = tried[nearer], reached[nearer], 0
    return best, distance


def _whole(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of integers."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), -1)


def _coded(vectors: pa.Array, codebooks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every part: the vectors' pieces, their entries and squared distances."""
    whole, start = _whole(vectors), 0
    for entries in codebooks:
        pieces = whole[:, start:start + entries.shape[1]]
        start += entries.shape[1]
        yield pieces, *nearest(pieces, entries)


def _sums(codebooks: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = [np.zeros_like(x) for x in codebooks], [np.zeros(len(x), np.int64) for x in codebooks]
        for batch in batches:
            for part, (pieces, codes, _) in enumerate(_coded(batch["vector"], codebooks)):
                np.add.at(totals[part], codes, pieces)
                counts[part] += np.bincount(codes, minlength=len(counts[part]))
        for part, (total, count) in enumerate(zip(totals, counts)):
            entry, place = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.ravel()) for x in (np.full(total.shape, part), entry, place, total, np.broadcast_to(count[:, None], total.shape))],
                ["part", "entry", "place", "total", "n"])
    return run


def _codes(codebooks: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_coded(batch["vector"], codebooks))
            codes = np.stack([codes for _, codes, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(d for _, _, d in found))],
                ["vec_id", "label", "codes", "error"])
    return run


def codable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows whose vector has components, all of them finite."""
    return vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)))


def fitted_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook for each part, rows of integers, from ``codable`` vectors of one length.

    They start as the parts of the vectors with the smallest ``vec_id``. Each round
    replaces every entry by the mean of the parts nearest to it, rounded down.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return []
    whole = _whole(first)
    edges = np.arange(parts + 1) * whole.shape[1] // parts
    codebooks = [whole[:, low:high].copy() for low, high in zip(edges, edges[1:])]
    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(_sums(codebooks), "part long, entry long, place long, total long, n long")
        # One row for each number in the codebooks.
        for r in sums.groupBy("part", "entry", "place").agg(
                F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            codebooks[r.part][r.entry, r.place] = int(r.total) // r.n
    return codebooks


def vector_codes(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks that they refer to.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; it is read once for each
    round. The codes are ``vec_id``, ``label``, ``codes`` (one byte for each part) and
    ``error``, the squared distance between the vector and what its code stands for, in
    steps of 1/4096. Left out are vectors that are null, empty or hold a null or
    non-finite component (or one of 32,768 or more), and those of another length than
    the vector with the smallest ``vec_id``. Repeated rows are coded each.
    """
    vectors = codable(embeddings)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    vectors = vectors.where(F.size("vector") == (first[0] if first else 0))
    codebooks = fitted_codebooks(vectors, parts, entries, rounds)
    label = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(_codes(codebooks), f"vec_id {kind}, label {label}, codes binary, error long"), codebooks


def code_errors(embeddings: DataFrame) -> DataFrame:
    """Each vector's code in hexadecimal digits, its error, that of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = vector_codes(embeddings)
    codes = stored(codes, "vector_codes")
    labels = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")), "label_errors")
    numbers = ",".join(str(x) for part in codebooks for x in part.ravel())
    return codes.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def run_code_errors(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table."""
    return code_errors(spark.read.parquet(f"{root}/embeddings.parquet"))
