"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A document is the set of its distinct five-word shingles. Two permutations give
all signature coordinates: the first scatters the shingles over a ring of 2**32
places, the second, turned by k places, gives coordinate k. Documents that agree
on all coordinates of a band meet in a bucket, and every link is confirmed on
the full shingle sets.

Only one link per document and bucket is tested at first, the one to the
bucket's head. Documents of one bucket that are not connected then are tested
where their rarest shingles leave a link possible. So a bucket of many copies
costs a number of checks in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.fingerprints import SPACED, Words, grams, slices, words
from qalens.llm.stored import stored
from qalens.operators.graph import connected_components
from qalens.sources.storage import shared_dir

SHINGLE_WORDS = 5
BANDS = 40
ROWS = 5


def _permuted(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the ring of 2**32 places."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(first)
    x ^= x >> np.uint32(15)
    x *= np.uint32(second)
    x ^= x >> np.uint32(16)
    return x


def distinct_shingles(texts: pa.Array) -> Words:
    """Sorted distinct shingle fingerprints of each text."""
    found = grams(words(texts, SPACED), SHINGLE_WORDS)
    row = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
    order = np.lexsort((found.hashes, row))
    hashes, row = found.hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    kept = np.concatenate([[0], np.cumsum(new)])
    return Words(kept[found.offsets], hashes[new])


def signatures(sets: Words, size: int) -> np.ndarray:
    """Circulant MinHash: a row of ``size`` coordinates for each set that is not empty."""
    filled = np.flatnonzero(np.diff(sets.offsets))
    out = np.empty((len(filled), size), np.uint32)
    step = 1 << 15
    low = 0
    while low < len(filled):  # sets in groups that stay in the processor's cache
        begin = sets.offsets[filled[low]]
        high = max(low + 1, int(np.searchsorted(sets.offsets[filled + 1], begin + step, "right")))
        end = sets.offsets[filled[high - 1] + 1]
        places = _permuted((sets.hashes[begin:end] >> np.uint64(32)).astype(np.uint32), 0x21F0AAAD, 0xD35A2D97)
        starts = sets.offsets[filled[low:high]] - begin
        for turn in range(size):
            out[low:high, turn] = np.minimum.reduceat(
                _permuted(places + np.uint32(turn), 0x85EBCA6B, 0xC2B2AE35), starts)
        low = high
    return out


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values.view(np.int64))).cast(
        pa.list_(pa.int64()))


def _sketched(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = distinct_shingles(batch["text"])
            counts = np.diff(sets.offsets)
            filled = counts > 0
            marks = signatures(sets, bands * rows).reshape(-1, bands, rows).astype(np.uint64)
            keys = np.zeros(marks.shape[:2], np.uint64)
            for r in range(rows):
                keys = (keys ^ marks[:, :, r]) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            digests = np.zeros((2, len(counts)), np.uint64)
            if filled.any():
                starts = sets.offsets[:-1][filled]
                digests[0, filled] = np.add.reduceat(sets.hashes, starts)
                digests[1, filled] = np.bitwise_xor.reduceat(sets.hashes * (sets.hashes >> np.uint64(7) | np.uint64(1)), starts)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(digests[0].view(np.int64)),
                 pa.array(digests[1].view(np.int64)),
                 _lists(np.concatenate([[0], np.cumsum(filled)]) * bands, keys.reshape(-1))],
                ["doc_id", "n_shingles", "digest", "digest2", "bands"])
    return run


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = distinct_shingles(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(sets.offsets, sets.hashes)], ["doc", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` % of their union."""
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("doc").alias("b"), F.col("shingles").alias("sb")), "b").where(
        (100 * F.least(F.size("sa"), F.size("sb")) >= percent * F.greatest(F.size("sa"), F.size("sb")))
        & (100 * both >= percent * (F.size("sa") + F.size("sb") - both))).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))


def _sharing_rare(documents: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different groups that may share ``percent`` % of their shingles' union.

    Each set is sorted, rare shingles first. Two sets can only share what follows
    their first common shingle, so pairs for which that is too little don't meet:
    neither texts without a link nor copies that each have edits of their own.
    The smaller set of a pair must share more of itself than the larger one, so it
    looks for partners with fewer shingles; those of one group only bring none.
    """
    shingles = documents.join(sets, "doc").select("doc", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = shingles.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), (F.min("group") != F.max("group")).alias("between")).where("n > 1")
    ordered = shingles.join(counts, "shingle", "left").groupBy("doc", "group", "size").agg(F.sort_array(F.collect_list(F.struct(
        F.coalesce("n", F.lit(1)).alias("n"), "shingle", F.coalesce("between", F.lit(False)).alias("between")))).alias("all"))
    first = stored(ordered.select("doc", "group", "size", F.posexplode("all").alias("at", "one")).where(
        F.col("one.between") & (100 * (F.col("size") - F.col("at")) >= percent * F.col("size"))).select(
        "doc", "group", "size", (F.col("size") - F.col("at")).alias("rest"), "one.shingle"), "rare_shingles")
    side = lambda x: first.select(F.col("doc").alias(x), F.col("group").alias(f"g{x}"), F.col("size").alias(f"s{x}"),
                                  F.col("rest").alias(f"r{x}"), "shingle")
    smaller = side("a").where((100 + percent) * F.col("ra") >= 2 * percent * F.col("sa"))
    return smaller.join(side("b"), "shingle").where(
        (F.col("ga") != F.col("gb")) & (F.struct("sa", "a") < F.struct("sb", "b"))
        & ((100 + percent) * F.least("ra", "rb") >= percent * (F.col("sa") + F.col("sb")))).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = 75, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Each document's group of near duplicates.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. The
    result has a row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links lead to) and ``kept`` (true for that document).

    With the default bands a pair at exactly 75 % is missed with a probability
    of about 2 in 100,000, and one at 90 % practically never. A null or empty
    text, or one of white space, has no shingles and is linked with nothing. A
    text of fewer than five words is one shingle. Rows that repeat a doc_id count
    as one document. A row without doc_id is linked with nothing, has a null
    component_id and is kept.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(
        _sketched(bands, rows), "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>"), "sketches")
    linked = sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))

    # Equal sets first: one document stands for all of its copies.
    same = ["n_shingles", "digest", "digest2"]
    firsts = linked.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = linked.select("doc_id", *same).join(firsts, same).where(F.col("doc_id") != F.col("first")).select(
        F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    places = linked.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").alias("doc"), F.posexplode("bands").alias("band", "key"))
    buckets = places.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(places.join(buckets, ["band", "key"]), "buckets")

    # A bucket's head is the document that meets the most others, as a text that copies were edited from does.
    company = shared.groupBy("doc").agg(F.sum("n").alias("company"))
    heads = shared.join(company, "doc").groupBy("band", "key").agg(
        F.max(F.struct("company", (-F.col("doc")).alias("doc"))).alias("head")).select("band", "key", (-F.col("head.doc")).alias("head"))
    members = shared.select("doc").distinct()
    sets = stored(texts.join(members, texts["doc_id"] == members["doc"], "left_semi").mapInArrow(
        _shingled, "doc long, shingles array<long>"), "shingles")
    tested = shared.join(heads, ["band", "key"]).where(F.col("doc") != F.col("head")).select(
        F.greatest("doc", "head").alias("a"), F.least("doc", "head").alias("b")).distinct()
    links = stored(copies.unionByName(_confirmed(tested, sets, percent)), "links")

    # Documents of one bucket that these links leave apart.
    groups = connected_components(members.select(F.col("doc").alias("v")), links).select(
        F.col("v").alias("doc"), F.col("label").alias("group"))
    placed = shared.join(groups, "doc")
    mixed = placed.groupBy("band", "key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where(
        F.col("least") != F.col("most")).select("band", "key")
    apart = stored(placed.join(mixed, ["band", "key"]).select("doc", "group").distinct(), "apart")
    links = links.unionByName(_confirmed(_sharing_rare(apart, sets, percent), sets, percent))

    ends = links.select(F.explode(F.array("src", "dst")).alias("v")).distinct()
    labels = connected_components(ends, stored(links, "all_links")).where(F.col("v") != F.col("label"))
    return sketches.select("doc_id", "n_shingles").join(
        labels.select(F.col("v").alias("doc_id"), F.col("label").alias("_label")), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("_label", "doc_id").alias("component_id"),
        F.col("_label").isNull().alias("kept"))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
