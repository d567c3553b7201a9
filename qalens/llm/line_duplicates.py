"""Runs of lines that repeat across documents, found with a suffix array of lines.

Every document is a sequence of line fingerprints. Prefix doubling ranks its
suffixes by their first 1, 2, 4, ... lines: a suffix's next rank comes from its
own rank and that of the suffix as many lines further on. Suffixes of one rank
share that many lines at least; two overlapping ranks tell whether runs of any
length in between are equal. So a group of suffixes with one pair of ranks is an
interval of the suffix array whose common prefix reaches the least number of words.
Of the equal runs of an interval, all but the first are deleted, and what overlaps
or touches adds up to the longest repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.llm.fingerprints import SPACED, hashes, runs, slices
from qalens.llm.stored import stored

MIN_WORDS = 50
_LINE = np.ones(256, bool)
_LINE[0x0A] = False


def _windows(sizes: np.ndarray, least: int) -> np.ndarray:
    """Start and length of the shortest runs with ``least`` words from each line on, and up to each line."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    lines = np.arange(len(sizes))
    ends = np.searchsorted(total, total[:-1] + least)
    starts = np.searchsorted(total, total[1:] - least, "right") - 1
    forward = np.stack([lines, ends - lines], 1)[ends <= len(sizes)]
    backward = np.stack([starts, lines + 1 - starts], 1)[starts >= 0]
    return np.unique(np.concatenate([forward, backward]), axis=0)


def _sequences(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines, found = runs(batch["text"], _LINE), runs(batch["text"], SPACED)
            sizes = np.searchsorted(found.starts, lines.ends) - np.searchsorted(found.starts, lines.starts)
            breaks = np.flatnonzero(lines.data == 0x0A)
            numbers = np.searchsorted(breaks, lines.starts)
            kept = sizes > 0
            marks = hashes(lines.data, lines.starts, lines.ends)[kept].view(np.int64)
            offsets = np.searchsorted(lines.starts[kept], lines.bounds)
            sizes, numbers = sizes[kept], numbers[kept]
            before = np.searchsorted(breaks, lines.bounds[:-1])
            rows = [(numbers[low:high] - skip, marks[low:high], *_windows(sizes[low:high], least).T)
                    for low, high, skip in zip(offsets[:-1], offsets[1:], before)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["digest"], *(pa.array([r[i] for r in rows], pa.list_(pa.int64())) for i in range(4))],
                ["doc", "digest", "numbers", "marks", "starts", "lengths"])
    return run


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, at = TaskContext.get().partitionId(), 0
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(batch), part, np.int32)), pa.array(np.arange(at, at + len(batch)))],
            [*batch.schema.names, "part", "number"])
        at += len(batch)


def _ranked(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (rank, next) with their place in the order of all, without a sort in one task."""
    ordered = stored(pairs.repartitionByRange("rank", "next").sortWithinPartitions("rank", "next").mapInArrow(
        _numbered, "rank long, next long, part int, number long"), "line_ranks")
    # One row for each task of the sort.
    firsts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    return ordered.join(firsts, "part").select("rank", "next", (F.col("first") + F.col("number")).alias("new"))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to delete: ``doc``, ``digest`` (of the text) and ``gone``, line numbers from 0.

    A line goes if it lies in a run of lines with at least ``min_words`` words
    that stands in an earlier document too, or earlier in its own; the order is
    that of doc_id. Lines are equal if they differ at most in the case of A-Z.
    Lines without words are passed over.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string").alias("text")).select(
        F.coalesce("doc", F.lit(-2**63)).alias("doc"), F.xxhash64("text").alias("digest"), "text")
    sequences = stored(texts.mapInArrow(
        _sequences(min_words), "doc long, digest long, numbers array<long>, marks array<long>, starts array<long>, lengths array<long>")
        .where(F.size("starts") > 0).dropDuplicates(["doc", "digest"]), "line_sequences")
    lines = sequences.select("doc", "digest", F.posexplode("marks").alias("at", "rank"))
    often = lines.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank")
    ranks = stored(lines.join(often, "rank").select("doc", "digest", F.col("at").cast("long").alias("at"), "rank"), "repeated_lines")
    windows = sequences.select("doc", "digest", F.explode(F.arrays_zip("starts", "lengths")).alias("w")).select(
        "doc", "digest", F.col("w.starts").alias("at"), F.col("w.lengths").alias("length"))
    windows = stored(windows.join(ranks, ["doc", "digest", "at"], "left_semi"), "line_windows")
    longest = windows.agg(F.max("length")).first()[0] or 0
    later, reach = [], 1
    while reach <= longest:
        second = ranks.select("doc", "digest", F.col("at").alias("_at"), F.col("rank").alias("next"))
        own = windows.where((F.col("length") >= reach) & (F.col("length") < 2 * reach)).join(ranks, ["doc", "digest", "at"]).withColumn(
            "_at", F.col("at") + F.col("length") - reach).join(second, ["doc", "digest", "_at"]).select(
            "doc", "digest", "at", "length", "rank", "next")
        run = ["length", "rank", "next"]
        firsts = own.groupBy(*run).agg(F.min(F.struct("doc", "digest", "at")).alias("first"), F.count(F.lit(1)).alias("n")).where(
            "n > 1").select(*run, "first")
        later.append(stored(own.join(firsts, run).where(F.struct("doc", "digest", "at") > F.col("first")).select(
            "doc", "digest", "at", "length"), "later_runs"))
        if 2 * reach <= longest:
            pairs = ranks.withColumn("_at", F.col("at") + reach).join(second, ["doc", "digest", "_at"]).select(
                "doc", "digest", "at", "rank", "next")
            shared = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank", "next")
            ranks = stored(pairs.join(_ranked(shared), ["rank", "next"]).select(
                "doc", "digest", "at", F.col("new").alias("rank")), "line_suffixes")
        reach *= 2
    if not later:
        return sequences.select("doc", "digest", F.col("numbers").alias("gone")).limit(0)
    found = later[0]
    for more in later[1:]:
        found = found.unionByName(more)
    places = found.groupBy("doc", "digest").agg(F.array_distinct(F.flatten(F.collect_list(
        F.expr("sequence(at, at + length - 1)")))).alias("places"))
    return places.join(sequences.select("doc", "digest", "numbers"), ["doc", "digest"]).select(
        "doc", "digest", F.transform("places", lambda i: F.element_at("numbers", (i + 1).cast("int"))).alias("gone"))


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of repeated runs of lines deleted.

    Returns a row per input row: ``document`` (a struct of all its columns),
    ``text`` (what is left of it), ``lines_removed`` and ``words_left`` (whether
    any line with a word is left). Null and empty texts stay as they are. Rows
    that repeat doc_id and text are one document and stay equal.
    """
    gone = stored(repeated_lines(documents, min_words), "deleted_lines")
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document")).select(
        "document", F.coalesce(F.col("document.doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
        F.xxhash64(F.col("document.text").cast("string")).alias("digest"))
    text = F.col("document.text").cast("string")
    left = F.array_join(F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("gone", i.cast("long"))), "\n")
    # Merged at every size, so that a run on more data takes the plan that was measured on less.
    return rows.join(gone.hint("merge"), ["doc", "digest"], "left").select(
        "document", F.when(F.col("gone").isNull(), text).otherwise(left).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed")).withColumn("words_left", F.coalesce(F.col("text").rlike(r"[^\x09-\x0D\x20]"), F.lit(False)))


def run_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` with what line deduplication leaves of them."""
    return without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet")).select("document.doc_id", "text", "lines_removed")
