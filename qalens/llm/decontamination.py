"""Benchmark passages in documents, found by multi-pattern search over words.

Patterns are all windows of consecutive words of the benchmark's texts. The
search looks at pairs of neighbouring words: a shift table says how far the next
possible end of a window is, so most words of a clean text are never looked at.
Where a window may end, the patterns that end in the same pair are compared word
by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from qalens.llm.fingerprints import ALPHANUMERIC, mixed, slices, text_of, words

WINDOW = 10
#: Benchmark text that is searched for at once; a larger benchmark takes several passes.
BLOCK_BYTES = 4 << 20
_LANE = 256
_TABLE = 1 << 20


class Patterns:
    """All patterns of one length, with their shift table and suffix buckets."""

    def __init__(self, length: int, text: np.ndarray, starts: np.ndarray, owners: np.ndarray):
        self.length, self.text = length, text
        self.pair = min(2, length)
        self.shifts = np.full(_TABLE, length - self.pair + 1, np.uint16 if length < 65536 else np.uint32)
        for back in range(length - self.pair, -1, -1):
            ends = starts + length - 1 - back
            self.shifts[self.blocks(text, ends) % np.uint64(_TABLE)] = back
        suffix = self.blocks(text, starts + length - 1)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.starts, self.owners = suffix[order], starts[order], owners[order]

    def blocks(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the blocks of words that end at the given places."""
        last = text[ends]
        return mixed(last + text[ends - 1] * np.uint64(0x9E3779B97F4A7C15)) if self.pair == 2 else last

    def search(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and owner of every occurrence in texts that lie behind one another."""
        first, limit = offsets[:-1] + self.length - 1, offsets[1:]
        lanes = np.maximum(0, -((first - limit) // _LANE))
        within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        place = np.repeat(first, lanes) + within * _LANE
        limit = np.minimum(place + _LANE, np.repeat(limit, lanes))
        ends = []
        while len(place):
            step = self.shifts[self.blocks(text, place) % np.uint64(_TABLE)]
            ends.append(place[step == 0])
            place = place + np.maximum(step, 1)
            place, limit = place[place < limit], limit[place < limit]
        ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        suffix = self.blocks(text, ends)
        low = np.searchsorted(self.suffix, suffix)
        sizes = np.searchsorted(self.suffix, suffix, "right") - low
        found = []
        reach = np.cumsum(sizes)
        at = 0
        while at < len(ends):  # about a million comparisons at a time
            upto = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + (1 << 20), "right")))
            size = sizes[at:upto]
            start = np.repeat(ends[at:upto] - self.length + 1, size)
            pattern = np.repeat(low[at:upto], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            for i in range(self.length):
                same = text[start + i] == self.text[self.starts[pattern] + i]
                start, pattern = start[same], pattern[same]
            found.append((start, self.owners[pattern]))
            at = upto
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def patterns_of(texts: pa.Array, window: int) -> list[Patterns]:
    """Patterns of the texts, by length; the owner of each is its text's place in the array."""
    found = words(texts, ALPHANUMERIC)
    starts, owners = defaultdict(list), defaultdict(list)
    for row, (low, high) in enumerate(zip(found.offsets[:-1], found.offsets[1:])):
        if high > low:
            length = int(min(window, high - low))
            starts[length].append(np.arange(low, high - length + 1))
            owners[length].append(np.full(high - length + 1 - low, row))
    return [Patterns(n, found.hashes, np.concatenate(starts[n]), np.concatenate(owners[n])) for n in sorted(starts)]


def _runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """List offsets, starts and ends of the marked runs within each text, counted from its first word."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], marked[:-1]])
    after = np.concatenate([marked[1:], [False]])[:len(marked)]
    starts = np.flatnonzero(marked & (edge[:-1] | ~before[:len(marked)]))
    ends = np.flatnonzero(marked & (edge[1:] | ~after)) + 1
    lists = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(lists))
    return lists, starts - base, ends - base


def _searched(patterns: list[Patterns], names: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "document"):
            found = words(text_of(batch), ALPHANUMERIC)
            marks = np.zeros(len(found.hashes) + 1, np.int64)
            for kind, step in (("hit_starts", 1), ("hit_ends", -1)):
                old = batch[kind]
                row = np.repeat(np.arange(len(old)), np.diff(old.offsets.to_numpy()))
                np.add.at(marks, found.offsets[row] + old.flatten().to_numpy(), step)
            rows, items = [], []
            for group in patterns:
                start, owner = group.search(found.hashes, found.offsets)
                np.add.at(marks, start, 1)
                np.add.at(marks, start + group.length, -1)
                rows.append(np.searchsorted(found.offsets, start, "right") - 1)
                items.append(owner)
            seen = defaultdict(set)
            if rows:
                pairs = np.unique(np.stack([np.concatenate(rows), np.concatenate(items)]), axis=1)
                for row, item in pairs.T.tolist():
                    if names[item] is not None:
                        seen[row].add(names[item])
            old = batch["items"].to_pylist()
            lists, starts, ends = _runs(np.cumsum(marks)[:-1] > 0, found.offsets)
            ints = lambda values: pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch["document"], pa.array(np.diff(found.offsets), pa.int64()), ints(starts), ints(ends),
                 pa.array([sorted(seen[i].union(x)) if i in seen else x for i, x in enumerate(old)], pa.list_(pa.string()))],
                ["document", "n_words", "hit_starts", "hit_ends", "items"])
    return run


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with the benchmark passages in it.

    Returns a row per document: ``document`` (a struct of all its columns),
    ``n_words``, ``hit_starts`` and ``hit_ends`` (its runs of words that lie in
    an occurrence, ends excluded) and ``items`` (the benchmark ids that occur, as
    sorted strings). A benchmark text of fewer words than ``window`` is searched
    for as a whole. Null texts have no words; items without an id mark words,
    but aren't listed. Documents aren't shuffled.
    """
    lists = ArrayType(IntegerType())
    out = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document")).select(
        "document", F.lit(0).cast("long").alias("n_words"),
        F.array().cast(lists).alias("hit_starts"), F.array().cast(lists).alias("hit_ends"),
        F.array().cast(ArrayType(StringType())).alias("items"))
    schema = StructType([out.schema["document"], StructField("n_words", LongType()),
                         StructField("hit_starts", lists), StructField("hit_ends", lists),
                         StructField("items", ArrayType(StringType()))])
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // BLOCK_BYTES + 1
    for part in range(passes):
        block = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).toArrow()
        found = patterns_of(block["text"].combine_chunks(), window)
        names = np.array([*block["item"].to_pylist(), None], object)[:-1]
        out = out.mapInArrow(_searched(found, names), schema)
    return out


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the counts of its words, its hit words and the items that occur in it."""
    hits = benchmark_hits(documents.select("doc_id", "text"), benchmark, window)
    covered = F.aggregate(F.zip_with("hit_ends", "hit_starts", lambda e, s: (e - s).cast("long")),
                          F.lit(0).cast("long"), lambda a, b: a + b)
    return hits.select(
        F.col("document.doc_id").alias("doc_id"), "n_words", covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_starts") > 0).alias("contaminated"))


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` against all of ``benchmark``."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
