"""Documents packed into as few token sequences of a fixed size as possible.

How many pieces there are of each length is all that the plan depends on, so it
is made from a histogram of at most one entry per length. Its linear program has
a variable for every way to fill a sequence. Multiplicative weights solve it:
each length has a price, a knapsack table finds the fillings worth most, and what
they cover gets cheaper. Rounded fillings are then applied to the histogram, and
what they leave goes where it fits best. Every piece finds its place from its
length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.llm.fingerprints import slices
from qalens.llm.stored import stored
from qalens.llm.tokens import encoded, tokenizer, tokenizer_ranks

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
ROUNDS = 200
_STEP = 0.5
_NEAR_BEST = 0.98


def _knapsack(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The greatest worth of each room, and the length that is taken first there (0: leave a place free)."""
    worth, choice = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        sums = prices[1:room + 1] + worth[room - 1::-1]
        best = int(sums.argmax())
        if sums[best] > worth[room - 1]:
            worth[room], choice[room] = sums[best], best + 1
        else:
            worth[room] = worth[room - 1]
    return worth, choice


def _filling(length: int, limit: int, choice: np.ndarray) -> tuple[int, ...]:
    """The best filling that has a piece of ``length``, longest piece first."""
    found, room = [length], limit - length
    while room > 0:
        if choice[room]:
            found.append(int(choice[room]))
        room -= max(1, int(choice[room]))
    return tuple(sorted(found, reverse=True))


def fractional_fillings(counts: np.ndarray, rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """A near-optimal fractional solution: how often each filling is used.

    ``counts[n]`` pieces have length n; the last entry's length is the size of a sequence.
    """
    limit = len(counts) - 1
    present = np.flatnonzero(counts)
    covered, used = np.zeros(len(counts)), defaultdict(float)
    for _ in range(rounds):
        prices = np.full(len(counts), -np.inf)
        left = covered[present] - covered[present].min()
        # In proportion to the length, so that equal cover makes full sequences the best ones.
        prices[present] = np.exp(-_STEP * left) * present / limit
        worth, choice = _knapsack(prices)
        total = prices[present] + worth[limit - present]
        step, taken = np.zeros(len(counts)), {}
        for length in present[total >= _NEAR_BEST * total.max()].tolist():
            filling = _filling(length, limit, choice)
            if filling not in taken:
                kinds, times = np.unique(filling, return_counts=True)
                taken[filling] = float((counts[kinds] / times).min())
                np.add.at(step, kinds, times * taken[filling] / counts[kinds])
        scale = 1 / step.max()
        for filling, times in taken.items():
            used[filling] += scale * times
        covered += scale * step
    rate = np.average(covered[present], weights=present * counts[present])
    return {filling: times / rate for filling, times in used.items()}


def _best_fit(counts: np.ndarray, plan: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], int]:
    """Put the pieces that are left, longest first, where the least room stays free; equal sequences at once."""
    limit = len(counts) - 1
    rooms = defaultdict(dict)
    for filling, times in plan.items():
        rooms[limit - sum(filling)][filling] = times
    for length in range(limit, 0, -1):
        todo = int(counts[length])
        while todo:
            room = next((r for r in range(length, limit) if rooms.get(r)), None)
            if room is None:
                each = limit // length
                for size, times in ((each, todo // each), (todo % each, 1)):
                    if size and times:
                        group, filling = rooms[limit - size * length], (length,) * size
                        group[filling] = group.get(filling, 0) + times
                break
            filling, times = rooms[room].popitem()
            taken = min(times, todo)
            if times > taken:
                rooms[room][filling] = times - taken
            group, filling = rooms[room - length], tuple(sorted((*filling, length), reverse=True))
            group[filling] = group.get(filling, 0) + taken
            todo -= taken
    return {filling: times for group in rooms.values() for filling, times in group.items()}


def fillings(counts: np.ndarray, rounds: int = ROUNDS) -> dict[tuple[int, ...], int]:
    """How many sequences get each filling; together they hold exactly the counted pieces."""
    left, plan = counts.astype(np.int64).copy(), {}
    if not left.any():
        return plan
    for filling, times in sorted(fractional_fillings(left, rounds).items(), key=lambda x: (-x[1], x[0])):
        kinds, each = np.unique(filling, return_counts=True)
        whole = min(int(times), int((left[kinds] // each).min()))
        if whole:
            plan[filling] = whole
            left[kinds] -= whole * each
    return _best_fit(left, plan)


def places(plan: dict[tuple[int, ...], int]) -> np.ndarray:
    """Rows of length, first number, first sequence and offset, sorted; each holds for the numbers up to the next row's."""
    rows, taken, sequence = [], defaultdict(int), 0
    for filling, times in sorted(plan.items(), reverse=True):
        offset = 0
        for length in filling:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _pieces(ranks: bytes, limit: int, end: int, ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoded, tokenizer(ranks), special=True)
        part, seen = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        for batch in slices(batches, "text"):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                tokens = np.array([*encode(text or ""), end], "<u4")
                first = len(tokens) % limit or limit
                for piece, stop in enumerate(range(first, len(tokens) + 1, limit)):
                    start = max(0, stop - limit) if piece else 0
                    own = tokens[start:stop]
                    rows.append((doc, piece, start, stop - start, zlib.crc32(own), part, int(seen[stop - start]),
                                 *[own.astype(np.int32)] * ids))
                    seen[stop - start] += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "number", *["ids"] * ids]
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64(), *[pa.list_(pa.int32())] * ids]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)
    return run


def _placed(table: np.ndarray):
    keys = table[:, 0] << 48 | table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["number"].to_numpy()
            row = table[np.searchsorted(keys, batch["length"].to_numpy() << 48 | number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in batch.schema.names if c != "number"), pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                [*(c for c in batch.schema.names if c != "number"), "sequence_id", "offset"])
    return run


def packed(documents: DataFrame, ranks: str | None = None, limit: int = SEQUENCE_TOKENS, end: int = END_TOKEN,
           ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``limit`` tokens.

    ``documents`` has ``doc_id`` and ``text``; ``ranks`` is a tokenizer's rank file.
    A document's tokens end with ``end``; a null or empty text has only that one.
    ``<|endoftext|>`` in a text is one token.
    Only longer documents than a sequence are cut, and only their first piece may
    be shorter than one. Columns: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and, if asked for, ``ids``. Repeated
    rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long" + ", ids array<int>" * ids
    pieces = stored(texts.mapInArrow(_pieces(tokenizer_ranks(ranks), limit, end, ids), schema), "token_pieces")
    parts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    counts = np.zeros(limit + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("n")).collect():  # a row for each length at most
        counts[length] = n
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    numbered = pieces.join(firsts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * ids, (F.col("number") + F.col("_first")).alias("number"))
    return numbered.mapInArrow(_placed(places(fillings(counts))),
                               "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
                               + ", sequence_id long, offset long")


def run_packed(spark: SparkSession, root: str) -> DataFrame:
    """Places of all ``documents``, without the token ids."""
    return packed(spark.read.parquet(f"{root}/documents.parquet"), ids=False)
