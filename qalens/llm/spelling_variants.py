"""Groups of spellings: words that differ by one edit, and the frequent form each one leads to.

Two words that differ by one inserted, deleted or replaced character share the
first or the last half of the shorter one. So every word goes to the sorted lists of
its halves, once as it is and once reversed, and each list is searched on its own.

A search runs through a sorted list with one row of the edit matrix for each prefix,
three cells wide. Neighbours in the list share their common prefix's rows, which are
worked out once, and a range of words whose prefix is more than one edit away is
skipped as a whole. All words of a task are searched for at once, a column at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.stored import stored

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A frequent form is at least so many times as common as its variant.
RATIO = 10
#: Longer lists are cut into lists of about this length; every word is searched for in all of them.
LIST_WORDS = 50_000
_QUERIES = 8192


def letter_runs(documents: DataFrame, least: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``least`` Latin letters in the texts, A-Z in lower case."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def vocabulary(words: DataFrame, least: int = MIN_LETTERS, count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for the words of enough letters that occur often enough."""
    return words.where(F.length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= count)


def _one_edit_apart(rest: list[str], group: np.ndarray, listed: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asked row, listed row) of one group that differ by exactly one edit; rows are sorted by group and text."""
    sizes = np.array([len(x) for x in rest])
    starts = np.cumsum(sizes) - sizes
    letters = np.append(np.frombuffer("".join(rest).encode("utf-32-le"), np.uint32), np.uint32(0)).astype(np.int64)
    rows = np.flatnonzero(listed)
    length, first = sizes[rows], starts[rows]
    # Characters that a listed word shares with the one before it; -1 where a group begins.
    shared = np.where(np.diff(group[rows], prepend=-1) != 0, -1, 0)
    same, depth = np.flatnonzero(shared == 0), 0
    while len(same):
        same = same[(length[same] > depth) & (length[same - 1] > depth)]
        same = same[letters[first[same] + depth] == letters[first[same - 1] + depth]]
        depth += 1
        shared[same] = depth

    queries = np.flatnonzero(asked)
    breaks = np.append(np.flatnonzero(shared < 0), len(rows))
    own = np.searchsorted(group[rows[breaks[:-1]]], group[queries])
    there = own < len(breaks) - 1
    there[there] = group[rows[breaks[own[there]]]] == group[queries[there]]
    queries, own = queries[there], own[there]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(queries), _QUERIES):
        query = queries[at:at + _QUERIES]
        low, high = breaks[own[at:at + _QUERIES]], breaks[own[at:at + _QUERIES] + 1]
        # Edits between a list's prefix of d characters and the query's first d-1, d and d+1.
        row, depth = np.tile(np.array([[2], [0], [1]], np.int8), len(query)), 0
        while len(query):
            ends = sizes[query] - depth + 1
            whole = np.flatnonzero((length[low] == depth) & (ends >= 0) & (ends <= 2))
            whole = whole[row[ends[whole], whole] == 1]
            found.append((query[whole], rows[low[whole]]))
            edges = np.append(np.flatnonzero(shared <= depth), len(rows))
            longer = np.flatnonzero(length[edges[:-1]] > depth)
            edge, until = edges[longer], edges[longer + 1]
            begin, end = np.searchsorted(edge, low), np.searchsorted(edge, high)
            count = end - begin
            parent = np.repeat(np.arange(len(query)), count)
            child = np.arange(len(parent)) - np.repeat(np.cumsum(count) - count, count) + begin[parent]
            query, row, low, high = query[parent], row[:, parent], edge[child], until[child]
            letter, size, start = letters[first[low] + depth], sizes[query], starts[query]
            new = np.empty_like(row)
            for cell in range(3):
                place = depth - 1 + cell
                inside = (place >= 0) & (place < size)
                other = letters[np.where(inside, start + place, 0)] != letter
                best = np.where(inside, row[cell] + other, 2)
                if cell < 2:
                    best = np.minimum(best, row[cell + 1] + 1)
                if cell:
                    best = np.where(inside, np.minimum(best, new[cell - 1] + 1), 2)
                new[cell] = np.minimum(best, 2)
            near = new.min(0) <= 1
            query, row, low, high = query[near], new[:, near], low[near], high[near]
            depth += 1
    return tuple(np.concatenate(x) for x in zip(*found))


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each list; a task's rows arrive sorted by list and word."""
    def pairs(table: pa.Table) -> pa.RecordBatch:
        group = np.cumsum(_changes(table))
        asked, listed = _one_edit_apart(table["rest"].to_pylist(), group, table["listed"].to_numpy(), table["asked"].to_numpy())
        left, right = table.take(pa.array(asked)).combine_chunks(), table.take(pa.array(listed)).combine_chunks()
        columns = [left["backward"], left["key"], left["rest"], left["n"], right["rest"], right["n"]]
        return pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns],
                                          ["backward", "key", "rest", "n", "other", "other_n"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) < LIST_WORDS:
            continue
        table = pa.Table.from_batches(waiting)
        edge = np.flatnonzero(_changes(table))[-1]  # the last list may go on
        if edge:
            yield pairs(table.slice(0, edge))
        waiting = table.slice(edge).combine_chunks().to_batches()
    if waiting and sum(map(len, waiting)):
        yield pairs(pa.Table.from_batches(waiting))


def _changes(table: pa.Table) -> np.ndarray:
    """Where a row belongs to another list than the row before."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in ("backward", "shorter", "key", "i", "j"):
        column = table[name].combine_chunks()
        if len(column) > 1:
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return new


def near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """All pairs of distinct words that differ by one edit, both ways round: ``word``, ``n``, ``other`` and ``other_n``."""
    length = F.length("word")
    places = F.array(*[F.struct(F.lit(backward).alias("backward"), (length - less).alias("shorter"), text.alias("text"))
                       for backward, text in ((False, F.col("word")), (True, F.reverse("word"))) for less in (0, 1)])
    half = F.expr("shorter div 2").cast("int")
    halves = words.select("n", F.explode(places).alias("p")).select("n", "p.*").where("shorter > 0").select(
        "n", "backward", "shorter", F.expr("left(text, shorter div 2)").alias("key"), F.substring("text", half + 1, F.length("text")).alias("rest"))
    name = ["backward", "shorter", "key"]
    long = stored(halves.groupBy(*name).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > list_words).select(
        *name, F.ceil(F.col("_n") / list_words).cast("int").alias("lists")), "long_word_lists")
    # A long list becomes a grid: a word is listed in one row of it and searched for in one column.
    cells = F.expr("""concat(
        transform(sequence(0, lists - 1), x -> struct(own as i, x as j, true as listed, x = own as asked)),
        transform(filter(sequence(0, lists - 1), x -> x <> own), x -> struct(x as i, own as j, false as listed, true as asked)))""")
    rows = halves.join(long, name, "left").withColumn("lists", F.coalesce("lists", F.lit(1))).withColumn(
        "own", F.pmod(F.hash("rest"), "lists")).select(*name, "rest", "n", F.explode(cells).alias("c")).select(
        *name, "rest", "n", "c.i", "c.j", "c.listed", (F.col("c.asked") & (F.length("rest") == F.expr("shorter - shorter div 2"))).alias("asked"))
    place = [*name, "i", "j"]
    found = rows.repartition(*place).sortWithinPartitions(*place, "rest").mapInArrow(
        _searched, "backward boolean, key string, rest string, n long, other string, other_n long")
    whole = lambda rest: F.when(F.col("backward"), F.reverse(F.concat("key", rest))).otherwise(F.concat("key", rest))
    pairs = found.select("backward", F.length("key").alias("half"), whole("rest").alias("word"), "n", whole("other").alias("other"), "other_n").where(
        # Words that share both halves are found forwards.
        ~(F.col("backward") & F.expr("left(word, half) = left(other, half)")))
    # Words of one length are searched for both ways, others only from the shorter one.
    back = pairs.where(F.length("word") != F.length("other")).select(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select("word", "n", "other", "other_n").unionByName(back)


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The frequent form of every word.

    ``words`` has distinct ``word`` and its count ``n``. Returns a row per word: ``word``,
    ``form`` (of the words one edit away the most frequent, ties by code point, if it
    is at least ``ratio`` times as frequent; else null), ``root`` (where following forms
    ends; the word itself without a form), ``n``, ``n_near`` (words one edit away) and
    ``form_n``. An empty table gives no rows; null words are left out.
    """
    words = stored(words.where("word is not null and word <> ''").select("word", "n"), "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    forms = stored(words.join(near, "word", "left").withColumn(
        "best", F.when(-F.col("best.n") >= ratio * F.col("n"), F.col("best"))).select(
        "word", F.col("best.other").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.n")).alias("form_n")), "word_forms")
    # Counts grow by the ratio with each step, so a few rounds, each of twice the reach, follow every chain to its end.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return forms.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
