"""Licence notices in documents, found by votes for diagonals.

All runs of two consecutive words of all texts are joined with their places in
the licence phrases. A match votes for the diagonal on which it lies: the place
in the text less the place in the phrase. A phrase that stands in a text gets all
of its votes on one diagonal; where words were put in or left out, neighbouring
diagonals share them and are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.llm.fingerprints import ALPHANUMERIC, grams, slices, words

#: Label and phrase; these count only where all of their words stand in a row.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

#: Label and notice; these may be reworded a little.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "licensed under the gnu general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
]

GRAM_WORDS = 2
#: Diagonals at most so far apart are merged.
NEIGHBOURS = 2
#: Share of a notice's word runs that its merged diagonals must have.
LEAST_SHARE = 0.7
_ROW_GRAMS = 1 << 15


def _rolled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's word runs, at most a fixed number in a row; the first row of a text starts with a mark, 0."""
    for batch in slices(batches, "text"):
        found = words(batch["text"], ALPHANUMERIC)
        sizes = np.diff(found.offsets)
        rolled = grams(found, GRAM_WORDS)
        lists, firsts, rows = [], [], []
        for row, (low, high) in enumerate(zip(rolled.offsets[:-1], rolled.offsets[1:])):
            lists.append(np.concatenate([np.zeros(1, np.int64), rolled.hashes[low:min(high, low + _ROW_GRAMS)].view(np.int64)]))
            firsts.append(-1)
            rows.append(row)
            for at in range(low + _ROW_GRAMS, high, _ROW_GRAMS):
                lists.append(rolled.hashes[at:min(high, at + _ROW_GRAMS)].view(np.int64))
                firsts.append(at - low)
                rows.append(row)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
        values = np.concatenate(lists) if lists else np.zeros(0, np.int64)
        rows = np.array(rows, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["row"].take(pa.array(rows)), batch["doc_id"].take(pa.array(rows)), pa.array(sizes[rows]),
             pa.array(firsts, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
            ["row", "doc_id", "n_words", "first", "grams"])


def _templates(phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> list[tuple]:
    """A row for each word run of each phrase, and one that meets the mark of every text."""
    rows = [(0, -1, -1, 0, None, False)]
    for number, (label, text) in enumerate([*phrases, *notices]):
        found = grams(words(pa.array([text]), ALPHANUMERIC), GRAM_WORDS).hashes.view(np.int64).tolist()
        rows += [(gram, number, place, len(found), label, number < len(phrases)) for place, gram in enumerate(found)]
    return rows


def license_spans(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """A row for each text and each place where a phrase or notice stands in it.

    ``documents`` has ``doc_id`` and ``text``. Columns: ``row`` (tells repeated
    doc_ids apart), ``doc_id``, ``n_words``, ``label``, ``exact`` (a phrase),
    ``first_word`` and ``share`` (of the word runs found). Every text also has one
    row without a label, so that none is missing. Phrases need at least two words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("text").cast("string").alias("text"))
    rolled = texts.mapInArrow(_rolled, "row long, doc_id long, n_words long, first long, grams array<long>")
    # As small as the lists of phrases that the caller holds.
    templates = spark.createDataFrame(_templates(phrases, notices), "gram long, phrase int, place int, size int, label string, exact boolean")
    votes = rolled.select("row", "doc_id", "n_words", "first", F.posexplode("grams").alias("at", "gram")).join(F.broadcast(templates), "gram")
    key = ["row", "doc_id", "n_words", "phrase", "size", "label", "exact"]
    diagonals = votes.groupBy(*key, (F.col("first") + F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("found"))
    order = Window.partitionBy("row", "phrase").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS)
    merged = diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "_span", F.sum("_new").over(order)).groupBy(*key, "_span").agg(
        F.min("diagonal").alias("first_word"), F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("_votes"))
    share = F.when(F.col("size") > 0, F.col("_votes") / F.col("size")).otherwise(F.lit(0.0))
    return merged.withColumn("share", share).where(
        F.col("label").isNull() | (F.col("share") >= F.when(F.col("exact"), F.lit(1.0)).otherwise(F.lit(LEAST_SHARE)))).select(
        "row", "doc_id", "n_words", "label", "exact", F.when(F.col("label").isNotNull(), F.greatest("first_word", F.lit(0))).alias("first_word"), "share")


def license_labels(documents: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per text the exact phrases' count, first and last place and labels, all labels, and the best share found."""
    base = lambda c: F.when(F.col("exact"), F.col(c))
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return license_spans(documents, phrases, notices).groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(F.col("exact") & F.col("label").isNotNull(), 1)).alias("n_base"), F.min(base("first_word")).alias("first_word"),
        F.max(base("first_word")).alias("last_word"), joined(base("label")).alias("base_labels"), joined("label").alias("labels"),
        F.max("share").alias("score")).drop("row")


def run_license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of the whole ``documents`` table."""
    return license_labels(spark.read.parquet(f"{root}/documents.parquet"))
