"""Patterns in tags: sets that recur on questions, and when a tag's acceptance changed course."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.columns import count_where, month_start, rounded_ratio, tag_set
from qalens.operators.dedup import current_questions
from qalens.operators.tags import explode_tag_set
from qalens.sources.storage import shared_dir
from qalens.sources.tables import scan_table

MIN_SET_QUESTIONS = 20
MIN_TAG_QUESTIONS = 75


def closed_sets(sets: DataFrame) -> DataFrame:
    """The sets (``items``, sorted, and ``freq``) that don't have the same frequency with one more item."""
    smaller = sets.where(F.size("items") > 1).select(
        F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("items"), "freq").distinct()
    return sets.join(smaller, ["items", "freq"], "left_anti")


def frequent_tag_sets(questions: DataFrame, min_questions: int = MIN_SET_QUESTIONS) -> DataFrame:
    """Sets of two or more tags that at least ``min_questions`` questions carry, in any order, with answers and acceptance.

    Frequent-pattern trees find the sets. Left out are those whose questions all share
    one more tag. Questions with the same tags are then added up once, and each sum
    meets the sets whose rarest tag it has.
    """
    shared_dir(questions.sparkSession)
    tagged = current_questions(questions.select("id", "last_activity_date", "tags", "answer_count", "accepted_answer_id")).where(
        "tags is not null").withColumn("items", F.array_sort(tag_set("tags")))
    baskets = tagged.groupBy("items").agg(
        F.count(F.lit(1)).alias("n"), F.sum("answer_count").alias("answers"), F.count("answer_count").alias("answered"),
        F.count("accepted_answer_id").alias("accepted")).checkpoint()
    total = baskets.agg(F.sum("n")).first()[0] or 0
    # Half a question less, so that a rounded share can't ask for one too many.
    share = (min_questions - 0.5) / max(total, min_questions)
    found = FPGrowth(itemsCol="items", minSupport=share).fit(tagged.select("items")).freqItemsets.select(
        F.array_sort("items").alias("items"), "freq").checkpoint()
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("tag"), F.col("freq").alias("uses"))
    sets = closed_sets(found).where(F.size("items") > 1).select(F.col("items").alias("set"), F.explode("items").alias("tag")).join(
        single, "tag").groupBy("set").agg(F.min_by("tag", F.struct("uses", "tag")).alias("tag"))
    having = baskets.select("*", F.explode("items").alias("tag")).join(sets, "tag").where(F.size(F.array_except("set", "items")) == 0)
    n = F.sum("n")
    return having.groupBy("set").agg(
        n.alias("question_volume"), rounded_ratio(F.sum("answers"), F.sum("answered"), 2).alias("avg_answers"),
        rounded_ratio(F.sum("accepted"), n, 4).alias("accepted_rate")).select(
        F.array_join("set", "|").alias("tag_set"), F.size("set").cast("long").alias("tags_count"), "question_volume", "avg_answers", "accepted_rate")


def level_runs(questions: np.ndarray, accepted: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of the runs that best divide a series into stretches of one acceptance rate.

    A run costs its squared deviations from its own rate, and a fixed price that grows
    with the logarithm of all questions. Of equal divisions, that with fewer runs wins,
    then that whose runs end earlier. Solved from the end of the series forwards.
    """
    size, price = len(questions), 0.5 * np.log(questions.sum())
    n, a = (np.concatenate([[0], np.cumsum(x)]) for x in (questions, accepted))
    cost, runs, until = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size, int)
    for start in range(size - 1, -1, -1):
        held, good = n[start + 1:] - n[start], a[start + 1:] - a[start]
        total = good * (held - good) / held + price + cost[start + 1:]
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        best = equal[runs[start + 1:][equal].argmin()]
        cost[start], runs[start], until[start] = total[best], runs[start + 1 + best] + 1, start + best
    out, start = [], 0
    while start < size:
        out.append((start, int(until[start])))
        start = out[-1][1] + 1
    return out


def _turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for tag, months in zip(batch["tag"].to_pylist(), batch["months"].to_pylist()):
            n, a = (np.array([m[k] for m in months]) for k in ("n", "a"))
            rows += [(tag, months[i]["month"], months[j]["month"], int(n[i:j + 1].sum()), int(a[i:j + 1].sum())) for i, j in level_runs(n, a)]
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["tag", "from_month", "to_month", "questions", "accepted"])


def acceptance_turning_points(questions: DataFrame, min_questions: int = MIN_TAG_QUESTIONS) -> DataFrame:
    """Each tag's history cut where its acceptance rate changed, with the questions and the rate of every run.

    Questions are counted per tag and month first, so that what a task holds of a tag
    is a row for each month of the calendar, however common the tag.
    """
    tagged = explode_tag_set(current_questions(questions.select("id", "last_activity_date", "creation_date", "tags", "accepted_answer_id")))
    monthly = tagged.groupBy("tag", month_start("creation_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("accepted_answer_id").isNotNull()).alias("a")).where("month is not null")
    series = monthly.groupBy("tag").agg(F.sort_array(F.collect_list(F.struct("month", "n", "a"))).alias("months"), F.sum("n").alias("n")).where(
        F.col("n") >= min_questions)
    return series.select("tag", "months").mapInArrow(
        _turned, "tag string, from_month date, to_month date, questions long, accepted long").withColumn(
        "accepted_rate", F.col("accepted") / F.col("questions"))


def run_frequent_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    return frequent_tag_sets(scan_table(spark, "questions", root))


def run_acceptance_turning_points(spark: SparkSession, root: str) -> DataFrame:
    return acceptance_turning_points(scan_table(spark, "questions", root))
