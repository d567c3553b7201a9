"""Small daily summaries that answer for any period without the questions.

A summary table has one row per day on which questions were created: exact counts
and a mergeable sketch of limited size. Rows are only ever added. A day is replaced
by a newer row for it, so a refresh touches no other day; readers take the newest
row of each day.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.columns import utc_date, whole_minutes
from qalens.operators.dedup import current_questions, latest_per_key
from qalens.plans.marts import on_days
from qalens.sources.storage import folder_exists, job_dir
from qalens.sources.tables import scan_table

#: Values that a quantile sketch keeps, about. The rank of an answer is then off by 0.15 % of the values (one standard error).
SKETCH_SIZE = 800
#: Binary logarithm of the ids that a distinct sketch keeps. Sets of fewer are counted exactly, larger ones within 0.4 %.
ASKER_SKETCH_LOG = 16
PERIODS = (7, 30, 365)


def _append_days(summaries: DataFrame, days: Sequence[date] | None, path: str) -> None:
    """Add a newer row for each summarised day, and an empty one for each of ``days`` that has nothing left."""
    spark = summaries.sparkSession
    version = 1
    if folder_exists(spark, path):
        version += spark.read.parquet(path).agg(F.max("version")).first()[0] or 0
    if days is not None:
        asked = spark.createDataFrame([(d,) for d in sorted(set(days))], "day date")
        summaries = asked.join(summaries, "day", "left")
    summaries.withColumn("version", F.lit(version).cast("long")).coalesce(1).write.mode("append").parquet(path)


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest summary of each day."""
    return latest_per_key(spark.read.parquet(path), "day", "version").drop("version")


# ---------------------------------------------------------------- time to first answer


def summarise_response_times(questions: DataFrame, answers: DataFrame, path: str, days: Iterable[date] | None = None) -> None:
    """Store, for each of ``days`` (all if None), how long its questions waited for a first answer.

    Columns: ``day``, ``answered`` (exact) and ``minutes``, a quantile sketch of whole
    minutes. Questions created on other days aren't read.
    """
    days = None if days is None else list(days)
    asked = questions.select("id", "last_activity_date", "creation_date")
    asked = current_questions(asked if days is None else asked.where(on_days(days)))
    first = answers.groupBy(F.col("parent_id").alias("_question")).agg(F.min("creation_date").alias("_first"))
    waited = asked.join(first, asked["id"] == first["_question"]).select(
        utc_date("creation_date").alias("day"), whole_minutes("creation_date", "_first").alias("minutes"))
    _append_days(waited.groupBy("day").agg(
        F.count("minutes").alias("answered"), F.kll_sketch_agg_bigint("minutes", SKETCH_SIZE).alias("minutes")), days, path)


def response_time_periods(summaries: DataFrame, lengths: Sequence[int] = PERIODS) -> DataFrame:
    """Median and 90th percentile minutes to the first answer for the periods that end on each day.

    Days are first merged into blocks of 1, 2, 4, ... days that start at multiples of
    their length. A period is then put together from a few blocks (at most two of each
    length) instead of each of its days. Periods without answered questions are left out.
    """
    levels = max(lengths).bit_length()
    known = summaries.where("answered > 0").select(F.unix_date("day").alias("at"), "answered", "minutes")
    blocks = known.select(F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"), "*").groupBy(
        "level", F.expr("shiftright(at, level)").alias("block")).agg(
        F.sum("answered").alias("answered"), F.kll_merge_agg_bigint("minutes").alias("minutes"))
    ends = known.agg(F.min("at").alias("a"), F.max("at").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("last")).select("last", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    # Blocks of a length that start at or after the period's first day and end by its last: the odd ones at either end.
    parts = ends.select("last", "days", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")).select(
        "last", "days", "level", F.expr("-shiftright(-(last + 1 - days), level)").alias("low"), F.expr("shiftright(last + 1, level)").alias("high")).where(
        "low < high").select("last", "days", "level", F.explode(F.expr(
            "filter(array(if(low % 2 <> 0, low, null), if(high % 2 <> 0, high - 1, null)), x -> x is not null)")).alias("block"))
    merged = parts.join(blocks, ["level", "block"]).groupBy("last", "days").agg(
        F.sum("answered").alias("answered"), F.kll_merge_agg_bigint("minutes").alias("minutes"))
    at = lambda p: F.kll_sketch_get_quantile_bigint("minutes", F.lit(p))
    return merged.select(F.date_from_unix_date("last").alias("last_day"), F.col("days").cast("long").alias("days"), "answered",
                         at(0.5).alias("p50_minutes"), at(0.9).alias("p90_minutes"))


def run_response_time_periods(spark: SparkSession, root: str) -> DataFrame:
    """Summarise all days of the tables in ``root`` and answer for every period from the summaries."""
    path = job_dir(spark, "response_times")
    summarise_response_times(scan_table(spark, "questions", root), scan_table(spark, "answers", root), path)
    return response_time_periods(daily_summaries(spark, path))


# ---------------------------------------------------------------- askers


def summarise_askers(questions: DataFrame, path: str, days: Iterable[date] | None = None) -> None:
    """Store who asked on each of ``days`` (all if None): ``day``, ``asked`` (questions with an owner) and a sketch, ``askers``."""
    days = None if days is None else list(days)
    asked = questions.select("id", "last_activity_date", "creation_date", "owner_user_id")
    asked = current_questions(asked if days is None else asked.where(on_days(days)))
    _append_days(asked.where("owner_user_id is not null").groupBy(utc_date("creation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("asked"), F.theta_sketch_agg("owner_user_id", ASKER_SKETCH_LOG).alias("askers")), days, path)


def askers_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One sketch, ``askers``, of all who asked from ``first`` to ``last``, both included."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last)) & F.col("askers").isNotNull()).agg(
        F.theta_union_agg("askers", ASKER_SKETCH_LOG).alias("askers"))


def turnover(pairs: DataFrame, before: str = "before", after: str = "after") -> DataFrame:
    """Pairs of asker sketches with the askers of both (``kept``), of the first only (``lost``) and of the second only (``gained``)."""
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return pairs.withColumns({
        "kept": count(F.theta_intersection(before, after)), "lost": count(F.theta_difference(before, after)),
        "gained": count(F.theta_difference(after, before))}).drop(before, after)


def asker_turnover(summaries: DataFrame) -> DataFrame:
    """Askers gained, kept and lost between every two calendar quarters that have askers."""
    quarters = summaries.where("askers is not null").groupBy(F.trunc("day", "quarter").alias("quarter")).agg(
        F.theta_union_agg("askers", ASKER_SKETCH_LOG).alias("askers"))
    # Every earlier quarter is looked up by its date.
    start = quarters.agg(F.min("quarter")).first()[0]
    later = quarters.select(F.col("quarter").alias("second_quarter"), F.col("askers").alias("after"))
    if start is None:
        earlier = later.withColumn("first_quarter", F.col("second_quarter")).limit(0)
    else:
        earlier = later.where(F.col("second_quarter") > F.lit(start)).withColumn("first_quarter", F.explode(
            F.expr(f"sequence(date'{start}', add_months(second_quarter, -3), interval 3 months)")))
    return turnover(earlier.join(quarters.select(F.col("quarter").alias("first_quarter"), F.col("askers").alias("before")), "first_quarter").select(
        "first_quarter", "second_quarter", "before", "after"))


def run_asker_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Summarise all days of ``questions`` and compare all quarters from the summaries."""
    path = job_dir(spark, "askers")
    summarise_askers(scan_table(spark, "questions", root), path)
    return asker_turnover(daily_summaries(spark, path))
