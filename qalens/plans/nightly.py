"""The nightly run: load the feed if it is fresh, and refresh only what it touches.

``folder`` holds three tables: ``questions`` (the current row of every question,
by month of creation), ``daily_tag_metrics`` (counts per creation day and tag) and
``nights`` (one row per finished night). A night is recorded after everything else
it writes, and it rebuilds whole months and days, so one that broke off is simply
run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.columns import month_start, utc_date, utc_instant, whole_hours
from qalens.operators.dedup import current_questions
from qalens.plans import marts
from qalens.plans.quality import FRESHNESS_TABLES, check_freshness, read_all, require_fresh
from qalens.sources.storage import feed_version, folder_exists, job_dir
from qalens.sources.tables import table_path

MAX_LAG_HOURS = 48
NIGHTS = tuple(date(2022, 8, 27) + timedelta(n) for n in range(30))
NIGHT_SCHEMA = ("night date, lag_hours bigint, loaded boolean, question_rows bigint, "
                "stored_questions bigint, accepted bigint")
STORED = ["id", "last_activity_date", "creation_date", "tags", "answer_count", "accepted_answer_id", "score"]


def _cut(night: date) -> date:
    """The midnight that ends a night's date."""
    return night + timedelta(1)


def feed_lags(tables: dict[str, DataFrame], nights: Sequence[date]) -> dict[date, int | None]:
    """Whole hours from the newest row of the most belated table to each night's end.

    None where a table has no row yet. One scan per table answers for all nights.
    """
    lags = []
    for df in tables.values():
        newest = df.agg(*[F.max(F.when(F.col("creation_date") < utc_instant(_cut(n)), F.col("creation_date"))).alias(str(i))
                          for i, n in enumerate(nights)])
        lags.append(newest.select(*[whole_hours(str(i), utc_instant(_cut(n))).alias(str(i)) for i, n in enumerate(nights)]))
    rows = [df.first() for df in lags]
    return {n: None if any(r[i] is None for r in rows) else max(r[i] for r in rows) for i, n in enumerate(nights)}


def load_rows(spark: SparkSession, questions: DataFrame, since: date | None, until: date, folder: str) -> int:
    """Bring the stored questions and metrics up to ``until``; return how many new rows there were.

    New rows are those last active from ``since`` on. Only the months and days in
    which their questions were created are rebuilt.
    """
    known = questions.where(F.col("id").isNotNull() & (F.col("last_activity_date") < utc_instant(until))).select(*STORED)
    new = known if since is None else known.where(F.col("last_activity_date") >= utc_instant(since))
    touched = new.select("id", "last_activity_date", utc_date("creation_date").alias("day")).distinct().groupBy("day").agg(
        F.count(F.lit(1)).alias("n")).collect()  # a row per calendar day at most
    if touched:
        days = sorted(r.day for r in touched)
        months = sorted({d.replace(day=1) for d in days})
        following = (months[-1] + timedelta(31)).replace(day=1)
        created = F.col("creation_date")
        month = month_start("creation_date")
        current_questions(known.where(
            (created >= utc_instant(months[0])) & (created < utc_instant(following)) & month.isin(months))).withColumn(
            "month", month.cast("string")).repartition("month").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{folder}/questions")
        marts.refresh_daily_metrics(spark, stored_questions(spark, folder), days, f"{folder}/daily_tag_metrics")
    return sum(r.n for r in touched)


def stored_questions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/questions")


def nightly_refresh(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                    nights: Sequence[date] = NIGHTS, max_lag_hours: int = MAX_LAG_HOURS) -> DataFrame:
    """Run every night that isn't finished, in order; return one row per finished night.

    A night whose feed lags by more than ``max_lag_hours`` writes nothing but its
    own record, and its rows wait for the next night that loads.
    """
    record = f"{folder}/nights"
    done = []
    if folder_exists(spark, record):
        done = sorted(spark.read.schema(NIGHT_SCHEMA).parquet(record).collect(), key=lambda r: r.night)
    open_nights = sorted(set(nights) - {r.night for r in done})
    lags = feed_lags(tables, open_nights) if open_nights else {}
    since = max((_cut(r.night) for r in done if r.loaded), default=None)
    stored, accepted = (done[-1].stored_questions, done[-1].accepted) if done else (0, 0)
    for night in open_nights:
        loaded, rows = lags[night] is not None and lags[night] <= max_lag_hours, 0
        if loaded:
            rows = load_rows(spark, tables["questions"], since, _cut(night), folder)
            since = _cut(night)
        if rows:
            stored, accepted = stored_questions(spark, folder).agg(F.count("id"), F.count("accepted_answer_id")).first()
        spark.createDataFrame([(night, lags[night], loaded, rows, stored, accepted)], NIGHT_SCHEMA).coalesce(1).write.mode(
            "append").parquet(record)
    return spark.read.schema(NIGHT_SCHEMA).parquet(record)


def load_night(spark: SparkSession, tables: dict[str, DataFrame], folder: str, night: date,
               max_lag_hours: int = MAX_LAG_HOURS) -> DataFrame:
    """Load one night, or stop with an error that names the stale tables before anything is written.

    For a scheduler that should halt the jobs after this one and try the same night again later.
    """
    cut = _cut(night)
    known = {name: df.where(F.col("creation_date") < utc_instant(cut)) for name, df in tables.items()}
    require_fresh(check_freshness(known, cut, max_lag_hours))
    return nightly_refresh(spark, tables, folder, [night], max_lag_hours)


def run_nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All nights over the tables in ``root``; a second run goes on where the first one stopped."""
    version = feed_version(spark, *[table_path(root, t) for t in FRESHNESS_TABLES])
    return nightly_refresh(spark, read_all(spark, root, FRESHNESS_TABLES), job_dir(spark, "nightly", version))
