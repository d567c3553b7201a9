"""Jobs that store their results: typed loads, quarantine, partitioned sinks,
incremental daily metrics and the resumable yearly backfill.

Each ``run_*`` writes under the session's shared checkpoint folder (see
``qalens.sources.storage``) and returns what it stored, read back. The backfill
keeps one folder per state of its input, so a stopped run can go on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.columns import calendar_year
from qalens.operators.dedup import current_questions
from qalens.plans import marts, quality, reports
from qalens.sources.storage import feed_version, job_dir
from qalens.sources.tables import scan_table, table_path


def run_load_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    return marts.load_typed_tables(spark, root, job_dir(spark, "typed_tables"))


def run_legacy_posts(spark: SparkSession, root: str) -> DataFrame:
    return marts.legacy_posts(spark, scan_table(spark, "questions", root), scan_table(spark, "answers", root),
                              job_dir(spark, "legacy_posts") + "/posts")


def run_quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.write_quarantine(spark, scan_table(spark, "questions", root),
                                    scan_table(spark, "answers", root),
                                    job_dir(spark, "quarantine"))


def run_write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    path = job_dir(spark, "partitioned") + "/questions"
    return marts.write_partitioned(spark, scan_table(spark, "questions", root), path)


# ---------------------------------------------------------------- daily metrics


def run_refresh_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Fill the daily table of the present files; a second run goes on where the first one stopped."""
    path = job_dir(spark, "daily_metrics", feed_version(spark, table_path(root, "questions"))) + "/daily_tag_metrics"
    marts.fill_daily_metrics(spark, scan_table(spark, "questions", root), path)
    return marts.read_daily_metrics(spark, path)


# ---------------------------------------------------------------- yearly backfill


BACKFILL_REPORTS = ("content_factors", "weekend_effect", "engagement_velocity")


def _year_reports(questions: DataFrame, answers: DataFrame, history: DataFrame, year: int
                  ) -> DataFrame:
    """The three per-year reports as one table of JSON rows, tagged by name and year."""
    parts = {
        "content_factors": reports.content_factors(questions, history, year),
        "weekend_effect": reports.weekend_effect(questions, year),
        "engagement_velocity": reports.engagement_velocity(questions, answers, year),
    }
    out = None
    for name, df in parts.items():
        tagged = df.select(F.lit(name).alias("report"), F.lit(year).cast("long").alias("year"),
                           F.to_json(F.struct(*df.columns)).alias("row"))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def backfill_yearly_reports(spark: SparkSession, questions: DataFrame, answers: DataFrame,
                            history: DataFrame, path: str,
                            years: Sequence[int] = tuple(range(2008, 2023))) -> DataFrame:
    """Store the per-year reports for every year; skip years already finished.

    Results go to ``path/results`` partitioned by report and year (dynamic
    overwrite, so a year interrupted mid-write is simply rewritten). A year is
    recorded in ``path/finished`` only after its results are stored; a rerun
    reads that record and skips those years.
    """
    results, finished = f"{path}/results", f"{path}/finished"
    done = set()
    try:
        done = {r["year"] for r in spark.read.parquet(finished).select("year").collect()}
    except Exception as missing:  # no year finished yet
        if "PATH_NOT_FOUND" not in str(missing) and "does not exist" not in str(missing):
            raise
    for year in years:
        if year in done:
            continue
        rows = _year_reports(questions, answers, history, year)
        rows.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "report", "year").parquet(results)
        spark.createDataFrame([(year,)], "year long").write.mode("append").parquet(finished)
    return backfill_summary(spark, questions, results, years)


def backfill_summary(spark: SparkSession, questions: DataFrame, results: str,
                     years: Sequence[int]) -> DataFrame:
    """Rows stored per report and year, with that year's current questions."""
    stored = spark.read.parquet(results).groupBy("report", "year").agg(
        F.count(F.lit(1)).alias("rows"))
    grid = spark.createDataFrame([(r, y) for r in BACKFILL_REPORTS for y in years],
                                 "report string, year long")
    q = current_questions(questions.select("id", "last_activity_date", "creation_date"))
    per_year = q.groupBy(calendar_year("creation_date").alias("_y")).agg(
        F.count(F.lit(1)).alias("questions"))
    out = grid.join(stored, ["report", "year"], "left").join(
        per_year, F.col("year") == F.col("_y"), "left")
    return out.select("report", F.col("year").cast("long"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("questions", F.lit(0)).cast("long").alias("questions"))


def read_backfilled(spark: SparkSession, path: str, report: str, year: int) -> DataFrame:
    """One stored report for one year, as JSON rows."""
    return spark.read.parquet(f"{path}/results").where(
        (F.col("report") == report) & (F.col("year") == year)).select("row")


def run_backfill_yearly_reports(spark: SparkSession, root: str) -> DataFrame:
    """The backfill over the tables in ``root``; a second run goes on where the first one stopped."""
    version = feed_version(spark, *[table_path(root, t) for t in ("questions", "answers", "post_history")])
    return backfill_yearly_reports(
        spark, scan_table(spark, "questions", root), scan_table(spark, "answers", root),
        scan_table(spark, "post_history", root), job_dir(spark, "backfill", version))
