"""Streams run over files that arrive in pieces, with a restart in between,
and end equal to the batch computation over all rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from qalens.operators.dedup import current_questions
from qalens.sources import schemas, storage
from qalens.streaming import feeds
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _deliver(spark, src: str, dst: str, names, part: int) -> None:
    """Write the rows of one half of each table as new files of ``dst``.

    The halves split rows by a hash of the whole row, so snapshots of one id
    and repeated rows land in different deliveries, and each half is written
    as several files in shuffled order.
    """
    for name in names:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        half = F.abs(F.xxhash64(*df.columns)) % 2 == part
        (df.where(half).repartition(3).write.mode("append")
         .parquet(f"{dst}/{name}.parquet"))


@pytest.fixture(params=["sf0.01", "odd"])
def arriving(request, spark):
    src = data_dir(request.param)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def step(names, part):
        _deliver(spark, src, root, names, part)

    return src, root, out, step


def test_questions_ingest_survives_restart(spark, arriving):
    src, root, out, step = arriving
    step(["questions"], 0)
    feeds.stream_questions_ingest(spark, root, out, max_files_per_trigger=1, merge_every=2)
    step(["questions"], 1)
    got = feeds.stream_questions_ingest(spark, root, out, max_files_per_trigger=2, merge_every=2)
    want = current_questions(spark.read.parquet(f"{src}/questions.parquet"))
    cols = feeds.INGEST_COLUMNS
    assert _rows(got, cols) == _rows(want, cols)


def test_only_added_files_are_read_and_changed_ones_start_anew(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = f"{root}/questions.parquet"

    def deliver(ids, mode):
        spark.createDataFrame([dict.fromkeys(schemas.QUESTIONS.names) | {"id": i} for i in ids], schemas.QUESTIONS).coalesce(
            1).write.mode(mode).parquet(files)
        return sorted(r.id for r in feeds.run_stream_questions_ingest(spark, root).collect())

    def log():
        folder = storage.growing_job_dir(spark, "current_questions", files)
        return folder, sorted(tuple(r) for r in spark.read.parquet(f"{folder}/updates").select("batch_id", "id").collect())

    assert deliver([1, 2], "append") == [1, 2]
    first = log()
    assert deliver([3], "append") == [1, 2, 3]
    second = log()
    assert second == (first[0], [(0, 1), (0, 2), (1, 3)])
    assert deliver([4], "overwrite") == [4]
    assert log()[0] != first[0]


def test_hourly_counts_equal_batch(spark, arriving):
    src, root, out, step = arriving
    step(["questions", "answers"], 1)
    feeds.hourly_questions_stream(spark, root, out, max_files_per_trigger=2)
    step(["questions", "answers"], 0)
    got = feeds.hourly_questions_stream(spark, root, out, max_files_per_trigger=1)
    posts = spark.read.parquet(f"{src}/questions.parquet").select(
        F.lit("q").alias("kind"), "id", "creation_date").unionByName(
        spark.read.parquet(f"{src}/answers.parquet").select(
            F.lit("a").alias("kind"), "id", "creation_date")).where(F.col("id").isNotNull())
    want = posts.distinct().groupBy(F.window("creation_date", "1 hour").start.alias(
        "window_start")).agg(F.count_if(F.col("kind") == "q").alias("questions"),
                             F.count_if(F.col("kind") == "a").alias("answers"))
    cols = ["window_start", "questions", "answers"]
    assert _rows(got, cols) == _rows(want, cols)


def test_daily_votes_equal_batch(spark, arriving):
    src, root, out, step = arriving
    step(["votes"], 0)
    feeds.daily_votes_stream(spark, root, out, max_files_per_trigger=1)
    step(["votes"], 1)
    got = feeds.daily_votes_stream(spark, root, out, max_files_per_trigger=1)
    v = spark.read.parquet(f"{src}/votes.parquet").dropDuplicates(["id"])
    want = v.groupBy("post_id", F.to_date("creation_date").alias("day")).agg(
        F.count_if(F.col("vote_type_id") == 2).alias("up"),
        F.count_if(F.col("vote_type_id") == 3).alias("down"),
        F.count_if(~F.col("vote_type_id").isin(2, 3)).alias("other"))
    cols = ["post_id", "day", "up", "down", "other"]
    assert _rows(got, cols) == _rows(want, cols)


def test_answer_times_equal_batch(spark, arriving):
    src, root, out, step = arriving
    step(["questions", "answers"], 0)
    feeds.answer_times_stream(spark, root, out, max_files_per_trigger=2)
    step(["answers", "questions"], 1)
    got = feeds.answer_times_stream(spark, root, out, max_files_per_trigger=1)
    first = spark.read.parquet(f"{src}/answers.parquet").groupBy(F.col("parent_id").alias("id")).agg(F.min("creation_date").alias("answered"))
    minutes = F.expr("cast((unix_micros(answered) - unix_micros(creation_date)) / 60000000 as long)")
    want = current_questions(spark.read.parquet(f"{src}/questions.parquet")).join(first, "id", "left").groupBy(
        F.to_date("creation_date").alias("day")).agg(
        F.count("id").alias("questions"), F.count_if(minutes < 15).alias("within_15_min"),
        F.count_if(minutes <= 60).alias("within_hour"), F.count_if(minutes <= 1440).alias("within_day"))
    cols = ["day", "questions", "within_15_min", "within_hour", "within_day"]
    assert _rows(got, cols) == _rows(want, cols)
