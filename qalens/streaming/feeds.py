"""Structured Streaming over the delivered post and vote files.

Every stream reads its files with the declared schema, keeps its progress in
a checkpoint folder, and can be stopped and restarted at any point: Spark
replays an unfinished micro-batch with the same batch id, and the sinks here
write each batch id to its own folder only once, so a replay neither loses
nor double-counts rows.

Results that keep changing while data arrives (hourly counts, running daily
vote totals, the current row of each question) are kept as a log of per-batch
updates; reading the result takes the newest update per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qalens.functions.columns import utc_date, whole_minutes
from qalens.operators.dedup import latest_per_key
from qalens.sources import schemas
from qalens.sources.storage import folder_exists, growing_job_dir
from qalens.sources.tables import table_path


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet with a fixed, declared schema.

    The path is read as a pattern (``<path>*``), so a table delivered as a
    single file and a table delivered as a folder of files both stream.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path.rstrip("/") + "*")


def _batch_log_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that writes each batch to a folder named by its id.

    A batch replayed after a restart carries the same id and the same rows, so
    rewriting its folder leaves the log as if the batch had run once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    return write


def _newest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key of an update log."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop(
        "_r", "batch_id")


def _run(query_builder, checkpoint: str, wait: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    if wait:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- hourly posts


def hourly_posts(questions: DataFrame, answers: DataFrame, delay: str = "36500 days") -> DataFrame:
    """Distinct question and answer ids per tumbling UTC hour of creation.

    Each id counts once at its creation time: snapshots of an id share it, so
    de-duplication on (kind, id, creation_date) within the watermark drops
    repeats and later snapshots. ``delay`` bounds how late a row may arrive;
    the default keeps every row of a feed that spans many years.
    """
    posts = questions.select(F.lit("q").alias("kind"), "id", "creation_date").unionByName(
        answers.select(F.lit("a").alias("kind"), "id", "creation_date"))
    posts = posts.where(F.col("id").isNotNull()).withWatermark("creation_date", delay)
    unique = posts.dropDuplicates(["kind", "id", "creation_date"])
    return unique.groupBy(F.window("creation_date", "1 hour").alias("w")).agg(
        F.count_if(F.col("kind") == "q").cast("long").alias("questions"),
        F.count_if(F.col("kind") == "a").cast("long").alias("answers"),
    ).select(F.col("w.start").alias("window_start"), "questions", "answers")


def hourly_questions_stream(spark: SparkSession, root: str, out_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hourly count stream to the end of the available files."""
    q = read_stream(spark, table_path(root, "questions"), schemas.QUESTIONS, max_files_per_trigger)
    a = read_stream(spark, table_path(root, "answers"), schemas.ANSWERS, max_files_per_trigger)
    log = f"{out_dir}/updates"
    _run(hourly_posts(q, a).writeStream.outputMode("update")
         .foreachBatch(_batch_log_writer(log)), f"{out_dir}/checkpoint")
    return read_hourly(spark, log)


def read_hourly(spark: SparkSession, log: str) -> DataFrame:
    return _newest_per_key(spark.read.parquet(log), ["window_start"])


# ---------------------------------------------------------------- daily votes


def daily_vote_totals(votes: DataFrame, delay: str = "36500 days") -> DataFrame:
    """Up, down and other votes per post and UTC day, each vote id once."""
    v = votes.where(F.col("id").isNotNull()).withWatermark("creation_date", delay)
    v = v.dropDuplicates(["id", "creation_date"])
    return v.groupBy("post_id", F.window("creation_date", "1 day").alias("w")).agg(
        F.count_if(F.col("vote_type_id") == 2).cast("long").alias("up"),
        F.count_if(F.col("vote_type_id") == 3).cast("long").alias("down"),
        F.count_if(~F.col("vote_type_id").isin(2, 3) | F.col("vote_type_id").isNull())
        .cast("long").alias("other"),
    ).select("post_id", utc_date("w.start").alias("day"), "up", "down", "other")


def daily_votes_stream(spark: SparkSession, root: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each batch's updated (post, day) totals; read the newest per key.

    Vote ids are distinct, so a vote counted once stays counted once across
    restarts: the stream state lives in the checkpoint.
    """
    v = read_stream(spark, table_path(root, "votes"), schemas.VOTES, max_files_per_trigger)
    log = f"{out_dir}/updates"
    _run(daily_vote_totals(v).writeStream.outputMode("update")
         .foreachBatch(_batch_log_writer(log)), f"{out_dir}/checkpoint")
    return _newest_per_key(spark.read.parquet(log), ["post_id", "day"])


# ---------------------------------------------------------------- current questions


INGEST_COLUMNS = ["id", "last_activity_date", "score", "view_count", "tags", "accepted_answer_id"]


def stream_questions_ingest(spark: SparkSession, root: str, out_dir: str,
                            max_files_per_trigger: int | None = None, merge_every: int = 16) -> DataFrame:
    """Upsert streamed question snapshots into a current-questions table.

    Each batch keeps its newest row per id in the batch log. Every ``merge_every``
    batches the log is merged into the table, so reading takes the newest merged
    table and the few batches after it. The greatest ``last_activity_date`` wins:
    late older snapshots and repeats change nothing, and the result does not
    depend on batch sizes or restarts.
    """
    q = read_stream(spark, table_path(root, "questions"), schemas.QUESTIONS, max_files_per_trigger)
    q = q.select(*INGEST_COLUMNS).where(F.col("id").isNotNull())
    writer = _batch_log_writer(f"{out_dir}/updates")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        writer(latest_per_key(batch, "id", "last_activity_date"), batch_id)
        if (batch_id + 1) % merge_every == 0:
            read_current(batch.sparkSession, out_dir, batch_id).write.mode("overwrite").parquet(
                f"{out_dir}/merged/batch_id={batch_id}")

    _run(q.writeStream.foreachBatch(upsert), f"{out_dir}/checkpoint")
    return read_current(spark, out_dir)


def read_current(spark: SparkSession, out_dir: str, merging: int | None = None) -> DataFrame:
    """The current-questions table; for the merge of batch ``merging``, what it must hold."""
    updates = spark.read.parquet(f"{out_dir}/updates")
    if merging is not None:
        updates = updates.where(F.col("batch_id") <= merging)
    if folder_exists(spark, f"{out_dir}/merged"):
        merged = spark.read.parquet(f"{out_dir}/merged")
        if merging is not None:  # a merge that is run again doesn't read its own first try
            merged = merged.where(F.col("batch_id") < merging)
        last = merged.agg(F.max("batch_id")).first()[0]
        if last is not None:
            updates = updates.where(F.col("batch_id") > last).unionByName(merged.where(F.col("batch_id") == last))
    return latest_per_key(updates, "id", "last_activity_date").select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- time to first answer


#: Posts are stored in groups of so many consecutive ids; a batch works on the groups that it touches.
GROUP_IDS = 1 << 20
POSTS = "question_id long, asked timestamp, version timestamp, answered timestamp, batch_id long, group long"
WAITS = {"within_15_min": 14, "within_hour": 60, "within_day": 1440}


def _answered_posts(rows: DataFrame) -> DataFrame:
    """One row per question: its newest version, when that was asked, and its earliest answer so far."""
    return rows.groupBy("group", "question_id").agg(
        F.max_by("asked", "version").alias("asked"), F.max("version").alias("version"), F.min("answered").alias("answered"))


def answer_times_stream(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count per day of asking how many questions got a first answer within 15 minutes, an hour and a day.

    An answer may come long before or after its question, so neither waits in memory:
    each batch adds what it knows of its questions to ``posts`` and counts the touched
    groups of ids anew from there. Nothing is held between batches but the checkpoint,
    and a batch that is run again writes the same folders again.
    """
    q = read_stream(spark, table_path(root, "questions"), schemas.QUESTIONS, max_files_per_trigger)
    a = read_stream(spark, table_path(root, "answers"), schemas.ANSWERS, max_files_per_trigger)
    seen = q.select(F.col("id").alias("question_id"), F.col("creation_date").alias("asked"), F.col("last_activity_date").alias("version"),
                    F.lit(None).cast("timestamp").alias("answered")).unionByName(
        a.select(F.col("parent_id").alias("question_id"), F.col("creation_date").alias("answered")), allowMissingColumns=True)
    seen = seen.where("question_id is not null").withColumn("group", F.floor(F.col("question_id") / GROUP_IDS))
    posts, counts = f"{out_dir}/posts", f"{out_dir}/counts"
    write_counts = _batch_log_writer(counts)

    def count(batch: DataFrame, batch_id: int) -> None:
        own = f"{posts}/batch_id={batch_id}"
        _answered_posts(batch).repartition("group").write.mode("overwrite").partitionBy("group").parquet(own)
        session = batch.sparkSession
        groups = [r[0] for r in session.read.schema(POSTS).parquet(own).select("group").distinct().collect()]  # one for each million ids
        known = _answered_posts(session.read.schema(POSTS).parquet(posts).where(F.col("group").isin(groups) & (F.col("batch_id") <= batch_id)))
        waited = whole_minutes("asked", "answered")
        write_counts(known.where("asked is not null").groupBy("group", utc_date("asked").alias("day")).agg(
            F.count(F.lit(1)).alias("questions"), *[F.count_if(waited <= most).alias(name) for name, most in WAITS.items()]), batch_id)

    _run(seen.writeStream.foreachBatch(count), f"{out_dir}/checkpoint")
    return read_answer_times(spark, counts)


def read_answer_times(spark: SparkSession, counts: str) -> DataFrame:
    """The newest counts of every group of ids, added up per day."""
    log = spark.read.parquet(counts)
    newest = log.groupBy("group").agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, ["group", "batch_id"]).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("questions", *WAITS)])


# ---------------------------------------------------------------- runners


def _resumable(spark: SparkSession, job: str, root: str, *tables: str) -> str:
    """The job's folder, whose checkpoint knows the files already read: only added ones are read next."""
    return growing_job_dir(spark, job, *[table_path(root, t) for t in tables])


def run_hourly_questions_stream(spark: SparkSession, root: str) -> DataFrame:
    return hourly_questions_stream(spark, root, _resumable(spark, "hourly_posts", root, "questions", "answers"))


def run_daily_votes_stream(spark: SparkSession, root: str) -> DataFrame:
    return daily_votes_stream(spark, root, _resumable(spark, "daily_votes", root, "votes"))


def run_stream_questions_ingest(spark: SparkSession, root: str) -> DataFrame:
    return stream_questions_ingest(spark, root, _resumable(spark, "current_questions", root, "questions"))


def run_answer_times_stream(spark: SparkSession, root: str) -> DataFrame:
    return answer_times_stream(spark, root, _resumable(spark, "answer_times", root, "questions", "answers"))
