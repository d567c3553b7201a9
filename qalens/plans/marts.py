"""Stored tables: typed loads, the current-questions table, a star schema,
partitioned and incrementally refreshed outputs.

Writers take the folder to write to. Parquet timestamps are written at
microsecond precision (``TIMESTAMP_MICROS``) so that their statistics allow
data skipping on date filters.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from qalens.functions.columns import (
    date_key,
    day_of_week,
    split_tags,
    tag_count,
    utc_date,
    utc_instant,
)
from qalens.operators.dedup import current_questions, distinct_by_id, latest_per_key
from qalens.operators.tags import explode_positions, explode_tag_set
from qalens.sources import schemas
from qalens.sources.storage import data_files, folder_exists
from qalens.sources.tables import apply_contract, scan_table, table_path


def _micros(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


# ---------------------------------------------------------------- typed tables


def load_typed_tables(spark: SparkSession, root: str, out_dir: str,
                      names: Iterable[str] = tuple(schemas.DELIVERED)) -> DataFrame:
    """Write every delivered table with its declared schema; list its columns.

    Values that do not convert become null and missing declared columns are
    added as null; rows are written as read. The deprecated table of all posts stays
    declared in the catalogue, with the description that names its successors. Returns
    one row per table and column with the written row count and the column's null
    count, computed from the written tables in one scan each.
    """
    _micros(spark)
    declare_table(spark, DATABASE, LEGACY_TABLE)
    parts = []
    for name in names:
        typed = apply_contract(scan_table(spark, name, root), schemas.DELIVERED[name])
        typed.write.mode("errorifexists").parquet(table_path(out_dir, name))
        written = spark.read.parquet(table_path(out_dir, name))
        fields = written.schema.fields
        counts = written.agg(F.count(F.lit(1)).alias("_rows"),
                             *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}")
                               for i, f in enumerate(fields)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).cast("long").alias("position"),
                     F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"))
            for i, f in enumerate(fields)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATABASE = "qalens"
LEGACY_TABLE = "stackoverflow_posts"


def declare_table(spark: SparkSession, database: str, name: str, path: str | None = None,
                  schema: StructType | None = None) -> str:
    """Declare a warehouse table with its columns and description; return its full name.

    ``schema`` is needed for tables outside the declared catalogue. With ``path`` the table shows the Parquet files there, also if it was declared before.
    """
    full = f"{database}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if not spark.catalog.tableExists(full):
        spark.catalog.createTable(full, path=path, source="parquet", schema=schema or schemas.CATALOGUE[name],
                                  description=schemas.DESCRIPTIONS.get(name))
    elif path is not None:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full)
    return full


def create_tables(spark: SparkSession, database: str = DATABASE, root: str | None = None) -> DataFrame:
    """Declare the sixteen warehouse tables in the catalog, with descriptions.

    With ``root`` each table is an external Parquet table at
    ``<root>/<name>.parquet``; otherwise a managed one. Returns the column
    listing of the declared tables.
    """
    rows = []
    for name, schema in schemas.CATALOGUE.items():
        declare_table(spark, database, name, None if root is None else table_path(root, name))
        for i, f in enumerate(schema.fields):
            rows.append((name, i + 1, f.name, f.dataType.simpleString(), f.nullable))
    return spark.createDataFrame(
        rows, "table_name string, position long, column_name string, data_type string, "
              "nullable boolean")


def legacy_posts(spark: SparkSession, questions: DataFrame, answers: DataFrame, path: str,
                 database: str = DATABASE) -> DataFrame:
    """Questions and answers as the one deprecated table of all posts, for those who still read it.

    Writes current questions and distinct answers to ``path`` under the declared
    columns and declares the table there; its description sends readers to the
    separate tables. Rows without an id are left out, and text where the table
    declares a number becomes that number or null.
    """
    _micros(spark)
    posts = apply_contract(current_questions(questions), schemas.LEGACY_POSTS).unionByName(
        apply_contract(distinct_by_id(answers), schemas.LEGACY_POSTS))
    posts.write.parquet(path)
    return spark.table(declare_table(spark, database, LEGACY_TABLE, path))


# ---------------------------------------------------------------- star schema


def question_fact(questions: DataFrame) -> DataFrame:
    """One row per current question with measures and date and tag-string keys."""
    q = questions.select("id", "last_activity_date", "creation_date", "owner_user_id", "tags",
                         "answer_count", "comment_count", "score", "view_count",
                         "accepted_answer_id", F.length("body").cast("long").alias("body_chars"))
    return current_questions(q).select(*fact_columns())


def fact_columns() -> list[Column]:
    """The fact table's columns, from rows that hold ``body_chars`` in place of the body."""
    return [
        F.col("id").alias("question_id"), date_key("creation_date").alias("date_key"),
        F.col("owner_user_id"), F.col("tags"),
        F.when(F.col("tags").isNotNull(), tag_count("tags")).alias("tag_count"),
        *map(F.col, ("answer_count", "comment_count", "score", "view_count")),
        F.col("accepted_answer_id").isNotNull().alias("is_accepted"), F.col("body_chars"),
    ]


def date_dimension(questions: DataFrame) -> DataFrame:
    """Every UTC day from the first to the last question day.

    The span is one row from an aggregate, expanded by ``sequence``: its size
    is the number of calendar days, not the number of questions.
    """
    span = questions.agg(F.min(utc_date("creation_date")).alias("_a"),
                         F.max(utc_date("creation_date")).alias("_b"))
    d = span.select(F.explode(F.sequence("_a", "_b")).alias("day"))
    dow = F.dayofweek("day").cast("long")
    return d.select(
        (F.year("day") * 10000 + F.month("day") * 100 + F.dayofmonth("day")).cast("long")
        .alias("date_key"),
        "day",
        F.year("day").cast("long").alias("year"),
        F.quarter("day").cast("long").alias("quarter"),
        F.month("day").cast("long").alias("month"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def tag_dimension(questions: DataFrame, tag_catalog: DataFrame) -> DataFrame:
    """Every tag on current questions, with its catalogue entry."""
    q = current_questions(questions.select("id", "last_activity_date", "creation_date", "tags"))
    used = explode_tag_set(q).groupBy("tag").agg(
        F.min("creation_date").alias("first_used"), F.count(F.lit(1)).alias("questions"))
    cat = tag_catalog.select(F.col("tag_name").alias("_n"), F.col("id").alias("catalog_id"),
                             "wiki_post_id")
    j = used.join(cat, used["tag"] == cat["_n"], "left")
    return j.select("tag", "catalog_id",
                    F.coalesce(F.col("wiki_post_id").isNotNull() & F.col("_n").isNotNull(),
                               F.lit(False)).alias("has_wiki"),
                    "first_used", "questions")


def question_tag_bridge(questions: DataFrame) -> DataFrame:
    """Each current question linked to each tag piece, with its position."""
    q = current_questions(questions.select("id", "last_activity_date", "tags"))
    first_pos = F.array_position(
        F.transform(split_tags("tags"), lambda x: x != ""), F.lit(True)).cast("long")
    e = explode_positions(q.withColumn("_first", first_pos))
    return e.select(F.col("id").alias("question_id"), "position", "tag",
                    (F.col("position") == F.col("_first")).alias("is_first"))


# ---------------------------------------------------------------- partitioned sink


def write_partitioned(spark: SparkSession, questions: DataFrame, path: str) -> DataFrame:
    """Write current questions partitioned by creation day, sorted by tags then id.

    ``repartitionByRange`` on (day, tags) gives each task a contiguous slice of
    days and tags (a hot day is split across tasks by tag); rows are then
    sorted within the task so each file's tag statistics are narrow. Dynamic
    partition overwrite replaces only the days written. Returns per day the
    rows, smallest and largest id, read back from storage.
    """
    _micros(spark)
    q = current_questions(questions).withColumn("creation_day", utc_date("creation_date"))
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    out = q.repartitionByRange(n, "creation_day", "tags", "id").sortWithinPartitions(
        "creation_day", "tags", "id")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("creation_day").parquet(path)
    return partition_summary(spark.read.parquet(path))


def partition_summary(stored: DataFrame) -> DataFrame:
    return stored.groupBy("creation_day").agg(
        F.count(F.lit(1)).alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))


def partition_profile(spark: SparkSession, path: str, table_name: str = "questions"
                      ) -> DataFrame:
    """Whether a written table is partitioned, and its rows per partition.

    Its partition columns are the ``name=value`` folders between ``path`` and any
    one data file; the counts read only the partition column, which Parquet
    answers from file metadata.
    """
    stored = spark.read.parquet(path)
    part_cols = partition_columns(path, [f.path for f in data_files(spark, path).take(1)])
    if not part_cols:
        return stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("partition_column"),
            F.lit(None).cast("string").alias("partition_value"), "rows")
    c = part_cols[0]
    value = F.coalesce(F.col(c).cast("string"), F.lit("__null__"))
    return stored.groupBy(value.alias("partition_value")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(c).alias("partition_column"),
        "partition_value", "rows")


def partition_columns(path: str, files: list[str]) -> list[str]:
    """Names of the ``name=value`` folders between ``path`` and its first data file."""
    if not files:
        return []
    base = path.rstrip("/").split("/")[-1]
    parts = files[0].split("/")[:-1]
    if base in parts:
        parts = parts[len(parts) - parts[::-1].index(base):]
    return [seg.split("=", 1)[0] for seg in parts if "=" in seg]


# ---------------------------------------------------------------- incremental daily metrics


def on_days(days: Iterable[date]) -> Column:
    """Creation instant on any of ``days`` (UTC): bounds for the scan, and the exact days."""
    ordered = sorted(set(days))
    if not ordered:
        return F.lit(False)
    end = date.fromordinal(ordered[-1].toordinal() + 1)
    return ((F.col("creation_date") >= utc_instant(ordered[0])) & (F.col("creation_date") < utc_instant(end))
            & utc_date("creation_date").isin(ordered))


def daily_tag_metrics(questions: DataFrame, day: date | Iterable[date] | None = None
                      ) -> DataFrame:
    """Per-tag counts and sums of current questions created on ``day`` (all days if None).

    ``day`` may also be several days. Every snapshot of a question carries its
    creation instant, so the day filter runs before the snapshot merge and
    reaches the scan: a one-day refresh reads only that day's rows.
    Only counts and sums are stored, never rates, so days add up.
    """
    q = questions.select("id", "last_activity_date", "creation_date", "tags",
                         "answer_count", "accepted_answer_id", "score")
    if day is not None:
        q = q.where(on_days([day] if isinstance(day, date) else day))
    q = current_questions(q)
    e = q.where(F.col("tags").isNotNull()).select(
        utc_date("creation_date").alias("day"), F.explode(split_tags("tags")).alias("tag"),
        "answer_count", "accepted_answer_id", "score")
    return e.groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("questions"),
        F.coalesce(F.sum("answer_count"), F.lit(0)).cast("long").alias("answers"),
        F.count("answer_count").alias("answered_rows"),
        F.count("accepted_answer_id").alias("accepted"),
        F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("score_sum"),
    )


def refresh_daily_metrics(spark: SparkSession, questions: DataFrame, days: Iterable[date] | None,
                          path: str) -> None:
    """Recompute the given days (all when None) into the stored table, replacing only those days.

    The table is partitioned by day and written with dynamic partition
    overwrite. Every refreshed day also gets a row without a tag, so the old rows
    of a day that has lost its questions are replaced too. Any set of days can be
    refreshed, in any order and as often as needed.
    """
    if days is None:
        done = question_days(questions)
        if folder_exists(spark, path):
            done = done.union(read_stored_days(spark, path).select("day")).distinct()
    else:
        done = spark.createDataFrame([(d,) for d in sorted(set(days))], "day date")
        days = [r.day for r in done.collect()]
    rows = daily_tag_metrics(questions, days).unionByName(done.where("day is not null"), allowMissingColumns=True)
    rows.withColumn("day", F.col("day").cast("string")).repartition("day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with the rows that only record a refresh."""
    stored = spark.read.schema("tag string, questions bigint, answers bigint, answered_rows bigint, "
                               "accepted bigint, score_sum bigint, day string").parquet(path)
    return stored.withColumn("day", F.col("day").cast("date"))


def read_daily_metrics(spark: SparkSession, path: str) -> DataFrame:
    return read_stored_days(spark, path).where(F.col("questions").isNotNull()).select(
        "day", "tag", "questions", "answers", "answered_rows", "accepted", "score_sum")


def fill_daily_metrics(spark: SparkSession, questions: DataFrame, path: str, days_per_step: int = 366) -> None:
    """Refresh every day that has questions, oldest first, and skip the days already stored.

    A day is stored whole or not at all, so a run that broke off goes on with the day
    that failed. It is meant for a table filled from one state of ``questions``; days
    whose questions have changed since are for ``refresh_daily_metrics``.
    """
    days = question_days(questions).where("day is not null")
    if folder_exists(spark, path):
        days = days.join(read_stored_days(spark, path).select("day").distinct(), "day", "left_anti")
    left = [r.day for r in days.orderBy("day").collect()]  # one value per calendar day
    for first in range(0, len(left), days_per_step):
        refresh_daily_metrics(spark, questions, left[first:first + days_per_step], path)


def question_days(questions: DataFrame) -> DataFrame:
    """The UTC days that have questions, as a small DataFrame to drive refreshes."""
    return questions.select(utc_date("creation_date").alias("day")).distinct()


# ---------------------------------------------------------------- upsert


UPSERT_COLUMNS = ["id", "last_activity_date", "score", "view_count", "answer_count",
                  "accepted_answer_id", "tags"]


def merge_snapshots(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Current rows after applying a batch of snapshots: newest activity wins.

    Applying the same batch twice, or a batch in pieces in any order, gives
    the same rows, because the merge is a per-id maximum over both inputs.
    """
    cols = stored.columns
    return latest_per_key(stored.unionByName(batch.select(*cols)), "id", "last_activity_date")


def upsert_questions(spark: SparkSession, batch: DataFrame, table: str, folder: str) -> DataFrame:
    """Merge ``batch`` into the catalogue table ``table`` (database and name); return the merged table.

    The merged rows go to a new folder in ``folder``, and only then does the table
    show them. So readers never see half a merge, and one that broke off, or is
    repeated, does no harm.
    """
    merged = f"{folder.rstrip('/')}/{uuid4().hex}"
    rows = merge_snapshots(spark.table(table), batch)
    rows.write.parquet(merged)
    return spark.table(declare_table(spark, *table.split("."), merged, rows.schema))


# ---------------------------------------------------------------- snapshot diff


def feed_snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserted, updated and unchanged ids between two current-row snapshots."""
    watched = ["score", "view_count", "answer_count", "accepted_answer_id", "tags",
               "last_activity_date"]
    o = old.select(F.col("id").alias("_oid"), *[F.col(c).alias(f"_o_{c}") for c in watched])
    j = new.select("id", *watched).join(o, F.col("id") == F.col("_oid"), "left")
    same = None
    for c in watched:
        eq = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        same = eq if same is None else same & eq
    change = F.when(F.col("_oid").isNull(), "inserted").when(~same, "updated").otherwise("unchanged")
    return j.select("id", change.alias("change"),
                    F.when(F.col("_oid").isNotNull() & ~same, F.col("score") - F.col("_o_score"))
                    .alias("score_delta"))


# ---------------------------------------------------------------- slowly changing history


PROFILE_COLUMNS = ["display_name", "location", "age", "website_url"]


def snapshot_sequence(snapshots: DataFrame, at: str = "snapshot_date") -> DataFrame:
    """Each snapshot instant with the one before and the one after it.

    There is one row per delivered snapshot, so this stays tiny whatever the
    size of the snapshots themselves.
    """
    w = Window.orderBy(at)
    return (snapshots.select(at).distinct()
            .select(F.col(at).alias("_at"), F.lag(at).over(w).alias("_prev_at"),
                    F.lead(at).over(w).alias("_next_at")))


def user_scd_history(snapshots: DataFrame, tracked: Iterable[str] = tuple(PROFILE_COLUMNS),
                     key: str = "id", at: str = "snapshot_date") -> DataFrame:
    """Type-2 history of profiles across dated snapshots.

    ``snapshots`` holds one row per profile and snapshot instant. A new
    version starts where a profile first appears, where any tracked column
    differs from the previous snapshot (nulls compare equal to nulls), and
    where a profile comes back after missing from a snapshot. A version is
    valid from its first snapshot up to the first later snapshot that no
    longer shows it, changed or absent; the latest versions stay open.

    All work is per key: one shuffle on the key, which the repeat removal,
    the window and the version aggregate all reuse. A profile has at most one
    row per snapshot, so no key can grow a hot partition.
    """
    tracked = list(tracked)
    present = snapshots.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    seq = snapshot_sequence(present, at)
    rows = (present.select(F.col(key).alias("_key"), at, *tracked)
            .join(seq, F.col(at) == F.col("_at"), "inner")
            .repartition("_key")
            .dropDuplicates(["_key", at]))
    w = Window.partitionBy("_key").orderBy(at)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    seen_before = F.lag(at).over(w)
    starts = seen_before.isNull() | ~seen_before.eqNullSafe(F.col("_prev_at")) | ~same
    flagged = rows.withColumn("_starts", starts.cast("int"))
    versioned = flagged.withColumn(
        "version", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"))
    out = versioned.groupBy("_key", "version").agg(
        F.min(at).alias("valid_from"),
        F.max_by(F.col("_next_at"), F.col(at)).alias("valid_to"),
        *[F.min_by(F.col(c), F.col(at)).alias(c) for c in tracked],
    )
    return out.select(F.col("_key").alias("user_id"), "version", *tracked, "valid_from",
                      "valid_to", F.col("valid_to").isNull().alias("is_current"))


# ---------------------------------------------------------------- runners


def _q(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, "questions", root)


def run_current_questions(spark, root):
    return current_questions(_q(spark, root))


def run_question_fact(spark, root):
    return question_fact(_q(spark, root))


def run_date_dimension(spark, root):
    return date_dimension(_q(spark, root))


def run_tag_dimension(spark, root):
    return tag_dimension(_q(spark, root), scan_table(spark, "tag_catalog", root))


def run_question_tag_bridge(spark, root):
    return question_tag_bridge(_q(spark, root))
