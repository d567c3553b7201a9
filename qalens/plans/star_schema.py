"""A stored star schema of questions that is kept up to date by differences.

``folder`` holds signed changes. A load adds the new version of each question that
changed, with sign 1, and takes its old version out, with sign -1; tables are the sums
of these rows. Every table has its own folder: ``facts`` (by month of creation),
``bridge``, ``tag_changes`` and ``day_changes``.

Files are only ever added. They count once ``loads`` names the run that wrote them, and
that is written last. So a run that broke off leaves nothing that counts, and the next
one starts at the first load that isn't finished.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qalens.functions.columns import month_start, split_tags, utc_date, utc_instant
from qalens.plans.marts import date_dimension, fact_columns
from qalens.sources.storage import feed_version, folder_exists, job_dir
from qalens.sources.tables import scan_table, table_path

#: Monthly loads that one pass over the feed takes in.
LOADS_AT_ONCE = 96
LOAD_SCHEMA = ("month date, new_questions long, changed_questions long, questions long, question_tags long, "
               "tags long, catalogued_tags long, days long, run string")
FACT_COLUMNS = ["id", "last_activity_date", "creation_date", "owner_user_id", "tags", "answer_count",
                "comment_count", "score", "view_count", "accepted_answer_id"]


def finished_loads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per finished load, with the run that wrote it."""
    if folder_exists(spark, f"{folder}/loads"):
        return spark.read.schema(LOAD_SCHEMA).parquet(f"{folder}/loads")
    return spark.createDataFrame([], LOAD_SCHEMA)


def _finished(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The signed rows of a table that finished runs wrote."""
    return spark.read.parquet(f"{folder}/{table}").join(finished_loads(spark, folder).select("run").distinct(), "run", "left_semi")


def _pieces(tags: str) -> Column:
    """The stored pieces of a tag string that aren't empty; none for null."""
    return F.coalesce(F.filter(split_tags(tags), lambda t: t != ""), F.array().cast("array<string>"))


def _created() -> Column:
    """The folder of a question: its month of creation."""
    return F.coalesce(F.date_format(utc_date("creation_date"), "yyyy-MM"), F.lit("unknown"))


def _standing(changes: DataFrame, keys: Sequence[str], sign: str = "sign") -> DataFrame:
    """Rows that were added more often than taken out."""
    return changes.groupBy(*keys).agg(F.sum(sign).alias("_n")).where("_n > 0")


def stored_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The question fact table: one row per stored question."""
    changes = _finished(spark, folder, "facts")
    return _standing(changes, [c for c in changes.columns if c not in ("run", "load", "created", "sign")]).drop("_n", "last_activity_date", "creation_date")


def stored_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored question with each of its tags and their positions."""
    return _standing(_finished(spark, folder, "bridge"), ["question_id", "position", "tag"]).drop("_n")


def stored_tags(spark: SparkSession, folder: str, tag_catalog: DataFrame) -> DataFrame:
    """Every tag that stored questions carry, how many do, and its catalogue entry."""
    used = _standing(_finished(spark, folder, "tag_changes"), ["tag"]).withColumnRenamed("_n", "questions")
    entries = tag_catalog.select(F.col("tag_name").alias("tag"), F.col("id").alias("catalog_id")).dropDuplicates(["tag"])
    return used.join(entries, "tag", "left").select("tag", "catalog_id", "questions")


def stored_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last on which stored questions were created."""
    days = _standing(_finished(spark, folder, "day_changes"), ["day"])
    return date_dimension(days.select(F.from_utc_timestamp(F.col("day").cast("timestamp"), F.current_timezone()).alias("creation_date")))


def _signed_facts(spark: SparkSession, questions: DataFrame, months: Sequence[date], folder: str) -> DataFrame:
    """What the loads of ``months`` add to and take out of the fact table."""
    after = date(months[-1].year + months[-1].month // 12, months[-1].month % 12 + 1, 1)
    active = F.col("last_activity_date")
    rows = questions.select(*FACT_COLUMNS, F.length("body").cast("long").alias("body_chars")).where(
        F.col("id").isNotNull() & (active >= utc_instant(months[0])) & (active < utc_instant(after)))
    load = month_start("last_activity_date")
    rows = rows.withColumn("load", load).where(F.col("load").isin(list(months)))
    new = rows.withColumn("_n", F.row_number().over(Window.partitionBy("id", "load").orderBy(active.desc()))).where("_n = 1").select(
        *fact_columns(), "last_activity_date", "creation_date", "load")
    if finished_loads(spark, folder).isEmpty():
        known = new
    else:
        # Old versions lie in the folders of the months in which changed questions were created.
        created = [r[0] for r in new.select(_created()).distinct().collect()]
        store = _finished(spark, folder, "facts").where(F.col("created").isin(created)).join(
            new.select("question_id").distinct(), "question_id", "left_semi")
        old = _standing(store, [c for c in new.columns if c != "load"]).drop("_n").withColumn("load", F.lit(None).cast("date"))
        known = new.unionByName(old)
    values = [c for c in new.columns if c not in ("question_id", "load")]
    before = F.lag(F.struct(*values)).over(Window.partitionBy("question_id").orderBy("last_activity_date"))
    changes = known.withColumn("_old", before).where("load is not null").select("question_id", "load", F.explode(F.expr(
        f"filter(array(struct(1 as sign, struct({', '.join(values)}) as row), struct(-1 as sign, _old as row)), x -> x.row is not null)")).alias("c"))
    return changes.select("question_id", "load", "c.sign", "c.row.*")


def _present(changes: DataFrame, before: DataFrame | None, key: str) -> DataFrame:
    """``key``, ``load`` and ``step``: 1 where a value first stands on a question, -1 where the last one goes."""
    if before is not None:
        changes = changes.unionByName(before.select(key, F.lit(None).cast("date").alias("load"), "sign"))
    sums = changes.groupBy(key, "load").agg(F.sum("sign").alias("n"))
    # At most one row per load of a value.
    order = Window.partitionBy(key).orderBy("load")
    sums = sums.withColumn("now", F.sum("n").over(order))
    return sums.withColumn("step", (F.col("now") > 0).cast("int") - (F.col("now") - F.col("n") > 0).cast("int"))


def _load_figures(spark: SparkSession, folder: str, run: str, months: Sequence[date], catalog: DataFrame) -> DataFrame:
    """The tables' sizes after each load of a run, from what it and earlier runs changed."""
    own = lambda table: spark.read.parquet(f"{folder}/{table}").where(F.col("run") == run)
    known = finished_loads(spark, folder)
    earlier = None if known.isEmpty() else lambda table: _finished(spark, folder, table)
    last = known.orderBy(F.col("month").desc()).first()
    start = {c: last[c] if last else 0 for c in ("questions", "question_tags", "tags", "catalogued_tags")}

    facts = own("facts").groupBy("load").agg(
        F.count_if(F.col("sign") > 0).alias("added"), F.count_if(F.col("sign") < 0).alias("changed_questions"),
        F.sum(F.col("sign") * F.size(_pieces("tags"))).alias("_pieces"))
    tags = _present(own("tag_changes").select("tag", "load", "sign"), earlier and earlier("tag_changes"), "tag").where("load is not null")
    names = catalog.select(F.col("tag_name").alias("tag"), F.lit(1).alias("_known")).distinct()
    tags = tags.join(names, "tag", "left").groupBy("load").agg(
        F.sum("step").alias("_tags"), F.sum(F.col("step") * F.coalesce("_known", F.lit(0))).alias("_catalogued"))
    days = _present(own("day_changes").select("day", "load", "sign"), earlier and earlier("day_changes"), "day")
    # Each day with the loads after which it has questions: at most the days times the months of the calendar.
    until = F.lead("load").over(Window.partitionBy("day").orderBy("load"))
    loads = F.array(*[F.lit(m) for m in months])
    span = days.withColumn("until", until).where("now > 0").select("day", F.explode(F.filter(
        loads, lambda m: F.coalesce(m >= F.col("load"), F.lit(True)) & F.coalesce(m < F.col("until"), F.lit(True)))).alias("load")).groupBy("load").agg(
        (F.datediff(F.max("day"), F.min("day")) + 1).cast("long").alias("days"))
    # One row per load.
    so_far = Window.orderBy("load")
    total = lambda step, name: (F.sum(F.coalesce(step, F.lit(0))).over(so_far) + start[name]).cast("long").alias(name)
    new = F.col("added") - F.col("changed_questions")
    return facts.join(tags, "load", "left").join(span, "load", "left").select(
        F.col("load").alias("month"), new.alias("new_questions"), "changed_questions", total(new, "questions"),
        total(F.col("_pieces"), "question_tags"), total(F.col("_tags"), "tags"), total(F.col("_catalogued"), "catalogued_tags"),
        F.coalesce("days", F.lit(0)).alias("days"), F.lit(run).alias("run"))


def refresh_star_schema(spark: SparkSession, questions: DataFrame, tag_catalog: DataFrame, folder: str,
                        months: Sequence[date] | None = None, at_once: int = LOADS_AT_ONCE) -> DataFrame:
    """Run the monthly loads that aren't finished, in order; return a row for each finished load.

    A load takes the questions last active in its month, by UTC. Several loads share one
    pass over the feed, but each has changes of its own, as if it had run alone. Only the
    old versions of changed questions are read from the store. Repeated rows and repeated
    runs change nothing. ``months`` are first days of months; all that the feed has by default.
    """
    done = finished_loads(spark, folder).agg(F.max("month")).first()[0]
    if months is None:
        months = [r[0] for r in questions.where("id is not null and last_activity_date is not null").select(
            month_start("last_activity_date")).distinct().collect()]
    waiting = sorted(m for m in set(months) if done is None or m > done)
    for at in range(0, len(waiting), at_once):
        part, run = waiting[at:at + at_once], uuid4().hex
        signed = _signed_facts(spark, questions, part, folder).withColumns(
            {"run": F.lit(run), "created": _created()})
        signed.repartition("created").write.mode("append").partitionBy("created").parquet(f"{folder}/facts")
        own = spark.read.schema(signed.schema).parquet(f"{folder}/facts").where(F.col("run") == run)
        pieces = own.select("run", "load", "question_id", "sign", F.posexplode(split_tags("tags")).alias("_at", "tag")).where("tag <> ''").select(
            "run", "load", "question_id", (F.col("_at") + 1).cast("long").alias("position"), "tag", "sign")
        pieces.write.mode("append").parquet(f"{folder}/bridge")
        own.select("run", "load", "sign", F.explode(F.array_distinct(_pieces("tags"))).alias("tag")).groupBy("run", "load", "tag").agg(
            F.sum("sign").alias("sign")).write.mode("append").parquet(f"{folder}/tag_changes")
        own.groupBy("run", "load", utc_date("creation_date").alias("day")).agg(
            F.sum("sign").alias("sign")).write.mode("append").parquet(f"{folder}/day_changes")
        _load_figures(spark, folder, run, part, tag_catalog).coalesce(1).write.mode("append").parquet(f"{folder}/loads")
    return finished_loads(spark, folder).drop("run")


def run_star_schema_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All monthly loads of the tables in ``root``; a second run goes on where the first one stopped."""
    version = feed_version(spark, table_path(root, "questions"), table_path(root, "tag_catalog"))
    return refresh_star_schema(spark, scan_table(spark, "questions", root), scan_table(spark, "tag_catalog", root),
                               job_dir(spark, "star_schema", version))
