"""Questions stored so that a filter on creation day, tags or owner each skips most files.

Sorting by one column helps only filters on that column. Here each column's values
are cut into ranges of about equally many rows, which gives every question a cell in
a cube, and the questions are written in the order in which a Hilbert curve visits the
cells. The curve moves to a neighbouring cell with each step, so a file holds a narrow
range of all three columns.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.columns import utc_date
from qalens.operators.dedup import current_questions
from qalens.operators.ordering import numbered
from qalens.sources.storage import data_files, job_dir
from qalens.sources.tables import scan_table

#: Every side has 2**LEVELS ranges.
LEVELS = 6
#: Questions that the ranges' limits are drawn from. Every question is placed, whatever the sample.
SAMPLED = 8192
FILES_AT_LEAST = 64


def filters() -> dict[str, Column]:
    """What a filter may name; each is one side of the cube."""
    return {"creation_day": utc_date("creation_date"), "tags": F.col("tags"), "owner_user_id": F.col("owner_user_id")}


def _curve_steps() -> list[int]:
    """For each orientation of the curve (24) and corner of a cube (8): 8 * next orientation + corner's turn.

    The curve visits a cube's corners in Gray code order, rotated and mirrored so that
    it enters where it left the cube before.
    """
    def left(x: int, by: int) -> int:
        by %= 3
        return (x << by | x >> (3 - by)) & 7

    gray = [i ^ i >> 1 for i in range(8)]
    steps = []
    for entry in range(8):
        for axis in range(3):
            for corner in range(8):
                turn = gray.index(left(corner ^ entry, -(axis + 1)))
                inner = gray[(turn - 1) // 2 * 2] if turn else 0
                odd = turn if turn % 2 else max(turn - 1, 0)
                ones = (~odd & odd + 1).bit_length() - 1  # ones at the end of its binary form
                steps.append(8 * (3 * (entry ^ left(inner, axis + 1)) + (axis + ones + 1) % 3) + turn)
    return steps


def curve_position(sides: list[Column], levels: int = LEVELS) -> Column:
    """The place on the Hilbert curve of a cell given by three numbers below ``2**levels``."""
    corners = F.array(*[
        sum((F.shiftright(side, level).bitwiseAND(1) * (1 << i) for i, side in enumerate(sides)), F.lit(0))
        for level in reversed(range(levels))])
    steps = F.lit(_curve_steps())

    def advance(at: Column, corner: Column) -> Column:
        step = F.get(steps, at["orientation"] * 8 + corner)
        return F.struct(F.shiftright(step, 3).alias("orientation"), (at["place"] * 8 + step.bitwiseAND(7)).alias("place"))

    start = F.struct(F.lit(0).alias("orientation"), F.lit(0).alias("place"))
    return F.aggregate(corners, start, advance, lambda at: at["place"])


def _range_number(value: Column, seen: list, ranges: int) -> Column:
    """Which of ``ranges`` equally filled ranges a value lies in, by the values ``seen``; null in the first."""
    seen = sorted(v for v in seen if v is not None)
    if not seen:
        return F.lit(0)
    limits = F.lit([seen[len(seen) * i // ranges] for i in range(1, ranges)])
    return F.when(value.isNull(), 0).otherwise(F.size(F.filter(limits, lambda limit: limit <= value)))


def write_clustered(spark: SparkSession, questions: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the current questions, all columns as they are, to files along the curve.

    There are at least ``FILES_AT_LEAST`` files, or one per question where there are
    fewer questions. A value that many questions share is spread by id over many tasks.
    """
    rows = questions.where("id is not null").select("id").distinct().count()
    rows_per_file = max(1, min(rows_per_file, rows // FILES_AT_LEAST))
    sample = questions.orderBy(F.xxhash64("id")).limit(SAMPLED).select(
        *[value.alias(name) for name, value in filters().items()]).collect()
    sides = [_range_number(value, [row[name] for row in sample], 1 << LEVELS) for name, value in filters().items()]
    placed = current_questions(questions).withColumn("_place", curve_position(sides))
    tasks = max(1, ceil(rows / rows_per_file / 4))  # about four files each
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    placed.repartitionByRange(tasks, "_place", "id").sortWithinPartitions("_place", "id").drop("_place").write.option(
        "maxRecordsPerFile", rows_per_file).parquet(path)


def skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """How many files a filter on one value must read on average, for each column of ``filters``.

    A file must be read for a value that lies between its least and its greatest one.
    The distinct values are numbered in order, so a file's two numbers say for
    how many values it is read; files and values are never paired.
    """
    stored = spark.read.parquet(path)
    limits = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[most(value).alias(f"{most.__name__}_{name}") for name, value in filters().items() for most in (F.min, F.max)]).checkpoint()
    files = data_files(spark, path).count()
    out = None
    for name, value in filters().items():
        values = numbered(stored.select(value.alias("value")).where("value is not null").distinct(), "value", out="number")
        ends = limits.select("file", F.explode(F.array(f"min_{name}", f"max_{name}")).alias("value")).join(values, "value")
        reads = ends.groupBy("file").agg((F.max("number") - F.min("number") + 1).alias("reads"))
        column = values.select(F.lit(1).alias("one")).unionByName(reads.drop("file"), allowMissingColumns=True).agg(
            F.count("one").alias("distinct_values"), F.sum("reads").alias("reads")).select(
            F.lit(name).alias("filter_column"), "*", F.lit(files).cast("long").alias("files"))
        out = column if out is None else out.unionByName(column)
    average = F.try_divide("reads", "distinct_values")
    return out.select("filter_column", "distinct_values", "files", average.alias("avg_files_read"),
                      ((F.col("files") - average) * 100 / F.col("files")).alias("skipped_pct"))


def run_cluster_question_files(spark: SparkSession, root: str) -> DataFrame:
    """Store the questions of ``root`` along the curve and measure what filters skip."""
    path = job_dir(spark, "clustered_questions") + "/questions"
    write_clustered(spark, scan_table(spark, "questions", root), path)
    return skipped_files(spark, path)
