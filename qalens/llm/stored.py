"""Intermediate tables kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.sources.storage import job_dir


def stored(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` once and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs its own tasks and not the steps before. A reader unpacks up to
    4096 rows of a row group at once; where single rows are large, ``group_bytes``
    keeps the groups, and so the memory of a reading task, small.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.options(**{"parquet.block.size": group_bytes} if group_bytes else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """``df`` with each row's place, from 0, in the order of all rows; no task sorts them alone."""
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        name, F.monotonically_increasing_id()), "numbered_rows")
    # The upper bits of these ids name the partition, the lower 33 the row in it.
    part = F.shiftright(name, 33)
    # One row for each partition of the sort.
    firsts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_first"))
    return rows.join(firsts, part == F.col("_part")).withColumn(
        name, F.col("_first") + F.col(name).bitwiseAND((1 << 33) - 1)).drop("_part", "_first")
