"""Positions of rows within a key's time order, spread over many tasks.

A window partitioned by the key alone puts every row of a key into one task,
so a key holding a large share of all rows becomes one long task. Here the
key's timeline is cut into fixed time buckets: rows are numbered inside each
(key, bucket) in parallel, and each bucket adds the number of the key's rows
in earlier buckets. That offset comes from a window over one count per
non-empty bucket, bounded by the time span rather than the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qalens.sources.storage import shared_dir

DAY_MICROS = 86_400_000_000


def position_within(df: DataFrame, key: str, ts: str, tiebreak: str | None = None,
                    out: str = "position", bucket_micros: int = DAY_MICROS) -> DataFrame:
    """``df`` with ``out``: the 1-based position of each row among the rows of
    its ``key`` ordered by ``ts``.

    With ``tiebreak`` rows at one instant are ordered by it and every row has
    its own position (``row_number``); without it they share the lowest one
    (``rank``). Null keys form one key and null instants come first, as in a
    window over the key. The numbered rows are checkpointed to the shared
    checkpoint folder, so the numbering and the bucket counts read them once.
    """
    bucket = F.floor(F.unix_micros(ts) / F.lit(bucket_micros)).cast("long")
    d = df.withColumn("_bucket", bucket)
    order = [F.col(ts)] + ([F.col(tiebreak)] if tiebreak else [])
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = F.row_number() if tiebreak else F.rank()
    shared_dir(df.sparkSession)
    d = d.withColumn("_local", local.over(w)).checkpoint()
    counts = d.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(key).alias("_k"), F.col("_bucket").alias("_b"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    j = d.join(offsets, d[key].eqNullSafe(offsets["_k"]) & d["_bucket"].eqNullSafe(offsets["_b"]))
    return j.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_k", "_b", "_offset")


def numbered(df: DataFrame, by: str, out: str = "number") -> DataFrame:
    """``df`` with ``out``: each row's place, from 1, in the order of ``by`` over all rows.

    Every task sorts and numbers one range of values, and a range adds the rows of
    those before it. The numbered rows are checkpointed, so both steps see the same ranges.
    """
    shared_dir(df.sparkSession)
    rows = df.repartitionByRange(by).sortWithinPartitions(by).select(
        "*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    ranges = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).select(
        "_range", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(ranges, "_range").withColumn(
        out, F.col("_row") - F.col("_first") + F.col("_before") + 1).drop("_range", "_row", "_first", "_before")
