"""Exact and approximate quantiles that stay distributed.

``exact_quantiles`` never gathers a group's values into one buffer: values
are first counted per (group, value) with map-side partial aggregation, then a
running sum over the distinct values of each group finds the first value
whose cumulative count reaches ``ceil(p * n)``. A hot group therefore costs
one sorted pass over its *distinct* values, which Spark can spill.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                    probs: Sequence[float], names: Sequence[str] | None = None,
                    count_name: str = "n") -> DataFrame:
    """Per group: the smallest value v with count(value <= v) >= p * n.

    Null values are skipped. Returns the group columns, ``count_name`` (n)
    and one column per probability (named by ``names`` or ``p<index>``).
    """
    names = list(names) if names else [f"p{i}" for i in range(len(probs))]
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    )
    w_total = Window.partitionBy(*group)
    w_run = Window.partitionBy(*group).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *group, value,
        F.sum("_c").over(w_run).alias("_cum"),
        F.sum("_c").over(w_total).alias(count_name),
    )
    aggs = []
    for p, name in zip(probs, names):
        need = F.ceil(F.lit(Decimal(str(p))) * F.col(count_name))
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    return ranked.groupBy(*group, count_name).agg(*aggs)


def approx_quantiles(df: DataFrame, group: Sequence[str], value: str,
                     probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Rank error at most n / accuracy, from a mergeable sketch per group."""
    return df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(value, list(probs), accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
