"""Aggregates shared by the reports: volume, answers, acceptance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qalens.functions.columns import count_where, rounded_mean, rounded_ratio, share_pct


def accepted_count(c: str = "accepted_answer_id") -> Column:
    return count_where(F.col(c).isNotNull())


def acceptance_by(df: DataFrame, *keys: Column | str, volume: str = "volume",
                  rate: str = "accepted_rate") -> DataFrame:
    """Rows and rounded acceptance rate per key."""
    n = F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        n.alias(volume),
        rounded_ratio(accepted_count(), n, 4).alias(rate),
    )


def group_metrics(df: DataFrame, key: Column | str) -> DataFrame:
    """Volume, answer sum, accepted count, mean answers and rate per key."""
    n = F.count(F.lit(1))
    acc = accepted_count()
    return df.groupBy(key).agg(
        n.alias("question_volume"),
        F.sum("answer_count").alias("total_answers"),
        acc.alias("total_accepted"),
        rounded_mean("answer_count", 2).alias("avg_answers"),
        rounded_ratio(acc, n, 4).alias("accepted_rate"),
    )


def factor_breakdown(df: DataFrame, factors: Sequence[tuple[str, str]]) -> DataFrame:
    """One acceptance table over several independent groupings, in one scan.

    ``factors`` pairs an output label with a bucket column of ``df``. Spark's
    grouping sets expand each row once per factor and aggregate all of them
    in a single shuffle; ``grouping_id`` tells the factors apart.
    """
    names = [c for _, c in factors]
    n = F.count(F.lit(1))
    agg = df.groupingSets([[c] for c in names], *names).agg(
        F.grouping_id(*names).alias("_gid"),
        rounded_ratio(accepted_count(), n, 4).alias("accepted_rate"),
        n.alias("volume"),
    )
    label = None
    value = None
    width = len(names)
    for i, (title, c) in enumerate(factors):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        cond = F.col("_gid") == gid
        label = F.when(cond, F.lit(title)) if label is None else label.when(cond, F.lit(title))
        value = F.when(cond, F.col(c)) if value is None else value.when(cond, F.col(c))
    return agg.select(
        label.alias("factor_type"), value.alias("factor_value"), "volume", "accepted_rate"
    )


def share_of_total(df: DataFrame, n: str, out: str = "share_pct", places: int = 2) -> DataFrame:
    """A group's count as a percentage of all groups.

    Use it only on aggregated rows: the window has no partition key, so all
    rows meet in one task.
    """
    total = F.sum(n).over(Window.partitionBy())
    return df.withColumn(out, share_pct(F.col(n), total, places))


def previous_period(df: DataFrame, value: str, by: str, order: str, out: str) -> DataFrame:
    """Value of the previous row of the same series; null on the first row."""
    return df.withColumn(out, F.lag(value).over(Window.partitionBy(by).orderBy(order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given order: a per-partition top-k and one merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first k rows of every group, numbered 1..k.

    ``row_number`` under a filter becomes a window-group limit, which trims
    each group to k rows before and after the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("long")).where(F.col(rank) <= k)
