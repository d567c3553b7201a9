"""Collapsing re-delivered rows.

Questions arrive again as later snapshots (newer ``last_activity_date``) and
as exact repeats; other tables carry exact repeats only. Both collapses are
one shuffle on the key with a map-side pre-step, so a key that is repeated
very often is reduced inside each input partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "id", order: str = "last_activity_date") -> DataFrame:
    """One row per non-null key: the one with the greatest ``order`` value.

    Written as ``row_number() ... = 1`` so that Spark plans a partial
    window-group limit before the shuffle: only each partition's newest row
    per key crosses the network. Catalyst prunes unused columns below it.
    Rows tied on ``order`` must be identical; any one of them is kept.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_version", F.row_number().over(w))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def current_questions(questions: DataFrame) -> DataFrame:
    """The current row of every question id."""
    return latest_per_key(questions, "id", "last_activity_date")


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop repeated copies of a row, for tables whose repeats are identical.

    Select the needed columns first; the aggregation keeps the first value of
    each and runs partially on the map side.
    """
    return df.where(F.col(key).isNotNull()).dropDuplicates([key])
