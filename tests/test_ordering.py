"""Bucketed positions against Spark's own window over the whole key."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from qalens.operators.ordering import position_within


def test_positions_equal_plain_window(spark):
    # Made-up rows for the test: one key with most rows, repeated instants,
    # null keys and null instants.
    rng = random.Random(3)
    base = dt.datetime(2015, 1, 1)
    rows = []
    for i in range(2000):
        k = 1 if i % 3 else rng.choice([2, 3, None])
        t = None if i % 97 == 0 else base + dt.timedelta(hours=rng.randint(0, 24 * 40))
        rows.append((i, k, t))
    df = spark.createDataFrame(rows, "id long, k long, t timestamp")
    for tiebreak, fn in (("id", F.row_number()), (None, F.rank())):
        order = [F.col("t")] + ([F.col("id")] if tiebreak else [])
        want = {r.id: r.p for r in df.select(
            "id", fn.over(Window.partitionBy("k").orderBy(*order)).alias("p")).collect()}
        for bucket in (3_600_000_000, 86_400_000_000 * 7):
            got = {r.id: r.p for r in position_within(df, "k", "t", tiebreak, "p", bucket).collect()}
            assert got == want, (tiebreak, bucket)
