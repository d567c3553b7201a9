"""How sure differences in acceptance are, by a bootstrap over askers.

One person's questions tend to fare alike, so askers are drawn, not questions. Each
replicate gives every asker a weight from a Poisson distribution with mean 1, which is
how often a draw with replacement takes them. Weights come from a hash of asker and
replicate: one scan serves all replicates, on any number of tasks, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.functions.columns import day_of_week, in_year
from qalens.operators.dedup import current_questions
from qalens.plans.reports import edited_posts
from qalens.sources.tables import scan_table

REPLICATES = 2000
_ROWS = 512
#: Chances of a weight of at most 0, 1, 2, ...
_POISSON = np.cumsum([np.exp(-1) / factorial(k) for k in range(12)])


def poisson_weights(keys: np.ndarray, replicates: int) -> np.ndarray:
    """A weight for every key (64-bit hashes) and replicate."""
    x = keys.view(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(_POISSON, chance.ravel(), "right").reshape(chance.shape)


def _replicated(replicates: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            keys, sums = batch["asker"].to_numpy(), np.stack([x.values.to_numpy() for x in batch["sums"]]) if len(batch) else np.zeros((0, 0))
            for at in range(0, len(keys), _ROWS):
                part = poisson_weights(keys[at:at + _ROWS], replicates).T.astype(np.float64) @ sums[at:at + _ROWS]
                total = part if total is None else total + part
        if total is not None:
            place, replicate = np.meshgrid(np.arange(total.shape[1] // 4), np.arange(replicates))
            columns = [replicate.ravel(), place.ravel(), *total.reshape(replicates, -1, 4).reshape(-1, 4).T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["replicate", "place", "n1", "a1", "n0", "a0"])
    return run


def rate_differences(rows: DataFrame, asker: Column, accepted: Column, factors: dict[str, Column], replicates: int = REPLICATES) -> DataFrame:
    """Per factor the acceptance rate with it minus that without it, and its 95 % interval.

    ``factors`` are conditions; null counts as no. Both interval ends are null, like the
    difference, if all rows are on one side. An asker's rows are added up before anything else.
    """
    good, sums = accepted.cast("double"), []
    for has in factors.values():
        has = F.coalesce(has, F.lit(False))
        sums += [F.sum(has.cast("double")), F.sum(F.when(has, good).otherwise(0.0)),
                 F.sum((~has).cast("double")), F.sum(F.when(has, 0.0).otherwise(good))]
    askers = rows.groupBy(F.xxhash64(asker).alias("asker")).agg(F.array(*sums).alias("sums"))
    names = F.array(*map(F.lit, factors))
    exact = askers.select("asker", F.posexplode("sums").alias("_at", "x")).groupBy(F.floor(F.col("_at") / 4).alias("place")).agg(
        *[F.sum(F.when(F.col("_at") % 4 == i, F.col("x"))).alias(c) for i, c in enumerate(("n1", "a1", "n0", "a0"))])
    difference = F.try_divide("a1", "n1") - F.try_divide("a0", "n0")
    drawn = askers.mapInArrow(_replicated(replicates), "replicate long, place long, n1 double, a1 double, n0 double, a0 double").groupBy(
        "replicate", "place").agg(*[F.sum(c).alias(c) for c in ("n1", "a1", "n0", "a0")]).groupBy("place").agg(
        F.percentile(difference, F.lit(0.025)).alias("low"), F.percentile(difference, F.lit(0.975)).alias("high"))
    found = exact.join(drawn, "place").select(
        "place", F.col("n1").cast("long").alias("with_factor"), F.col("n0").cast("long").alias("without_factor"), difference.alias("difference"), "low", "high")
    all_factors = rows.sparkSession.createDataFrame([(i, name) for i, name in enumerate(factors)], "place long, factor string")
    return all_factors.join(found, "place", "left").select(
        "factor", F.coalesce("with_factor", F.lit(0)).alias("with_factor"), F.coalesce("without_factor", F.lit(0)).alias("without_factor"),
        "difference", *[F.when(F.col("difference").isNotNull(), F.col(c)).alias(c) for c in ("low", "high")])


def factor_confidence(questions: DataFrame, history: DataFrame, year: int = 2022, replicates: int = REPLICATES) -> DataFrame:
    """How sure it is that edited, medium-sized, weekend and well-received questions are accepted more or less often.

    A question without owner counts as asked by someone of its own.
    """
    q = current_questions(questions.where(in_year("creation_date", year)).select(
        "id", "last_activity_date", "creation_date", "owner_user_id", "accepted_answer_id", "score", F.length("body").alias("chars")))
    edited = edited_posts(history, year)
    q = q.join(edited, q["id"] == edited["_edited_id"], "left")
    asker = F.when(F.col("owner_user_id").isNull(), F.struct(F.lit("question").alias("kind"), F.col("id").alias("id"))).otherwise(
        F.struct(F.lit("user").alias("kind"), F.col("owner_user_id").alias("id")))
    return rate_differences(q, asker, F.col("accepted_answer_id").isNotNull(), {
        "edited": F.col("_edited"), "medium_body": F.col("chars").between(500, 1500),
        "weekend": day_of_week("creation_date").isin(1, 7), "positive_score": F.coalesce(F.col("score") > 0, F.lit(True))}, replicates)


def run_factor_confidence(spark: SparkSession, root: str) -> DataFrame:
    return factor_confidence(scan_table(spark, "questions", root), scan_table(spark, "post_history", root))
