"""Intervals against a plain bootstrap that draws askers with replacement. The askers are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qalens.plans import confidence
from qalens.plans.reports import content_factors, weekend_effect
from qalens.sources.tables import scan_table
from tests.conftest import data_dir


def test_intervals_equal_a_plain_bootstrap(spark):
    draw = np.random.default_rng(9)
    rows = []
    for asker in range(600):
        skill = draw.random()
        rows += [(asker, bool(draw.random() < skill), bool(draw.random() < 0.3)) for _ in range(1 + draw.poisson(3 if asker % 50 else 60))]
    frame = spark.createDataFrame(rows, "asker long, good boolean, has boolean").repartition(5)
    args = F.col("asker"), F.col("good"), {"has": F.col("has"), "never": F.lit(None).cast("boolean")}
    found = {r.factor: r for r in confidence.rate_differences(frame, *args).collect()}
    asker, good, has = (np.array(x) for x in zip(*rows))
    sums = np.stack([np.bincount(asker, w) for w in (has, has & good, ~has, ~has & good)], 1)
    rate = lambda s: s[..., 1] / s[..., 0] - s[..., 3] / s[..., 2]
    plain = np.percentile([rate(sums[draw.integers(600, size=600)].sum(0)) for _ in range(4000)], [2.5, 97.5])
    row = found["has"]
    assert row.difference == pytest.approx(rate(sums.sum(0)))
    assert np.abs(np.array([row.low, row.high]) - plain).max() < 0.1 * (plain[1] - plain[0])
    assert tuple(found["never"]) == ("never", 0, len(rows), None, None, None)
    assert set(confidence.rate_differences(frame.repartition(2), *args).collect()) == set(found.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rates_agree_with_the_reports(spark, folder):
    questions, history = (scan_table(spark, t, data_dir(folder)) for t in ("questions", "post_history"))
    found = {r.factor: r for r in confidence.factor_confidence(questions, history, replicates=200).collect()}
    days = {r.day_type: r for r in weekend_effect(questions).collect()}
    assert found["weekend"].with_factor == days["Weekend"].total_questions and found["weekend"].without_factor == days["Weekday"].total_questions
    assert found["weekend"].difference == pytest.approx(days["Weekend"].accepted_rate - days["Weekday"].accepted_rate, abs=1e-4)
    rates = {r.factor_value: r.accepted_rate for r in content_factors(questions, history).collect()}
    curated = [rates.get(k) for k in ("Curated (Edited > 0)", "Original (Never Edited)")]
    if None not in curated:
        assert found["edited"].difference == pytest.approx(curated[0] - curated[1], abs=1e-4)
    assert all(r.low is None or r.low <= r.high for r in found.values())


def test_no_questions(spark):
    questions, history = (scan_table(spark, t, data_dir("odd")) for t in ("questions", "post_history"))
    assert {tuple(r)[1:] for r in confidence.factor_confidence(questions, history, year=1999).collect()} == {(0, 0, None, None, None)}
