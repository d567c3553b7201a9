"""Time filters reach the scan; hand-worked rows where nulls decide; arrival order in blocks."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from qalens.plans import community, reports
from qalens.sources.tables import scan_table


def _pushed(df) -> str:
    plan = df._jdf.queryExecution().toString()
    return plan[plan.index("Physical Plan"):]


@pytest.mark.parametrize("report", [
    reports.worst_tags, reports.best_tags, reports.weekend_effect, reports.compare_cohorts, reports.answer_ratio_yoy,
    reports.tag_exclusivity])
def test_time_filters_reach_the_scan(spark, sf001, report):
    assert "GreaterThanOrEqual(creation_date" in _pushed(report(scan_table(spark, "questions", sf001)))


def test_unanswered_questions_never_count_as_answered(spark):
    q = spark.createDataFrame([(i, datetime(2022, 1, 1), datetime(2022, 1, 1)) for i in (1, 2, 3)],
                              "id long, creation_date timestamp, last_activity_date timestamp")
    a = spark.createDataFrame([(1, datetime(2022, 1, 3, 1)), (2, datetime(2021, 12, 31))], "parent_id long, creation_date timestamp")
    rows = community.answer_survival(q, a, horizon=3).orderBy("day").collect()
    assert [(r.questions, r.answered_by_day, r.unanswered_pct) for r in rows] == [(3, 1, 66.67), (3, 1, 66.67), (3, 2, 33.33), (3, 2, 33.33)]


def test_threads_hold_every_answer_and_comment_once(spark, sf001):
    t = {n: scan_table(spark, n, sf001) for n in ("questions", "answers", "comments")}
    threads = community.question_threads(t["questions"], t["answers"], t["comments"]).cache()
    known = t["questions"].select("id").distinct()
    answers = t["answers"].join(known, F.col("parent_id") == known["id"], "left_semi").select("id").distinct()
    assert threads.count() == known.where("id is not null").count()
    assert threads.select(F.explode("answers.id")).count() == answers.count()
    posts = known.union(answers).withColumnRenamed("id", "_id")
    said = t["comments"].join(posts, F.col("post_id") == F.col("_id"), "left_semi").select("id").distinct()
    inner = threads.select(F.explode(F.concat("comments.id", F.flatten("answers.comments").getField("id"))))
    assert inner.count() == inner.distinct().count() == said.count()
