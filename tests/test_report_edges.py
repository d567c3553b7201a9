"""The acceptance reports on twelve hand-made questions that sit on every
boundary: year edges, length and latency bucket edges, null scores and
counts, repeated and reordered tags, an empty tag string, gap years and a
zero previous ratio. Expected rows were worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from qalens.plans import reports
from qalens.sources import schemas

QUESTIONS = """\
1,2022-01-01 00:00:00,python,2,101,1,100,0,499
2,2022-01-02 10:00:50,python|pandas,1,103,0,50,1,500
3,2022-01-03 10:00:00,pandas|python,1,,-1,10,2,1500
4,2022-01-04 10:00:00,python|pandas,1,,,20,,1501
5,2022-01-05 10:00:00,dbt,1,106,3,0,0,
6,2022-01-06 10:00:00,NULL,1,,0,5,1,0
7,2022-01-07 10:00:00,r|r,1,,2,5,0,10
8,2022-12-31 00:00:00,python,,,-2,300,0,600
9,2022-12-31 00:00:01,python,1,109,0,100,3,600
10,2020-06-01 00:00:00,python,3,110,5,500,0,600
11,2021-06-01 00:00:00,dbt,0,,0,0,0,600
12,2022-03-01 00:00:00,,0,999,0,1,0,600"""

ANSWERS = """\
101,1,2022-01-01 00:15:00
102,1,2022-01-03 00:00:00
103,2,2022-01-02 10:15:10
104,3,2022-01-03 11:00:59
105,4,2022-01-04 11:01:00
106,5,2022-01-06 10:00:59
107,6,2022-01-07 10:01:00
108,7,2022-01-07 09:00:00
109,9,2023-01-01 00:00:00
110,10,2020-06-02 00:00:00
111,404,2022-02-01 00:00:00"""

HISTORY = """\
1,4,2022-01-02 00:00:00
1,5,2022-01-03 00:00:00
2,2,2022-01-03 00:00:00
3,6,2022-01-04 00:00:00
5,6,2022-01-06 00:00:00
9,5,2023-01-01 00:00:00"""


def _ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def _int(s: str):
    return int(s) if s not in ("", "NULL") else None


@pytest.fixture(scope="module")
def tables(spark):
    q_rows = []
    for line in QUESTIONS.splitlines():
        i, c, tags, ac, acc, score, views, cc, blen = line.split(",")
        tags = None if tags == "NULL" else tags
        body = None if blen == "" else "x" * int(blen)
        row = {f.name: None for f in schemas.QUESTIONS.fields}
        row.update(id=int(i), creation_date=_ts(c), last_activity_date=_ts(c), tags=tags,
                   answer_count=_int(ac), accepted_answer_id=_int(acc), score=_int(score),
                   view_count=_int(views), comment_count=_int(cc), body=body, post_type_id=1)
        q_rows.append(row)
    questions = spark.createDataFrame(q_rows, schemas.QUESTIONS)
    a_rows = []
    for line in ANSWERS.splitlines():
        i, p, c = line.split(",")
        row = {f.name: None for f in schemas.ANSWERS.fields}
        row.update(id=int(i), parent_id=int(p), creation_date=_ts(c), last_activity_date=_ts(c),
                   post_type_id=2)
        a_rows.append(row)
    answers = spark.createDataFrame(a_rows, schemas.ANSWERS)
    h_rows = [(n + 1, _ts(c), int(p), int(t), None, None, None, None)
              for n, (p, t, c) in enumerate(line.split(",") for line in HISTORY.splitlines())]
    history = spark.createDataFrame(h_rows, schemas.POST_HISTORY)
    # A repeated snapshot of question 1 with an older activity date must not count.
    stale = questions.where("id = 1").withColumn(
        "last_activity_date", F.col("last_activity_date") - F.expr("INTERVAL 1 DAY"))
    return questions.unionByName(stale).unionByName(questions.where("id = 2")), answers, history


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_best_tags(tables):
    q, _, _ = tables
    assert rows(reports.best_tags(q, min_tag=2, min_combo=2)) == [
        ("Tag Combination", "python", 3, 3, 2, 1.5, 0.6667),
        ("Individual Tag", "python", 6, 6, 3, 1.2, 0.5),
        ("Tag Combination", "python|pandas", 2, 2, 1, 1.0, 0.5),
        ("Individual Tag", "pandas", 3, 3, 1, 1.0, 0.3333),
        ("Individual Tag", "r", 2, 2, 0, 1.0, 0.0),
    ]


def test_worst_tags(tables):
    q, _, _ = tables
    assert rows(reports.worst_tags(q, min_tag=2)) == [
        ("r", 2, 1.0, 0.0), ("pandas", 3, 1.0, 0.3333), ("python", 6, 1.2, 0.5)]


def test_best_tag_combinations(tables):
    q, _, _ = tables
    assert rows(reports.best_tag_combinations(q, min_combo=2)) == [("python|pandas", 2, 2, 1.0, 0.5)]


def test_answer_ratio_yoy(tables):
    q, _, _ = tables
    assert rows(reports.answer_ratio_yoy(q)) == [
        (2021, "dbt", 1, 0.0, None), (2022, "dbt", 1, 1.0, None),
        (2020, "python", 1, 3.0, None), (2022, "python", 2, 1.0, -66.67)]


def test_acceptance_rate_yoy(tables):
    q, _, _ = tables
    assert rows(reports.acceptance_rate_yoy(q)) == [
        (2021, "dbt", 1, 0.0, None), (2022, "dbt", 1, 1.0, None),
        (2020, "python", 1, 1.0, None), (2022, "python", 2, 0.5, -50.0)]


def test_compare_cohorts(tables):
    q, _, _ = tables
    assert rows(reports.compare_cohorts(q)) == [
        ("python", 4, 2.0, 0.75, 1.0, 250.0, 6.0), ("dbt", 2, 0.5, 0.5, 1.5, 0.0, None)]


def test_content_factors(tables):
    q, _, h = tables
    assert rows(reports.content_factors(q, h)) == [
        ("Body Length", "2. Medium (500-1.5k chars)", 0.6),
        ("Body Length", "3. Long (> 1.5k chars)", 0.5),
        ("Body Length", "1. Short (< 500 chars)", 0.3333),
        ("Community Score", "Zero Score", 0.75),
        ("Community Score", "Positive Score", 0.5),
        ("Community Score", "Negative Score", 0.0),
        ("Curation Status", "Curated (Edited > 0)", 0.6667),
        ("Curation Status", "Original (Never Edited)", 0.4286),
    ]


def test_weekend_effect(tables):
    q, _, _ = tables
    assert rows(reports.weekend_effect(q)) == [("Weekend", 4, 40.0, 0.75), ("Weekday", 6, 60.0, 0.3333)]


def test_engagement_velocity(tables):
    q, a, _ = tables
    assert rows(reports.engagement_velocity(q, a)) == [
        ("1. Comment Velocity", "0. Silent (Direct Answer)", 5, 0.6),
        ("1. Comment Velocity", "1. Friction (Needs Clarification)", 2, 0.5),
        ("1. Comment Velocity", "2. High Engagement (>1 Comments)", 3, 0.3333),
        ("2. Answer Latency", "1. Immediate (< 15 min)", 2, 0.5),
        ("2. Answer Latency", "2. Golden Hour (1 hour)", 2, 0.5),
        ("2. Answer Latency", "3. Same Day (24 hours)", 2, 0.5),
        ("2. Answer Latency", "4. Late (> 1 day)", 1, 0.0),
    ]


def test_unedited_share(tables):
    q, _, h = tables
    assert rows(reports.unedited_share(q, h)) == [
        ("Curated (Edited > 0)", 3, 30.0), ("Original (Never Edited)", 7, 70.0)]


def test_acceptance_by_tag_count(tables):
    q, _, _ = tables
    assert rows(reports.acceptance_by_tag_count(q)) == [(1, 5, 0.8), (2, 4, 0.25)]
