"""Suggested answerers against always naming those with the most earlier answers."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from qalens.operators.dedup import current_questions
from qalens.plans import routing
from qalens.sources.tables import scan_table
from tests.conftest import data_dir

CUT = datetime(2021, 1, 1)


def _hits(questions, answers):
    """Hits of the suggestions and of the most frequent answerers, counted in Python; also checks the rows."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    named = defaultdict(dict)
    for r in routing.suggest_answerers(questions, answers, path).collect():
        assert r.rank not in named[r.question_id]
        named[r.question_id][r.rank] = r.user_id
    given = {r.id: r for r in answers.select("id", "parent_id", "creation_date", "owner_user_id").collect()
             if r.owner_user_id is not None and r.creation_date is not None}
    earlier = Counter(r.owner_user_id for r in given.values() if r.creation_date < CUT)
    common = {u for u, _ in sorted(earlier.items(), key=lambda x: (-x[1], x[0]))[:10]}
    answerers = defaultdict(set)
    for r in given.values():
        answerers[r.parent_id].add(r.owner_user_id)
    asked = [r for r in current_questions(questions).select("id", "creation_date", "owner_user_id").collect()
             if r.creation_date is not None and r.creation_date >= CUT]
    assert set(named) == {r.id for r in asked}
    for r in asked:
        users = named[r.id]
        assert sorted(users) == list(range(1, min(10, len(earlier.keys() - {r.owner_user_id})) + 1))
        assert len(set(users.values())) == len(users) and set(users.values()) <= earlier.keys() - {r.owner_user_id}
    return (sum(bool(answerers[r.id] & set(named[r.id].values())) for r in asked),
            sum(bool(answerers[r.id] & common) for r in asked))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_suggestions_keep_up_with_the_most_frequent_answerers(spark, folder):
    found, common = _hits(*(scan_table(spark, t, data_dir(folder)) for t in ("questions", "answers")))
    assert found >= 0.9 * common


def test_answerers_who_keep_to_tags_are_found(spark):
    """The posts are made up for the test: every tag has three answerers of its own, and one tag a third of all questions."""
    draw, questions, answers = random.Random(5), [], []
    for i in range(3000):
        at = datetime(2017, 1, 1) + timedelta(hours=16 * i)
        tag = 0 if i % 3 == 0 else draw.randrange(1, 40)
        questions.append((i, at, at, 9000 + i % 50, f"t{tag}" + "|common" * (i % 2)))
        answers.append((10_000 + i, i, at, 3 * tag + draw.randrange(3)))
    questions.append((5000, datetime(2022, 1, 1), datetime(2022, 1, 1), None, None))
    found, common = _hits(
        spark.createDataFrame(questions, "id long, creation_date timestamp, last_activity_date timestamp, owner_user_id long, tags string"),
        spark.createDataFrame(answers, "id long, parent_id long, creation_date timestamp, owner_user_id long"))
    assert found >= 2 * common and found >= 0.95 * sum(q[1] >= CUT for q in questions)


def test_scores_are_spread_over_tasks(spark):
    """Tags are small, but each names many users by every caution. The posts are made up for the test."""
    rankings = spark.createDataFrame([("", u, 10, 1000, 0.01) for u in range(100)], "tag string, user_id long, answers long, tag_answers long, share double")
    asked = spark.createDataFrame([(i, None, f"t{i}") for i in range(400)], "id long, owner_user_id long, tags string")
    found = routing.suggested(rankings, asked, [10.0, 100.0])
    assert found.count() == 400 * 2 * 10
    assert found.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
