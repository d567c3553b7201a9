"""The stored star schema against full rebuilds, with a run that breaks off in between."""

from __future__ import annotations

import tempfile
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from qalens.functions.columns import utc_instant
from qalens.plans import marts, star_schema
from qalens.sources.tables import scan_table
from tests.conftest import data_dir


def rebuilt(questions, catalog, months):
    """Each load's figures from all rows up to it, held in Python."""
    columns = ["id", "last_activity_date", "creation_date", "tags"]
    rows = [r for r in questions.select(*columns).collect() if r.id is not None]
    names, stored, out = {r.tag_name for r in catalog.collect()}, {}, []
    for month in months:
        new = {}
        for r in rows:
            if r.last_activity_date.date().replace(day=1) == month and (r.id not in new or r.last_activity_date > new[r.id].last_activity_date):
                new[r.id] = r
        changed = len(new.keys() & stored.keys())
        stored |= new
        pieces = [[t for t in (r.tags or "").split("|") if t] for r in stored.values()]
        tags, days = {t for p in pieces for t in p}, [r.creation_date.date() for r in stored.values()]
        out.append((month, len(new) - changed, changed, len(stored), sum(map(len, pieces)), len(tags), len(tags & names),
                    (max(days) - min(days)).days + 1))
    return out


def test_loads_equal_rebuilds_after_a_stop(spark, monkeypatch):
    questions, catalog = (scan_table(spark, t, data_dir("odd")) for t in ("questions", "tag_catalog"))
    # Later versions made for the test: other tags, or none.
    newer = questions.where("id % 7 = 0").withColumn("last_activity_date", F.expr("last_activity_date + interval 300 days")).withColumn(
        "tags", F.when(F.col("id") % 2 == 0, F.lit("dbt|only-later|dbt")))
    questions = questions.unionByName(newer)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/star"
    months = sorted({r[0].date().replace(day=1) for r in questions.where("id is not null").select("last_activity_date").collect()})
    half = len(months) // 2
    star_schema.refresh_star_schema(spark, questions, catalog, path, months[:half])
    with monkeypatch.context() as broken:
        broken.setattr(star_schema, "_load_figures", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            star_schema.refresh_star_schema(spark, questions, catalog, path, months[:half + 3])
    assert star_schema.finished_loads(spark, path).count() == half
    found = star_schema.refresh_star_schema(spark, questions, catalog, path)
    expected = rebuilt(questions, catalog, months)
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(row[2] for row in expected[half:]) > 0  # questions of the first run changed later
    assert sorted(map(tuple, star_schema.refresh_star_schema(spark, questions, catalog, path).collect())) == expected

    rows = lambda df: sorted(map(repr, df.collect()))
    facts = marts.question_fact(questions)
    assert rows(star_schema.stored_facts(spark, path).select(*facts.columns)) == rows(facts)
    bridge = star_schema.stored_bridge(spark, path)
    assert rows(bridge) == rows(marts.question_tag_bridge(questions).select(*bridge.columns))
    tags = star_schema.stored_tags(spark, path, catalog)
    assert rows(tags) == rows(marts.tag_dimension(questions, catalog).select(*tags.columns))
    assert rows(star_schema.stored_dates(spark, path)) == rows(marts.date_dimension(questions.where("id is not null")))


def test_only_months_of_changed_questions_are_read(spark):
    questions, catalog = (scan_table(spark, t, data_dir("sf0.001")) for t in ("questions", "tag_catalog"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/star"
    day = date(2019, 5, 1)
    star_schema.refresh_star_schema(spark, questions.where(F.col("last_activity_date") < utc_instant(day)), catalog, path)
    late = questions.where(F.col("creation_date").between(utc_instant(day - timedelta(400)), utc_instant(day - timedelta(380)))).withColumn(
        "last_activity_date", utc_instant(day + timedelta(3)))
    changes = star_schema._signed_facts(spark, late, [day], path)
    read = {f.split("created=")[1][:7] for f in changes.inputFiles() if "created=" in f}
    assert read <= {"2018-03", "2018-04"}
    assert changes.groupBy("question_id").agg(F.sum("sign").alias("n")).where("n not in (0, 1)").isEmpty()
