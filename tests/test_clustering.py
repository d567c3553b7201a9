"""Clustered question files: the curve, the stored rows and the measured share of skipped files."""

from __future__ import annotations

import itertools
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from qalens.operators.dedup import current_questions
from qalens.plans import clustering
from qalens.sources.storage import data_files
from qalens.sources.tables import scan_table
from tests.conftest import data_dir


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_each_step_of_the_curve_leads_to_a_neighbouring_cell(spark):
    cells = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(7).cast("int").alias(c) for i, c in enumerate("xyz")])
    walk = cells.withColumn("at", clustering.curve_position([F.col(c) for c in "xyz"], levels=3)).orderBy("at").collect()
    assert [r["at"] for r in walk] == list(range(512))
    assert all(sum(abs(a[c] - b[c]) for c in "xyz") == 1 for a, b in itertools.pairwise(walk))


def _check(spark, questions, path):
    clustering.write_clustered(spark, questions, path)
    back, want = spark.read.parquet(path), current_questions(questions)
    assert back.columns == want.columns and back.count() == want.count()
    assert back.exceptAll(want).isEmpty()
    got = {r.filter_column: r for r in clustering.skipped_files(spark, path).collect()}

    held = {}
    for row in back.select(F.col("_metadata.file_path").alias("file"), *[v.alias(n) for n, v in clustering.filters().items()]).collect():
        held.setdefault(row.file, []).append(row)
    for name in clustering.filters():
        per_file = [[r[name] for r in rows if r[name] is not None] for rows in held.values()]
        values = {v for file in per_file for v in file}
        reads = sum(min(file) <= v <= max(file) for file in per_file if file for v in values)
        row = got[name]
        assert (row.distinct_values, row.files) == (len(values), data_files(spark, path).count())
        if values:
            assert row.avg_files_read == pytest.approx(reads / len(values))
            assert row.skipped_pct == pytest.approx(100 - 100 * reads / len(values) / row.files)
        else:
            assert row.avg_files_read is None and row.skipped_pct is None
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_come_back_and_filters_skip_files(spark, folder):
    got = _check(spark, scan_table(spark, "questions", data_dir(folder)), _scratch() + "/questions")
    assert all(r.files >= 64 for r in got.values())
    assert all(r.skipped_pct >= 50 for r in got.values() if r.distinct_values >= 500)


def test_hot_values_and_owners_that_follow_the_date(spark):
    # Made up: a third of all questions has one owner and one tag string; other owners rise with the day.
    start = datetime(2015, 1, 1)
    rows = [(i, start + timedelta(hours=9 * i), "python" if i % 3 == 0 else f"python|{i * 7919 % 1000}", 7 if i % 3 == 0 else i)
            for i in range(6000)]
    questions = spark.createDataFrame(rows, "id long, creation_date timestamp, tags string, owner_user_id long").withColumn(
        "last_activity_date", F.col("creation_date"))
    got = _check(spark, questions, _scratch() + "/questions")
    assert all(r.skipped_pct >= 50 for r in got.values())


def test_few_questions_have_a_file_each_and_none_give_nulls(spark, sf001):
    questions = scan_table(spark, "questions", sf001)
    few = questions.where("id is not null").orderBy("id").limit(5)
    got = _check(spark, few, _scratch() + "/few")
    assert got["tags"].files == few.select("id").distinct().count()
    clustering.write_clustered(spark, questions.where("false"), path := _scratch() + "/none")
    assert [r.skipped_pct for r in clustering.skipped_files(spark, path).collect()] == [None] * 3
