"""Stored jobs: reruns, partial refreshes and resumed backfills equal one full run."""

from __future__ import annotations

import json
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from qalens.operators.dedup import current_questions
from qalens.plans import jobs, marts, reports
from qalens.sources import schemas
from qalens.sources.tables import scan_table
from tests.conftest import data_dir


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_in_pieces_equals_full_rebuild(spark, folder):
    q = scan_table(spark, "questions", data_dir(folder))
    days = sorted(r.day for r in marts.question_days(q).collect())
    path = _scratch() + "/daily"
    # Refresh in an odd order, some days twice, one day through the one-day job.
    marts.refresh_daily_metrics(spark, q, days[len(days) // 2:], path)
    marts.refresh_daily_metrics(spark, q, days[: len(days) // 2 + 3], path)
    marts.refresh_daily_metrics(spark, q, [days[0]], path)
    marts.refresh_daily_metrics(spark, q, [days[0]], path)
    stored = marts.read_daily_metrics(spark, path)
    full = marts.daily_tag_metrics(q)
    assert _rows(stored) == _rows(full, stored.columns)


def test_refresh_of_an_empty_day_changes_nothing(spark, sf001):
    q = scan_table(spark, "questions", sf001)
    path = _scratch() + "/daily"
    marts.refresh_daily_metrics(spark, q, None, path)
    before = _rows(marts.read_daily_metrics(spark, path))
    marts.refresh_daily_metrics(spark, q, [date(1990, 1, 1)], path)
    assert _rows(marts.read_daily_metrics(spark, path)) == before


def test_days_that_lost_their_questions_disappear(spark, sf001):
    q = scan_table(spark, "questions", sf001)
    days = sorted(r.day for r in marts.question_days(q).collect())
    fewer = q.where(~F.to_date("creation_date").isin(days[:2]))
    for refreshed in (days[:3], None):
        path = _scratch() + "/daily"
        marts.refresh_daily_metrics(spark, q, None, path)
        marts.refresh_daily_metrics(spark, fewer, refreshed, path)
        stored = marts.read_daily_metrics(spark, path)
        assert _rows(stored) == _rows(marts.daily_tag_metrics(fewer), stored.columns)


def test_a_stopped_fill_goes_on_with_the_day_that_failed(spark, sf001, monkeypatch):
    q = scan_table(spark, "questions", sf001)
    days = sorted(r.day for r in marts.question_days(q).collect())
    path, refreshed, refresh = _scratch() + "/daily", [], marts.refresh_daily_metrics

    def failing(spark, questions, days, path):
        if len(refreshed) == 2 * 100:
            raise OSError("lost")
        refresh(spark, questions, days, path)
        refreshed.extend(days)

    monkeypatch.setattr(marts, "refresh_daily_metrics", failing)
    with pytest.raises(OSError):
        marts.fill_daily_metrics(spark, q, path, days_per_step=100)
    monkeypatch.setattr(marts, "refresh_daily_metrics", lambda *a: (refresh(*a), refreshed.extend(a[2])))
    marts.fill_daily_metrics(spark, q, path)
    marts.fill_daily_metrics(spark, q, path)
    assert refreshed == days  # in order, and each day once
    stored = marts.read_daily_metrics(spark, path)
    assert _rows(stored) == _rows(marts.daily_tag_metrics(q), stored.columns)


def test_typed_load_keeps_rows_and_the_legacy_table(spark, odd):
    listed = marts.load_typed_tables(spark, odd, _scratch(), ["votes", "users"]).collect()
    for name in ("votes", "users"):
        rows = scan_table(spark, name, odd)
        got = sorted((r for r in listed if r.table_name == name), key=lambda r: r.position)
        assert [r.column_name for r in got] == schemas.DELIVERED[name].names
        assert {r.rows for r in got} == {rows.count()}
        assert {r.column_name: r.nulls for r in got}["id"] == rows.where("id is null").count()
    legacy = spark.catalog.getTable(f"{marts.DATABASE}.{marts.LEGACY_TABLE}")
    assert legacy.description == schemas.DESCRIPTIONS[marts.LEGACY_TABLE]


def test_a_repeated_merge_gives_the_same_table(spark, sf001):
    rows = scan_table(spark, "questions", sf001).where("id is not null").select(*marts.UPSERT_COLUMNS)
    folder = _scratch()
    first = current_questions(rows.where("id % 2 = 0"))
    first.write.parquet(f"{folder}/first")
    table = marts.declare_table(spark, "merges", "questions", f"{folder}/first", first.schema)
    one, two = (marts.upsert_questions(spark, rows, table, folder) for _ in range(2))
    assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, two.collect()))
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect())) == sorted(map(str, current_questions(rows).collect()))


def test_backfill_resumes_without_redoing_years(spark, sf001):
    t = {n: scan_table(spark, n, sf001) for n in ("questions", "answers", "post_history")}
    path = _scratch() + "/backfill"
    jobs.backfill_yearly_reports(spark, t["questions"], t["answers"], t["post_history"], path,
                                 years=(2021,))
    summary = jobs.backfill_yearly_reports(spark, t["questions"], t["answers"],
                                           t["post_history"], path, years=(2020, 2021, 2022))
    finished = [r.year for r in spark.read.parquet(f"{path}/finished").collect()]
    assert sorted(finished) == [2020, 2021, 2022]
    for year in (2020, 2021, 2022):
        got = [json.loads(r.row) for r in
               jobs.read_backfilled(spark, path, "weekend_effect", year).collect()]
        want = [r.asDict() for r in reports.weekend_effect(t["questions"], year).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
    assert {(r.report, r.year) for r in summary.collect()} == {
        (n, y) for n in jobs.BACKFILL_REPORTS for y in (2020, 2021, 2022)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_write_partitioned_round_trip(spark, folder):
    q = scan_table(spark, "questions", data_dir(folder))
    path = _scratch() + "/questions"
    marts.write_partitioned(spark, q, path)
    back = spark.read.parquet(path)
    cur = current_questions(q)
    cols = ["id", "last_activity_date", "score", "tags"]
    assert _rows(back, cols) == _rows(cur, cols)
    profile = marts.partition_profile(spark, path, "questions").collect()
    assert {r.partition_column for r in profile} == {"creation_day"}
    assert sum(r.rows for r in profile) == cur.count()


def test_partition_profile_of_unpartitioned_table(spark, odd):
    q = scan_table(spark, "questions", odd)
    path = _scratch() + "/plain"
    q.write.parquet(path)
    profile = marts.partition_profile(spark, path, "questions").collect()
    assert len(profile) == 1
    assert profile[0].partition_column is None and profile[0].partition_value is None
    assert profile[0].rows == q.count()


def test_partition_columns_from_file_paths():
    files = ["file:/data/env=prod/questions/creation_day=2020-01-01/part-0.parquet"]
    assert marts.partition_columns("/data/env=prod/questions", files) == ["creation_day"]
    assert marts.partition_columns("/data/q", ["file:/data/q/part-0.parquet"]) == []
    assert marts.partition_columns("/data/q", []) == []
