"""Periods answered from daily summaries against the questions themselves."""

from __future__ import annotations

import tempfile
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from qalens.plans import summaries
from qalens.sources.tables import scan_table
from tests.conftest import data_dir


def new_path() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/summaries"


def current(questions, *columns):
    found = {}
    for r in questions.select("id", "last_activity_date", "creation_date", *columns).collect():
        if r.id is not None and (r.id not in found or r.last_activity_date > found[r.id].last_activity_date):
            found[r.id] = r
    return found.values()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_times_of_all_periods(spark, folder):
    questions, answers = (scan_table(spark, t, data_dir(folder)) for t in ("questions", "answers"))
    first = defaultdict(lambda: datetime.max)
    for r in answers.select("parent_id", "creation_date").collect():
        first[r.parent_id] = min(first[r.parent_id], r.creation_date)
    minutes = defaultdict(list)
    for q in current(questions):
        if q.id in first:
            minutes[q.creation_date.date()].append(int((first[q.id] - q.creation_date).total_seconds() / 60))
    path = new_path()
    summaries.summarise_response_times(questions, answers, path)
    found = {(r.last_day, r.days): r for r in summaries.response_time_periods(summaries.daily_summaries(spark, path)).collect()}
    expected, day = 0, min(minutes)
    while day <= max(minutes):
        for days in (7, 30, 365):
            held = sorted(m for i in range(days) for m in minutes.get(day - timedelta(i), ()))
            if held:
                row, expected = found[day, days], expected + 1
                assert row.answered == len(held)
                for p, value in ((0.5, row.p50_minutes), (0.9, row.p90_minutes)):
                    assert value in held
                    assert bisect_left(held, value) <= (p + 0.01) * len(held) and bisect_right(held, value) >= (p - 0.01) * len(held)
        day += timedelta(1)
    assert len(found) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_askers_of_all_quarters(spark, folder):
    questions = scan_table(spark, "questions", data_dir(folder))
    askers = defaultdict(set)
    for q in current(questions, "owner_user_id"):
        if q.owner_user_id is not None:
            askers[date(q.creation_date.year, (q.creation_date.month - 1) // 3 * 3 + 1, 1)].add(q.owner_user_id)
    path = new_path()
    summaries.summarise_askers(questions, path)
    found = summaries.asker_turnover(summaries.daily_summaries(spark, path)).collect()
    assert {tuple(r) for r in found} == {
        (a, b, len(askers[a] & askers[b]), len(askers[a] - askers[b]), len(askers[b] - askers[a]))
        for a in askers for b in askers if a < b}


def test_large_sets_stay_within_the_stated_error(spark):
    rows = spark.range(600_000).selectExpr(
        "id", "timestamp'2020-02-01' as last_activity_date", "if(id < 300000, timestamp'2020-01-05', timestamp'2020-04-05') as creation_date",
        "if(id < 300000, id, id - 100000) as owner_user_id")
    answers = rows.selectExpr("id as parent_id", "creation_date + make_interval(0, 0, 0, 0, 0, pmod(xxhash64(id), 100000)) as creation_date")
    path, other = new_path(), new_path()
    summaries.summarise_askers(rows, path)
    changed = summaries.asker_turnover(summaries.daily_summaries(spark, path)).first()
    for value, exact in zip(changed[2:], (100_000, 200_000, 200_000)):
        assert abs(value - exact) <= 0.02 * 500_000
    summaries.summarise_response_times(rows, answers, other)
    for r in summaries.response_time_periods(summaries.daily_summaries(spark, other), [100]).where("answered = 600000").collect():
        assert abs(r.p50_minutes - 50_000) < 1000 and abs(r.p90_minutes - 90_000) < 1000


def test_a_day_is_replaced_alone(spark):
    asked = lambda *rows: spark.createDataFrame(
        [(i, datetime(2021, 1, 9), datetime(2021, 1, day), owner) for i, day, owner in rows],
        "id long, last_activity_date timestamp, creation_date timestamp, owner_user_id long")
    path = new_path()
    summaries.summarise_askers(asked((1, 3, 7), (2, 4, 8)), path)
    summaries.summarise_askers(asked((1, 3, 9), (3, 3, 9), (2, 4, 1), (5, 4, 2)), path, [date(2021, 1, 3), date(2021, 1, 5)])
    assert {(r.day.day, r.asked) for r in summaries.daily_summaries(spark, path).collect()} == {(3, 2), (4, 1), (5, None)}
    summaries.summarise_askers(asked(), path, [date(2021, 1, 3)])
    stored = summaries.daily_summaries(spark, path)
    assert summaries.askers_between(stored, date(2021, 1, 1), date(2021, 1, 31)).selectExpr("theta_sketch_estimate(askers)").first()[0] == 1
    assert summaries.asker_turnover(stored).count() == 0
