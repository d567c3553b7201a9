"""Tag sets and turning points against direct computations over all questions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from qalens.plans import tag_patterns
from qalens.sources.tables import scan_table
from tests.conftest import data_dir


def current(questions):
    found = {}
    for r in questions.select("id", "last_activity_date", "creation_date", "tags", "answer_count", "accepted_answer_id").collect():
        if r.id is not None and (r.id not in found or r.last_activity_date > found[r.id].last_activity_date):
            found[r.id] = r
    return [(r, sorted({t for t in r.tags.split("|") if t}, key=str.encode)) for r in found.values() if r.tags is not None]


def rounded(value, places):
    return None if value is None else float(Decimal(value.numerator * 10**places / Decimal(value.denominator)).quantize(Decimal(1), ROUND_HALF_UP) / 10**places)


@pytest.mark.parametrize("folder,least", [("sf0.01", 3), ("odd", 2)])
def test_tag_sets(spark, folder, least):
    questions = scan_table(spark, "questions", data_dir(folder))
    carried = defaultdict(list)
    for r, tags in current(questions):
        for size in range(2, len(tags) + 1):
            for tag_set in combinations(tags, size):
                carried[tag_set].append((r, set(tags)))
    expected = set()
    for tag_set, rows in carried.items():
        if len(rows) >= least and len(set.intersection(*[tags for _, tags in rows])) == len(tag_set):
            answers = [r.answer_count for r, _ in rows if r.answer_count is not None]
            accepted = sum(r.accepted_answer_id is not None for r, _ in rows)
            expected.add(("|".join(tag_set), len(tag_set), len(rows), rounded(Fraction(sum(answers), len(answers)) if answers else None, 2),
                          rounded(Fraction(accepted, len(rows)), 4)))
    assert expected and set(map(tuple, tag_patterns.frequent_tag_sets(questions, least).collect())) == expected


def test_no_questions_no_sets(spark):
    assert tag_patterns.frequent_tag_sets(scan_table(spark, "questions", data_dir("odd")).limit(0)).count() == 0


@pytest.mark.parametrize("folder,least", [("sf0.01", 75), ("odd", 10)])
def test_every_question_counts_in_one_run(spark, folder, least):
    questions = scan_table(spark, "questions", data_dir(folder))
    months = defaultdict(Counter)
    good = defaultdict(Counter)
    for r, tags in current(questions):
        for tag in tags:
            month = r.creation_date.date().replace(day=1)
            months[tag][month] += 1
            good[tag][month] += r.accepted_answer_id is not None
    found = defaultdict(list)
    for r in tag_patterns.acceptance_turning_points(questions, least).collect():
        held = [m for m in months[r.tag] if r.from_month <= m <= r.to_month]
        assert (r.questions, r.accepted) == (sum(months[r.tag][m] for m in held), sum(good[r.tag][m] for m in held))
        assert r.accepted_rate == r.accepted / r.questions and {r.from_month, r.to_month} <= set(held)
        found[r.tag].append(r.questions)
    assert {t: sum(n) for t, n in found.items()} == {t: n.total() for t, n in months.items() if n.total() >= least}


def test_divisions_cost_the_least():
    draw = random.Random(8)
    for _ in range(60):
        n = [draw.choice((1, 2, 40, 300)) for _ in range(draw.randint(1, 8))]
        a = [draw.choice((0, x, x // 2, draw.randint(0, x))) for x in n]
        best = None
        for cuts in (c for k in range(len(n)) for c in combinations(range(1, len(n)), k)):
            runs = list(zip((0, *cuts), (*cuts, len(n))))
            cost = sum(sum(a[i:j]) * (sum(n[i:j]) - sum(a[i:j])) / sum(n[i:j]) + 0.5 * math.log(sum(n)) for i, j in runs)
            key = (round(cost, 8), len(runs), [j for _, j in runs])
            best = min(best or (key, runs), (key, runs))
        assert tag_patterns.level_runs(np.array(n), np.array(a)) == [(i, j - 1) for i, j in best[1]]
