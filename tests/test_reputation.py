"""Reputation rebuilt from votes, on a few hand-made posts whose points are
worked out by hand."""

from __future__ import annotations

import datetime as dt

from qalens.plans import community

T = dt.datetime


def test_points_per_rule(spark):
    # Made-up posts and votes for the test. User 1 asks questions 10 (2018)
    # and 11 (2020); user 2 answers 10 with answer 20, user 1 answers own
    # question 11 with answer 21; answer 22 belongs to user 3, who is not in
    # the users table.
    questions = spark.createDataFrame([
        (10, T(2018, 1, 1), T(2018, 1, 1), 1),
        (10, T(2018, 1, 2), T(2018, 1, 1), 1),
        (11, T(2020, 1, 1), T(2020, 1, 1), 1),
    ], "id long, last_activity_date timestamp, creation_date timestamp, owner_user_id long")
    answers = spark.createDataFrame([
        (20, 2, 10), (20, 2, 10), (21, 1, 11), (22, 3, 11),
    ], "id long, owner_user_id long, parent_id long")
    users = spark.createDataFrame([(1, 100), (2, 50), (4, 1)], "id long, reputation long")
    rows = []
    vid = 0

    def vote(post, day, kind, times=1):
        nonlocal vid
        for _ in range(times):
            vid += 1
            rows.append((vid, T(*day), post, kind))

    vote(10, (2018, 5, 1), 2, 3)     # 3 question up votes before the change: user 1 +15
    vote(11, (2020, 5, 1), 2, 2)     # 2 after it: user 1 +20
    vote(10, (2018, 5, 1), 3)        # down vote: user 1 -2
    vote(20, (2019, 1, 1), 2, 25)    # 25 answer up votes in one day: user 2 capped at +200
    vote(20, (2019, 1, 2), 2, 1)     # next day: user 2 +10
    vote(20, (2019, 1, 1), 1)        # accepted: user 2 +15, asker user 1 +2 (uncapped)
    vote(21, (2020, 6, 1), 1)        # self-accept: nothing
    vote(22, (2020, 6, 1), 2)        # answer up vote: user 3 +10
    vote(10, (2020, 6, 1), 5)        # favourite: nothing
    vote(99, (2020, 6, 1), 2)        # unknown post: nothing
    votes = spark.createDataFrame(rows, "id long, creation_date timestamp, post_id long, vote_type_id long")

    got = {r.user_id: (r.stored_reputation, r.rebuilt_reputation, r.difference)
           for r in community.reputation_from_votes(votes, questions, answers, users).collect()}
    assert got == {
        1: (100, 1 + 15 + 20 - 2 + 2, 100 - 36),
        2: (50, 1 + 200 + 10 + 15, 50 - 226),
        3: (None, 1 + 10, None),
        4: (1, 1, 0),
    }
