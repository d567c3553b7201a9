"""Bucketed sessionization against a plain per-user loop, with buckets much
shorter than the gap so that sessions cross many bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from qalens.plans import community

MIN = 60_000_000


def _loop_sessions(rows, gap):
    out = {}
    by_user = {}
    for u, t, p in rows:
        by_user.setdefault(u, []).append((t, p))
    for u, evs in by_user.items():
        evs.sort()
        cur = None
        for t, p in evs:
            if cur is None or (t - cur["end"]).total_seconds() * 1e6 > gap:
                cur = {"start": t, "end": t, "n": 0, "posts": set()}
                out[(u, t)] = cur
            cur["end"] = t
            cur["n"] += 1
            cur["posts"].add(p)
    return {k: (v["end"], v["n"], len(v["posts"])) for k, v in out.items()}


def test_bucketed_sessions_equal_loop(spark):
    # Made-up activity for the test: a very active user with long runs,
    # steps of exactly the gap, repeated instants and long pauses, plus
    # a few quiet users.
    rng = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    rows = []
    t = base
    for _ in range(3000):
        t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 30, 31, 45, 200]))
        rows.append((1, t, rng.randint(1, 50)))
    for u in (2, 3, 4):
        t = base
        for _ in range(40):
            t += dt.timedelta(minutes=rng.choice([0, 10, 30, 31, 600]))
            rows.append((u, t, rng.randint(1, 5)))
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, post_id long")
    want = _loop_sessions(rows, 30 * MIN)
    for bucket in (7 * MIN, 60 * MIN, 24 * 60 * MIN):
        got = {(r.user_id, r.session_start): (r.session_end, r.events, r.distinct_posts)
               for r in community.sessionize(df, 30 * MIN, bucket).collect()}
        assert got == want, bucket
