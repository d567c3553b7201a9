"""Type-2 profile history against a plain-Python version of the same rule."""

from __future__ import annotations

from datetime import datetime, timezone

from qalens.plans import marts


def _t(y: int) -> datetime:
    return datetime(y, 1, 1, tzinfo=timezone.utc).replace(tzinfo=None)


# Made-up snapshots for the test: a change, a null that stays null, a null
# that fills in, a gap and return, a row repeated within one snapshot, a
# profile that only appears late, and a row without a key.
ROWS = [
    (1, _t(2010), "ann", None), (1, _t(2011), "ann", None), (1, _t(2012), "Ann", None),
    (1, _t(2012), "Ann", None), (1, _t(2013), "Ann", None),
    (2, _t(2010), "bob", "x"), (2, _t(2012), "bob", "x"), (2, _t(2013), "bob", "x"),
    (3, _t(2010), None, None), (3, _t(2011), None, "y"),
    (4, _t(2013), "dee", "z"),
    (None, _t(2011), "nobody", None),
]
COLS = ["id", "snapshot_date", "display_name", "location"]


def brute_force(rows):
    instants = sorted({r[1] for r in rows})
    following = {a: b for a, b in zip(instants, instants[1:])}
    by_key = {}
    for k, at, *attrs in rows:
        if k is not None:
            by_key.setdefault(k, {})[at] = tuple(attrs)
    out = set()
    for k, seen in by_key.items():
        version, start, last, prev = 0, None, None, None
        for at in instants:
            cur = seen.get(at)
            if cur is not None and prev is not None and cur == prev[1] and last is not None \
                    and following.get(last) == at:
                last = at
                continue
            if prev is not None:
                out.add((k, version, *prev[1], prev[0], following.get(last)))
                prev = None
            if cur is not None:
                version += 1
                prev, last = (at, cur), at
        if prev is not None:
            out.add((k, version, *prev[1], prev[0], following.get(last)))
    return out


def test_history_matches_brute_force(spark):
    snaps = spark.createDataFrame(ROWS, "id long, snapshot_date timestamp_ntz, "
                                        "display_name string, location string")
    snaps = snaps.withColumn("snapshot_date", snaps.snapshot_date.cast("timestamp"))
    got = marts.user_scd_history(snaps, tracked=["display_name", "location"]).collect()
    rows = {(r.user_id, r.version, r.display_name, r.location, r.valid_from, r.valid_to)
            for r in got}
    expected = brute_force(ROWS)
    assert rows == expected
    assert all(r.is_current == (r.valid_to is None) for r in got)
    # Profile 2 is missing from 2011, so it has two versions with the same values.
    assert {(r.version, r.valid_from, r.valid_to) for r in got if r.user_id == 2} == {
        (1, _t(2010), _t(2011)), (2, _t(2012), None)}
    # Profile 3 fills in its location: a new version, not equal to null.
    assert len([r for r in got if r.user_id == 3]) == 2
