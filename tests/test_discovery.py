"""Found keys and references against direct checks of all values."""

from __future__ import annotations

import tempfile
from itertools import combinations

import pytest

from qalens.plans import discovery


def directly(rows, columns):
    rows = set(rows)
    for size in range(1, len(columns) + 1):
        found = [",".join(sorted(columns[i] for i in s)) for s in combinations(range(len(columns)), size)
                 if len({tuple(r[i] for i in s) for r in rows}) == len(rows)]
        if found:
            return {(key, size, len(rows)) for key in found}


def test_keys_of_small_tables(spark):
    schema = "b string, a long, c string"
    for rows in ([], [("x", 1, None)] * 3, [(b, a, c) for b in ("x", "X ", None) for a in (1, 2, None) for c in ("", None)],
                 [("x", i // 7, str(i % 7)) for i in range(49)] * 2):
        keys, count = discovery.smallest_keys(spark.createDataFrame(rows, schema), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/keys", 5)
        assert {(",".join(k), len(k), count) for k in keys} == directly(rows, ["b", "a", "c"])
