"""Table sizes, view quantiles, asker counts and cleaned profiles against direct computations."""

from __future__ import annotations

import bisect
import re
import tempfile
from datetime import datetime
from pathlib import Path

import pytest
from qalens.plans import community


def test_cleaned_profiles(spark):
    """The profiles are made up for the test."""
    early, late = datetime(2015, 1, 1), datetime(2016, 1, 1)
    rows = [(1, "  Ada \t  L ", " 36 ", "Paris ,France", early, late), (2, "", "36.5", "  ", late, early),
            (3, None, None, None, None, late), (4, "x", "9" * 30, "a,b , c", late, late)]
    users = spark.createDataFrame(rows, "id long, display_name string, age string, location string, "
                                        "creation_date timestamp, last_access_date timestamp")
    assert sorted(tuple(r) for r in community.user_profile_cleanup(users).collect()) == [
        (1, "Ada L", 36, "Paris, France", False), (2, "", None, None, True), (3, None, None, None, None), (4, "x", None, "a, b, c", False)]
