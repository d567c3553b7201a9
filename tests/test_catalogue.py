"""Warehouse tables in the catalogue, and keys and copies told apart by row digests."""

from __future__ import annotations

import tempfile

import pytest

from qalens.plans import marts
from qalens.sources import schemas


def test_catalogue_holds_every_table_with_its_description(spark):
    listed = marts.create_tables(spark, "declared_tables")
    assert {r.table_name for r in listed.collect()} == set(schemas.CATALOGUE)
    for name, text in schemas.DESCRIPTIONS.items():
        assert spark.catalog.getTable(f"declared_tables.{name}").description == text
    assert spark.table("declared_tables.users").columns == schemas.USERS.names


def test_legacy_posts_are_replaced_by_a_later_load(spark):
    row = dict.fromkeys(schemas.POST_COLUMNS)
    answers = spark.createDataFrame([row | {"id": 7, "answer_count": "12"}, row | {"id": 8, "answer_count": "x"}, row], schemas.ANSWERS)
    for questions in ([row | {"id": 1, "parent_id": "5"}], [row | {"id": 2, "parent_id": ""}, row]):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/posts"
        marts.legacy_posts(spark, spark.createDataFrame(questions, schemas.QUESTIONS), answers, folder, "legacy")
    found = spark.table("legacy.stackoverflow_posts").select("id", "parent_id", "answer_count").collect()
    assert sorted(map(tuple, found)) == [(2, None, None), (7, None, 12), (8, None, None)]
