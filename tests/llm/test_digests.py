"""Of equal texts one row stays, also across loads."""

from uuid import uuid4

import pytest

from hourglass.llm import digests
from hourglass.session import new_table_path

SCHEMA = "doc_id long, text string, digest int"


@pytest.fixture
def index(spark):
    name = f"digests_{uuid4().hex}"
    digests.create_index(spark, name, new_table_path(spark, name), buckets=4)
    return name


def marks(spark, index, rows):
    got = digests.mark_copies(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), index)
    return sorted(((r.id, r.keep_id, r.group_size, r.kept) for r in got.collect()), key=str)


def test_longest_then_smallest_id_stays(spark, index):
    rows = [(5, "a b"), (3, "ab"), (4, " ab"), (9, "É"), (8, "É"), (1, None), (2, " \n\x0b"), (6, "ab "), (7, "a b"), (10, "Ab")]
    assert marks(spark, index, rows) == sorted([
        (5, 4, 4, False), (3, 4, 4, False), (4, 4, 4, True), (6, 4, 4, False), (9, 8, 2, False), (8, 8, 2, True),
        (1, 2, 2, False), (2, 2, 2, True), (7, 7, 1, True), (10, 10, 1, True)], key=str)


def test_later_loads_are_held_against_the_index(spark, index):
    first = [(1, "one"), (2, "two"), (3, "one")]
    want = marks(spark, index, first)
    assert marks(spark, index, first) == want, "a repeated load changes nothing"
    assert marks(spark, index, [(0, "o n e"), (4, "new"), (5, "new")]) == [(0, 1, 1, False), (4, 4, 2, True), (5, 4, 2, False)]
    assert spark.table(index).count() == 3


def test_many_copies_missing_ids_and_empty_tables(spark, index):
    assert marks(spark, index, []) == []
    got = marks(spark, index, [(i, "same " * 3) for i in range(500)] + [(None, "same" * 3), (None, "x"), (7, "y"), (7, "y")])
    assert sum(kept for *_, kept in got) == 4 and (None, 0, 501, False) in got and (None, None, 1, True) in got
    assert got.count((7, 7, 2, True)) == 2


def test_stored_index_is_opened_again_and_read_in_place(spark, index):
    marks(spark, index, [(1, "one")])
    path = spark.sql(f"DESCRIBE FORMATTED {index}").where("col_name = 'Location'").first()["data_type"]
    spark.sql(f"DROP TABLE {index}")
    digests.create_index(spark, index, path, buckets=4)
    assert marks(spark, index, [(2, "one")]) == [(2, 1, 1, False)]
