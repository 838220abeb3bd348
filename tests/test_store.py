"""Stored tables after upserts, scoped replacements and reruns with changed rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hourglass.operators.feedback import recent_feedback, store_feedback
from hourglass.session import new_table_path
from hourglass.sources import store


def stored(spark, path, columns):
    return sorted(map(tuple, store.read_table_at(spark, path).select(*columns).collect()), key=str)


def test_upsert_replaces_matched_keys(spark):
    path, columns = new_table_path(spark, "t"), ["k", "v", "day"]
    make = lambda rows: spark.createDataFrame(rows, "k int, v string, day string")
    store.merge_upsert(make([(1, "a", "d1"), (2, "b", "d1"), (3, "c", "d2")]), path, ["k"], ["day"])
    store.merge_upsert(make([(2, "B", "d1"), (4, "e", "d3")]), path, ["k"], ["day"])
    assert stored(spark, path, columns) == [(1, "a", "d1"), (2, "B", "d1"), (3, "c", "d2"), (4, "e", "d3")]


def test_a_scope_without_new_rows_is_emptied(spark):
    path, columns = new_table_path(spark, "t"), ["k", "at", "day"]
    make = lambda rows: spark.createDataFrame(rows, "k string, at int, day string")
    rows = [("a", 1, "d1"), ("a", 5, "d1"), ("a", 11, "d2"), ("b", 12, "d2"), ("a", 21, "d3")]
    store.append_table(make(rows), path, ["day"])
    store.replace_where(make([("c", 30, "d3")]), path, F.col("at") >= 5, ["day"])
    assert stored(spark, path, columns) == [("a", 1, "d1"), ("c", 30, "d3")]
    store.replace_where(make(rows), path, F.lit(True), ["day"])
    store.replace_key_ranges(make([("a", 6, "d1")]), path, spark.createDataFrame([("a", 5)], "k string, lo int"), ["k"], "at", "lo", ["day"])
    assert stored(spark, path, columns) == [("a", 1, "d1"), ("a", 6, "d1"), ("b", 12, "d2")]


def test_a_rerun_replaces_one_slot_and_reads_newest_first(spark):
    # The messages are made up for the test.
    day = dt.date(2026, 4, 1)
    rows = lambda slots, text, d=day: spark.createDataFrame(
        [(1, d, s, f'[{{"type": "tip", "message": "{text} {s}"}}]') for s in slots], "subject_id int, feedback_date date, slot string, messages string")
    path = new_table_path(spark, "feedback")
    store_feedback(rows(["morning", "noon", "night"], "old"), path)
    store_feedback(rows(["noon"], "older", day - dt.timedelta(days=1)), path)
    store_feedback(rows(["morning"], "new"), path)
    got = [r.message for r in recent_feedback(store.read_table_at(spark, path), "2026-04-02").collect()]
    assert got == ["old night", "old noon", "new morning", "older noon"]


def test_an_upsert_reads_touched_partitions_and_leaves_no_copies(spark):
    path = new_table_path(spark, "t")
    make = lambda rows: spark.createDataFrame(rows, "k int, v string, day date, part string")
    day = lambda n: dt.date(2026, 4, n)
    store.merge_upsert(make([(1, "a", day(1), "x y"), (2, "b", day(2), None), (3, "c", day(3), "z")]), path, ["k"], ["day", "part"])
    store.merge_upsert(make([(2, "B", day(2), None)]), path, ["k"], ["day", "part"])
    table = store.read_table_at(spark, path, schema=make([]).schema)
    assert sorted(table.select("k", "v").collect()) == [(1, "a"), (2, "B"), (3, "c")]
    touched = store.same_partitions(table, make([(9, "", day(2), None), (9, "", day(3), "z")]), ["day", "part"])
    plan = touched._jdf.queryExecution().toString()
    assert "PartitionFilters: []" not in plan and len(touched.inputFiles()) == 3
    assert sorted(r.k for r in touched.collect()) == [2, 3]
    root = path.rpartition("/")[0].removeprefix("file:")
    assert not [f for f in os.listdir(root) if f.startswith(("upsert-", "replace-"))]


def test_a_failed_upsert_leaves_the_table_as_it_was(spark):
    path = new_table_path(spark, "t")
    rows = spark.createDataFrame([(1, 1, "d1"), (2, 2, "d1")], "k int, v int, day string")
    store.merge_upsert(rows, path, ["k"], ["day"])
    bad = rows.withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("broken"))).otherwise(F.lit(9)).cast("int"))
    with pytest.raises(Exception, match="broken"):
        store.merge_upsert(bad, path, ["k"], ["day"])
    assert stored(spark, path, ["k", "v"]) == [(1, 1), (2, 2)]
    with pytest.raises(ValueError, match="partition"):
        store.merge_upsert(rows, path, ["k"], [])


def test_compaction_rewrites_only_partitions_of_small_files(spark):
    path = new_table_path(spark, "t")
    make = lambda rows: spark.createDataFrame(rows, "k int, tags map<string,string>, day string").coalesce(1)
    for k in (1, 2, 2):
        store.append_table(make([(k, {"a": "b"}, "d1")]), path, ["day"])
    store.append_table(make([(3, None, "d2")]), path, ["day"])
    files = lambda day: sorted(f for f in store.read_table_at(spark, path).where(F.col("day") == day).select("_metadata.file_name").distinct().toPandas()["file_name"])
    before = files("d1"), files("d2")
    for _ in range(2):
        store.compact_table(spark, path, ["day"])
        after = files("d1"), files("d2")
        assert len(before[0]) == 3 and len(after[0]) == 1 and after[1] == before[1]
    assert stored(spark, path, ["k", "day"]) == [(1, "d1"), (2, "d1"), (2, "d1"), (3, "d2")]


def test_only_changed_partitions_are_rewritten(spark):
    path, columns = new_table_path(spark, "t"), ["k", "v", "day"]
    make = lambda rows: spark.createDataFrame(rows, "k int, v string, day string")
    files = lambda: {r.day: r.file for r in store.read_table_at(spark, path).selectExpr("day", "_metadata.file_name AS file").distinct().collect()}
    store.replace_table(make([(1, "a", "d1"), (2, None, "d2"), (3, "c", "d3")]).coalesce(1), path, ["day"])
    before, rows = files(), [(1, "a", "d1"), (2, "b", "d2"), (3, "c", "d3"), (3, "c", "d3"), (4, "d", None)]
    store.replace_changed(make(rows), path, ["day"])
    assert stored(spark, path, columns) == sorted(rows, key=str)
    assert [files()[d] == before[d] for d in ("d1", "d2", "d3")] == [True, False, False]
