"""High-water marks and incremental extracts."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.operators.marks import (
    fanout_scan,
    high_water_marks,
    incremental_scan,
    keyed_increment,
    marks_from_table,
)

RUNS = "run_id string, job_name string, source_env string, slice_key string, status string, load_time timestamp_ntz, mark_value timestamp_ntz, rows_loaded bigint, tool_version string"


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_mark_binding_is_strict_and_typed(spark):
    df = spark.createDataFrame([(1,), (2,)], "a bigint")
    assert [r.a for r in incremental_scan(df, "a", 1).collect()] == [2]
    assert sorted(r.a for r in incremental_scan(df, "a", 1, inclusive=True).collect()) == [1, 2]
    assert sorted(r.a for r in incremental_scan(df, "a", None).collect()) == [1, 2]


def test_null_mark_keeps_null_cursors_and_pushes_filter(spark):
    df = spark.createDataFrame([(ts(1),), (None,), (ts(3),)], "u timestamp_ntz")
    assert incremental_scan(df, "u", None).count() == 3
    assert [r.u for r in incremental_scan(df, "u", ts(2)).collect()] == [ts(3)]


def test_filter_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(ts(1),), (ts(3),)], "u timestamp_ntz").write.parquet(path)
    plan = incremental_scan(spark.read.parquet(path), "u", ts(2))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(u), GreaterThan(u," in plan


def test_marks_from_empty_target(spark):
    empty = spark.createDataFrame([], "k string, u timestamp_ntz")
    assert marks_from_table(empty, "u", ("k",)).count() == 0
    assert [tuple(r) for r in marks_from_table(empty, "u").collect()] == [(None,)]


def test_marks_are_pinned_when_written(spark):
    runs = spark.createDataFrame([
        ("r1", "j", "prod ", "A", "DONE", ts(1), ts(1), 1, "v"),
        ("r2", "j", "PROD", "A", "done", ts(2), ts(5), 1, "v"),
        ("r3", "j", "prod", "A", "error", ts(3), ts(9), None, "v"),
        ("r4", "j", "test", "A", "done", ts(3), ts(9), 1, "v"),
        ("r5", "j", "prod", None, "done", ts(3), ts(4), 1, "v"),
        ("r6", "j", "prod", "B", "done", ts(3), None, 1, "v"),
    ], RUNS)
    got = sorted((r.slice_key or "", r.mark_value) for r in high_water_marks(runs).collect())
    assert got == [("", ts(4)), ("A", ts(5))]


def test_keyed_increment_skips_equal_rows_and_unmarked_slices(spark):
    rows = spark.createDataFrame([("A", ts(5)), ("A", ts(6)), ("A", ts(6)), ("B", ts(9)), ("A", None)], "k string, u timestamp_ntz")
    marks = spark.createDataFrame([("A", ts(5))], "slice_key string, mark_value timestamp_ntz")
    assert sorted(r.u for r in keyed_increment(rows, marks, "k", "u").collect()) == [ts(6), ts(6)]


def test_fanout_keeps_one_row_per_matching_mark(spark):
    rows = spark.createDataFrame([("A", ts(5)), ("B", ts(7))], "k string, u timestamp_ntz")
    marks = spark.createDataFrame([("A", ts(1)), (None, ts(6)), (None, ts(2))], "slice_key string, mark_value timestamp_ntz")
    got = sorted((r.k, r.slice_key or "", r.mark_value) for r in fanout_scan(rows, marks, "k", "u").collect())
    assert got == [("A", "", ts(2)), ("A", "A", ts(1)), ("B", "", ts(2)), ("B", "", ts(6))]


def test_fanout_looks_each_row_up_once(spark):
    hours = [(k, u) for k in ("A", "B", None) for u in (ts(1), ts(5), ts(9), None)]
    rows = spark.createDataFrame(hours * 2, "k string, u timestamp_ntz")
    given = [("A", ts(1)), ("A", ts(1)), ("A", ts(7)), (None, ts(4)), ("A", None), (None, None), ("C", ts(1))]
    marks = spark.createDataFrame(given, "slice_key string, mark_value timestamp_ntz")
    out = fanout_scan(rows, marks, "k", "u")
    want = [(k, u, s, m) for k, u in hours * 2 for s, m in given if s in (None, k) and u and m and u > m]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 1 and "Join LeftOuter" in plan


def test_fanout_without_marks(spark):
    rows = spark.createDataFrame([("A", ts(5))], "k string, u timestamp_ntz")
    none = spark.createDataFrame([], "slice_key string, mark_value timestamp_ntz")
    assert fanout_scan(rows, none, "k", "u").count() == 0
    with pytest.raises(ValueError):
        fanout_scan(rows, none, "k", "u", on_empty="error")
