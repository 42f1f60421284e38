"""Row-for-row comparison and the snapshot/history check."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators.compare import multiset_diff
from sluice.operators.lineage import RunInfo
from sluice.plans.pipeline import run_ingest, snapshot_history_diff, stage_load
from sluice.workspace import new_database

SCHEMA = "k int, t string"


def brute_force(left, right):
    a, b = Counter(left), Counter(right)
    out = [("left_only", *row, n) for row, n in (a - b).items()]
    out += [("right_only", *row, n) for row, n in (b - a).items()]
    return sorted(out, key=repr)


def diff_rows(spark, left, right):
    df = multiset_diff(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA), ["k", "t"])
    assert df.columns == ["side", "k", "t", "copies"]
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_extra_copies_and_matches_nulls(spark):
    left = [(1, "a"), (1, "a"), (1, "a"), (None, None), (2, None), (3, "c")]
    right = [(1, "a"), (None, None), (2, "b"), (4, "")]
    assert diff_rows(spark, left, right) == brute_force(left, right)
    assert diff_rows(spark, left, left) == []


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from(["", "a", "b"]))), max_size=12)


@settings(max_examples=15, deadline=None)
@given(left=rows, right=rows)
def test_matches_brute_force(spark, left, right):
    assert diff_rows(spark, left, right) == brute_force(left, right)


def run(run_id, day):
    return RunInfo("prod", run_id, "job", "0.1.0", dt.datetime(2025, 3, day))


def test_clean_publish_has_no_difference(spark):
    db = new_database(spark, "t")
    run_ingest(spark, spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA), db, "x", run("r1", 1))
    run_ingest(spark, spark.createDataFrame([(2, None)], SCHEMA), db, "x", run("r2", 2))
    assert snapshot_history_diff(spark, db, "x").count() == 0
    # the snapshot is r2's load, so r1's rows differ
    got = sorted(tuple(r) for r in snapshot_history_diff(spark, db, "x", run_id="r1").collect())
    assert got == sorted([("snapshot_only", 2, None, 1), ("history_only", 1, "a", 2)])


def test_run_stopped_before_the_switch_shows_both_sides(spark):
    db = new_database(spark, "t")
    run_ingest(spark, spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), db, "x", run("r1", 1))
    stopped = stage_load(spark, spark.createDataFrame([(2, "b"), (3, "c"), (3, "c")], SCHEMA), db, "x", run("r2", 2))
    stopped.publish(history=True, snapshot=False)
    got = sorted(tuple(r) for r in snapshot_history_diff(spark, db, "x").collect())
    assert got == sorted([("snapshot_only", 1, "a", 1), ("history_only", 3, "c", 2)])
