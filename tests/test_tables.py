"""History, snapshot and the load pipeline."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.lineage import RunInfo
from sluice.plans.pipeline import run_ingest, stage_load
from sluice.sinks.tables import append_rows, prune_versions, snapshot_version
from sluice.workspace import new_database, qualified


def run(run_id, day=1):
    return RunInfo("prod", run_id, "job", "0.1.0", dt.datetime(2025, 3, day))


def test_append_by_name_creates_then_repeats(spark):
    db = new_database(spark, "t")
    t = qualified(db, "h")
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    append_rows(spark, df, t)
    append_rows(spark, df.select("b", "a"), t)
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [(1, "x"), (1, "x")]
    with pytest.raises(ValueError):
        append_rows(spark, df.withColumn("c", F.lit(1)), t)


def test_history_and_snapshot_from_one_staging(spark):
    db = new_database(spark, "t")
    a = spark.createDataFrame([(1,)], "a int")
    first = run_ingest(spark, a, db, "x", run("r1"))
    second = run_ingest(spark, spark.createDataFrame([(2,), (3,)], "a int"), db, "x", run("r2", 2))
    assert sorted(r.a for r in spark.table(second.snapshot).collect()) == [2, 3]
    assert sorted(r.a for r in spark.table(second.history).collect()) == [1, 2, 3]
    assert second.report.rows == 2 and second.report.files >= 1
    assert second.report.columns[0] == "a" and second.report.columns[-1] == "_ingest__load_time"
    assert first.report.start == dt.datetime(2025, 3, 1) and first.report.stop >= first.report.start


def test_failed_load_keeps_previous_snapshot(spark):
    db = new_database(spark, "t")
    ok = run_ingest(spark, spark.createDataFrame([(1,)], "a int"), db, "x", run("r1"), history=False)
    broken = spark.createDataFrame([(2,)], "a int").select(F.when(F.col("a") > 0, F.raise_error(F.lit("source failed"))).cast("int").alias("a"))
    with pytest.raises(Exception):
        run_ingest(spark, broken, db, "x", run("r2"), history=False)
    assert [r.a for r in spark.table(ok.snapshot).collect()] == [1]


def test_empty_load_publishes_empty_snapshot_with_one_file(spark):
    db = new_database(spark, "t")
    run_ingest(spark, spark.createDataFrame([(1,)], "a int"), db, "x", run("r1"), history=False)
    res = run_ingest(spark, spark.createDataFrame([], "a int"), db, "x", run("r2"), history=False)
    assert spark.table(res.snapshot).count() == 0
    assert res.report.rows == 0 and res.report.files == 1
    assert [(r.number, r.rows) for r in res.manifest.collect()] == [(0, 0)]


def test_stopped_run_is_never_published(spark):
    db = new_database(spark, "t")
    run_ingest(spark, spark.createDataFrame([(1,)], "a int"), db, "x", run("r1"))
    stage_load(spark, spark.createDataFrame([(9,)], "a int"), db, "x", run("r2"))  # never published
    assert [r.a for r in spark.table(qualified(db, "x__snapshot")).collect()] == [1]
    redo = stage_load(spark, spark.createDataFrame([(2,)], "a int"), db, "x", run("r3")).publish()
    assert sorted(r.a for r in spark.table(redo.history).collect()) == [1, 2]
    assert [r.a for r in spark.table(redo.snapshot).collect()] == [2]


def test_prune_keeps_current_and_named_versions(spark):
    db = new_database(spark, "t")
    r1 = run_ingest(spark, spark.createDataFrame([(1,)], "a int"), db, "x", run("r1"), history=False)
    r2 = run_ingest(spark, spark.createDataFrame([(2,)], "a int"), db, "x", run("r2"), history=False)
    dropped = prune_versions(spark, db, "x", keep=set())
    assert dropped == [r1.staged.table]
    assert snapshot_version(spark, db, "x") == r2.staged.table
    assert [r.a for r in spark.table(r2.snapshot).collect()] == [2]


def test_each_publish_records_its_manifest_and_report(spark):
    db = new_database(spark, "t")
    run_ingest(spark, spark.createDataFrame([(1,)], "a int"), db, "x", run("r1"))
    run_ingest(spark, spark.createDataFrame([(2,), (3,)], "a int"), db, "x", run("r2", 2))
    reports = {r.run_id: r.rows for r in spark.table(qualified(db, "x__reports")).collect()}
    assert reports == {"r1": 1, "r2": 2}
    per_run = spark.table(qualified(db, "x__manifests")).groupBy("run_id").agg(F.sum("rows").alias("n")).collect()
    assert {r.run_id: r.n for r in per_run} == {"r1": 1, "r2": 2}
