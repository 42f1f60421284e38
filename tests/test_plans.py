"""Physical plans: no Python in the hot path, filters and column selection
pushed into the scans, bounded broadcasts."""

from __future__ import annotations

import pytest

from sluice.plans import ledger, property_api

from .conftest import data_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_scan_reads_with_pushed_filter(spark):
    text = plan_text(ledger.incremental_scan(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at,2024-10-01T00:00)]" in text


def test_mark_joins_broadcast_the_marks_and_prune_columns(spark):
    text = plan_text(ledger.late_rows_missed_by_mark(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert "ReadSchema: struct<posting_id:bigint,entity_code:string,updated_at:timestamp_ntz,inserted_at:timestamp_ntz>" in text


def test_envelope_failures_read_only_needed_columns(spark):
    text = plan_text(property_api.envelope_failures(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<response_id:bigint,source_table:string,body:string>" in text


def test_snapshot_history_diff_reads_one_run_in_one_shuffle(spark):
    import datetime as dt

    from sluice.operators.lineage import RunInfo
    from sluice.plans.pipeline import run_ingest, snapshot_history_diff
    from sluice.workspace import new_database

    db = new_database(spark, "plan")
    for day in (1, 2):
        rows = spark.createDataFrame([(day, "x" * day)], "k int, t string")
        run_ingest(spark, rows, db, "x", RunInfo("prod", f"r{day}", "job", "0.1.0", dt.datetime(2025, 3, day)))
    text = plan_text(snapshot_history_diff(spark, db, "x"))
    assert "EqualTo(_ingest__run_id,r2)" in text
    assert text.count("Exchange") == 1
    assert "_ingest__load_time" not in text.split("ReadSchema")[1].split("\n")[0]
