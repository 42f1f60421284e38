"""Committed loads: stops at any point, pruning, and taking runs back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.operators.lineage import RunInfo
from sluice.plans import ledger
from sluice.plans.pipeline import finish_publish, run_ingest, stage_load
from sluice.sinks import history
from sluice.sinks.tables import prune_versions
from sluice.workspace import new_database, qualified


def run(no: int) -> RunInfo:
    return RunInfo("prod", f"run-{no}", "job", "0.1.0", dt.datetime(2025, 3, no))


def ids(spark, db, name):
    return sorted(r.id for r in spark.table(qualified(db, name)).select("id").collect())


def half_written(rows):
    """Rows of which one part is written before the load fails."""
    stop = F.when(F.spark_partition_id() > 0, F.raise_error(F.lit("stopped"))).cast("bigint")
    return rows.repartition(3).withColumn("id", F.coalesce(stop, "id"))


def test_a_stop_in_the_first_write_blocks_nothing(spark):
    db = new_database(spark, "first")
    with pytest.raises(Exception, match="stopped"):
        run_ingest(spark, half_written(spark.range(100)), db, "t", run(1))
    assert not spark.catalog.tableExists(qualified(db, "t"))
    run_ingest(spark, spark.range(100), db, "t", run(1))
    assert ids(spark, db, "t") == ids(spark, db, "t__snapshot") == list(range(100))


def test_half_written_appends_are_never_seen(spark):
    db = new_database(spark, "half")
    run_ingest(spark, spark.range(3), db, "t", run(1))
    with pytest.raises(Exception, match="stopped"):
        run_ingest(spark, half_written(spark.range(3, 50)), db, "t", run(2))
    assert ids(spark, db, "t") == ids(spark, db, "t__snapshot") == [0, 1, 2]
    run_ingest(spark, spark.range(3, 50), db, "t", run(2))
    assert ids(spark, db, "t") == list(range(50))


def test_a_publish_is_finished_as_often_as_wanted(spark):
    db = new_database(spark, "twice")
    run_ingest(spark, spark.range(2), db, "t", run(1))
    staged = stage_load(spark, spark.range(2, 4), db, "t", run(2))
    staged.append()
    history.commit_load(spark, staged.staged.table, qualified(db, "t"))
    assert ids(spark, db, "t__snapshot") == [0, 1]
    finish_publish(spark, db, "t")
    assert ids(spark, db, "t") == [0, 1, 2, 3] and ids(spark, db, "t__snapshot") == [2, 3]


def test_pruning_spares_what_history_and_any_view_read(spark):
    db = new_database(spark, "prune")
    plain = run_ingest(spark, spark.range(1), db, "plain", run(1), history=False, postfix="")
    kept = run_ingest(spark, spark.range(1), db, "t", run(1))
    old = run_ingest(spark, spark.range(5, 6), db, "t", run(2), history=False)
    run_ingest(spark, spark.range(7, 8), db, "t", run(3), history=False)
    assert prune_versions(spark, db, "plain", set()) == []
    assert prune_versions(spark, db, "t", set()) == [old.staged.table]
    assert ids(spark, db, "plain") == ids(spark, db, "t") == [0] and ids(spark, db, "t__snapshot") == [7]
    assert plain.staged.table and kept.staged.table


def test_loads_match_by_name_and_take_the_types_of_history(spark):
    db = new_database(spark, "types")
    run_ingest(spark, spark.sql("SELECT 1L AS id, CAST(1.50 AS DECIMAL(9,2)) AS x"), db, "t", run(1))
    run_ingest(spark, spark.sql("SELECT 2 AS X, 3 AS ID"), db, "t", run(2))
    assert sorted((r.id, str(r.x)) for r in spark.table(qualified(db, "t")).collect()) == [(1, "1.50"), (3, "2.00")]
    with pytest.raises(ValueError, match="columns do not match"):
        run_ingest(spark, spark.range(1), db, "t", run(3))


def test_tables_of_another_kind_are_left_alone(spark):
    db = new_database(spark, "other")
    spark.range(2).write.saveAsTable(qualified(db, "t"))
    with pytest.raises(ValueError, match="not made of committed loads"):
        run_ingest(spark, spark.range(1), db, "t", run(1), snapshot=False)
    assert ids(spark, db, "t") == [0, 1]


def test_a_run_is_loaded_again_without_its_faults(spark, monkeypatch):
    db = new_database(spark, "undo")
    day = [dt.datetime(2024, 1, n) for n in range(1, 7)]
    src = spark.createDataFrame([(n, day[n], 10 * n) for n in range(6)] + [(2, day[2], 20)], "posting_id long, inserted_at timestamp_ntz, amount int")
    for no, (a, b) in enumerate(((0, 2), (2, 4), (4, 6)), 1):
        part = src.where(F.col("posting_id").between(a, b - 1))
        run_ingest(spark, part.withColumn("amount", -F.col("amount")) if no == 2 else part, db, ledger.TARGET, run(no), snapshot=False)
    with monkeypatch.context() as m:
        m.setattr(ledger, "take_back_run", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.reload_run(spark, src, db, "run-2", run(4))
    assert len(ledger.reload_run(spark, src, db, "run-2", run(4))) == 1
    got = sorted((r.posting_id, r.amount, r._ingest__run_id) for r in spark.table(qualified(db, ledger.TARGET)).collect())
    assert got == [(0, 0, "run-1"), (1, 10, "run-1"), (2, 20, "run-4"), (2, 20, "run-4"), (3, 30, "run-4"), (4, 40, "run-3"), (5, 50, "run-3")]
    assert ledger.reload_run(spark, src, db, "run-2", run(5)) == []
