"""Typed planning values, building changes, and the arguments of load jobs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from sluice.operators.conform import Description, conform_oracle
from sluice.operators.lineage import RunInfo
from sluice.operators.marks import query_mark
from sluice.plans import pipeline, property_api
from sluice.plans.pipeline import run_ingest
from sluice.workspace import new_database, qualified


def test_building_changes_compare_parsed_values(spark):
    # made-up deliveries of one building; spacing, key order and 1.0 for 1 are no change
    records = [
        '{"BuildingId": 1, "a": 1, "b": {"x": 1, "y": [1, 2]}, "c": null}',
        '{"b": {"y": [1, 2], "x": 1.0}, "BuildingId": 1, "a": 1e0}',
        '{"BuildingId": 1, "a": "1", "b": {"x": true, "y": [2, 1]}, "A": 5}',
    ]
    bodies = [(i, "buildings", dt.datetime(2024, 1, 1 + i), json.dumps({"DataTable": '{"table": [%s, null]}' % r})) for i, r in enumerate(records)]
    resp = spark.createDataFrame(bodies, "response_id long, source_table string, fetched_at timestamp_ntz, body string")
    got = {(r.response_id, r.key): (r.old_value, r.new_value) for r in property_api.building_changes(resp).collect()}
    assert set(got) == {(2, "a"), (2, "b"), (2, "A")}
    assert got[2, "A"] == (None, "5") and got[2, "a"][1] == '"1"'


def test_declared_types_win_over_read_types(spark):
    df = spark.sql("SELECT CAST(1.5 AS DECIMAL(38,10)) AS `BELØP`, TIMESTAMP_NTZ '2024-03-31 02:00:00.5' AS ENDRET")
    out = conform_oracle(df, [Description("BELØP", "NUMBER"), Description("ENDRET", "TIMESTAMP")])
    assert out.schema["belop"].dataType == T.DecimalType(38, 5)
    assert out.first().endret == "2024-03-31 02:00:00.500000"


def test_mark_of_a_missing_table_is_null(spark):
    db = new_database(spark, "mark")
    assert query_mark(spark, qualified(db, "none"), "SELECT max(x) FROM {target}") is None
    spark.range(5).write.saveAsTable(qualified(db, "some"))
    assert query_mark(spark, qualified(db, "some"), "SELECT max(id) - 1 FROM {target}") == 3


@pytest.mark.parametrize("stops_at", ["commit_load", "replace_snapshot"])
def test_a_stopped_publish_is_finished_once(spark, monkeypatch, stops_at):
    db = new_database(spark, "stopped")
    run_ingest(spark, spark.range(3), db, "t", RunInfo("prod", "first", "job"))
    with monkeypatch.context() as m:
        m.setattr(pipeline, stops_at, lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_ingest(spark, spark.range(3, 5), db, "t", RunInfo("prod", "second", "job"))
    assert spark.table(qualified(db, "t__snapshot")).count() == 3
    view = pipeline.finish_publish(spark, db, "t")
    assert sorted(r.id for r in spark.table(view).collect()) == [3, 4]
    assert sorted(r.id for r in spark.table(qualified(db, "t")).collect()) == [0, 1, 2, 3, 4]
    assert pipeline.finish_publish(spark, db, "t") is None
