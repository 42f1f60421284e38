"""Lineage columns and the raw JSON copy."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import types as T

from sluice.operators.conform import ColumnPlan
from sluice.operators.lineage import RunInfo, add_lineage, add_raw
from sluice.plans.pipeline import prepare

RUN = RunInfo("foo", "bar", "baz", "foobar", dt.datetime(2020, 1, 1))


def test_lineage_appends_five_constants(spark):
    df = spark.createDataFrame([(1,)], "foo int")
    row = add_lineage(df, RUN).first()
    assert tuple(row) == (1, "foo", "bar", "baz", "foobar", dt.datetime(2020, 1, 1))
    assert add_lineage(df, RUN).columns[1:] == [
        "_ingest__source_env", "_ingest__run_id", "_ingest__job_name", "_ingest__version", "_ingest__load_time"]
    assert add_lineage(df, RUN).schema["_ingest__load_time"].dataType == T.TimestampNTZType()


def test_without_run_nothing_is_added(spark):
    df = spark.createDataFrame([(1,)], "foo int")
    assert add_lineage(df, None).collect() == df.collect()


def test_load_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1,)], "foo int")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert add_lineage(df, RUN).first()[-1] == dt.datetime(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_raw_copy_keeps_source_values(spark):
    schema = "foo int, d decimal(19,4), t timestamp_ntz, u timestamp_ntz, s string, b boolean, n string"
    df = spark.createDataFrame(
        [(1, Decimal("1.5"), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1, 0, 0, 0, 120), 'a "q"\r\nø', True, None)],
        schema,
    )
    raw = json.loads(add_raw(df).first()["_ingest__raw"])
    assert raw == {"foo": 1, "d": "1.5000", "t": "2020-01-01 00:00:00", "u": "2020-01-01 00:00:00.000120",
                   "s": 'a "q"\r\nø', "b": True, "n": None}


def test_raw_is_taken_before_casts_under_mapped_names(spark):
    df = spark.createDataFrame([(1, "2.50")], "FOO int, BAR string")
    plan = [ColumnPlan("FOO", "foo", T.DecimalType(10, 2)), ColumnPlan("BAR", "bar", T.DecimalType(10, 1))]
    out = prepare(df, RUN, plan, raw=True)
    assert out.columns[:3] == ["foo", "bar", "_ingest__raw"]
    row = out.first()
    assert json.loads(row["_ingest__raw"]) == {"foo": 1, "bar": "2.50"}
    assert row["bar"] == Decimal("2.5")
