"""Inputs that are rare in practice and easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.names import fold_name, fold_name_or_null
from sluice.functions.text import timestamp_text
from sluice.operators.marks import fanout_scan
from sluice.plans import ledger, property_api, run_log
from sluice.sinks import csv
from sluice.streaming.loads import StreamLoad, batch_writer
from sluice.workspace import new_database, new_folder, qualified


@pytest.fixture
def oslo(spark):
    """A session zone with summer time: 02:00 on 31 March 2024 does not exist there."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_clock_values_ignore_the_session_zone(oslo, tmp_path):
    rows = oslo.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-31 02:00:00' AS t UNION ALL SELECT TIMESTAMP_NTZ '2024-03-31 02:00:00.12' UNION ALL SELECT NULL"
    )
    got = {r[0] for r in rows.select(timestamp_text(F.col("t"))).collect()}
    assert got == {"2024-03-31 02:00:00", "2024-03-31 02:00:00.120000", None}
    oslo.sql(
        """SELECT 'r' AS run_id, 'j' AS job_name, 'prod' AS source_env, 's' AS slice_key, 'done' AS status,
           TIMESTAMP_NTZ '2024-03-31 10:00:00' AS load_time, TIMESTAMP_NTZ '2024-03-31 00:00:00' AS mark_value"""
    ).write.parquet(str(tmp_path / "load_runs.parquet"))
    assert run_log.mark_lag_by_slice(oslo, str(tmp_path)).first()["lag_seconds"] == 36_000


def test_a_name_that_ends_in_a_line_feed_is_invalid(spark):
    names = ["ok", "ok\n", "\nok", "o\nk"]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(fold_name_or_null(F.col("n"))).collect()
    assert [r[0] for r in got] == [fold_name(n) for n in names] == ["ok", None, None, None]


@pytest.mark.parametrize("marks", [3, 12_000])
def test_fanout_takes_any_number_of_whole_source_marks(spark, marks):
    rows = spark.createDataFrame([("a", 5), ("b", 1), (None, 9)], "k string, u int")
    m = spark.range(marks).select(F.lit(None).cast("string").alias("slice_key"), (F.col("id") % 10).cast("int").alias("mark_value"))
    per_value = [sum(i % 10 == v for i in range(marks)) for v in range(10)]
    assert fanout_scan(rows, m, "k", "u").count() == sum(sum(per_value[:u]) for u in (5, 1, 9))


def test_each_csv_file_is_read_by_its_own_header(spark, tmp_path):
    path = str(tmp_path / "csv")
    csv.write_csv(spark.createDataFrame([("1", "x\x01"), ("\x01", None), ("", "")], "a string, b string").coalesce(1), path)
    swapped = csv.as_text(spark.createDataFrame([("y", "2")], "B string, a string").coalesce(1))
    swapped.write.mode("append").options(**csv.WRITE_OPTIONS).csv(path)
    got = csv.load_by_name(spark, path, spark.createDataFrame([], "a string, b string").schema)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([("1", "x\x01"), ("\x01", None), ("", ""), ("2", "y")], key=repr)


def test_a_batch_that_stopped_half_way_is_completed(spark):
    db = new_database(spark, "stream")
    load = StreamLoad(qualified(db, "h"), new_folder(spark, "ckpt"), "s")
    batch = spark.createDataFrame([(i, "x") for i in range(10)], "id int, v string")
    write = batch_writer(load)
    write(batch.where("id < 5"), 3)  # what a stop left behind
    write(batch, 3)
    write(batch.where("id < 1"), 4)
    assert sorted(r.id for r in spark.table(load.history).collect()) == sorted([*range(10), 0])
    assert spark.table(load.history).columns[:2] == ["id", "v"]


def test_no_response_is_lost(spark):
    # made-up responses: a repeated key, cut-off text, no table
    bodies = [
        '{"DataTable": "{\\"table\\": [{\\"BuildingId\\": 1, \\"BuildingId\\": 2}]}"}',
        '{"DataTable": "{\\"table\\": [{\\"BuildingId\\": 1"}',
        '{"DataTable": "{}"}',
        '{"DataT',
        '{"Success": false, "Message": "no", "DataTable": null}',
    ]
    resp = spark.createDataFrame([(i, "buildings", b) for i, b in enumerate(bodies)], "response_id long, source_table string, body string")
    records = property_api.records(resp).collect()
    assert [(r.response_id, r.raw) for r in records] == [(0, '{"BuildingId":2}')]
    refused = {r.response_id: r.message for r in property_api.quarantine(resp).collect()}
    assert sorted(refused) == [1, 2, 3, 4] and all(refused.values())


def test_area_takes_json_numbers_only(spark):
    values = ['"12.5"', "7", '"12d"', '"NaN"', '" 1"', "null"]
    v = spark.createDataFrame([(x,) for x in values], "j string").select(F.parse_json("j").alias("v"))
    got = [r[0] for r in v.select(property_api._number(F.col("v"), "double")).collect()]
    assert got == [12.5, 7.0, None, None, None, None]


def test_profile_of_an_empty_table_names_every_column(spark):
    rows = ledger.column_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert [tuple(r) for r in rows] == [("a", 0, 0, 0.0), ("b", 0, 0, 0.0)]
