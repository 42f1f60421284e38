"""Queries whose result is checked by a law or a brute-force reading of the
same source rows in plain Python, not by SQL."""

from __future__ import annotations

import csv as pycsv
import datetime as dt
import io
import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from sluice.plans import handoff, ledger, property_api
from sluice.sinks.csv import as_text

from .conftest import data_dir, rows_of


def py_rows(folder, table, order=None):
    q = f"SELECT * FROM read_parquet('{data_dir(folder)}/{table}.parquet')"
    return duckdb.sql(q + (f" ORDER BY {order}" if order else "")).fetchall()


# --- property API ------------------------------------------------------------


def envelope_elements(folder):
    out = []
    for rid, table, fetched, body in py_rows(folder, "api_responses"):
        env = json.loads(body)
        if env.get("Success") is False or not isinstance(env.get("DataTable"), str):
            continue
        for i, el in enumerate(json.loads(env["DataTable"]).get("table") or []):
            out.append((rid, table, fetched, i, el))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scan_json_envelope_matches_python(spark, folder):
    got = {(r.response_id, r.element_no): json.loads(r.raw)
           for r in property_api.scan_json_envelope(spark, data_dir(folder)).collect()}
    want = {(rid, i): el for rid, _, _, i, el in envelope_elements(folder)}
    assert got == want


def test_property_api_load_appends_every_record_with_lineage(spark):
    d = data_dir("sf0.001")
    out = property_api.property_api_load(spark, d)
    assert out.count() == len(envelope_elements("sf0.001"))
    assert {tuple(r) for r in out.select("_ingest__run_id", "_ingest__job_name").distinct().collect()} == {("run-0001", "property_api")}


def test_building_records_typed_matches_python(spark):
    want = []
    for rid, table, _, i, el in envelope_elements("sf0.001"):
        if table != "buildings" or not isinstance(el, dict):
            continue
        area = el.get("AreaM2")
        owner = el.get("Owner") if isinstance(el.get("Owner"), dict) else {}
        want.append((rid, i, el.get("BuildingId"), el.get("Name"), el.get("Address"),
                     float(area) if area is not None else None, el.get("Built"), el.get("Tags"), owner.get("OrgNo")))
    got = property_api.building_records_typed(spark, data_dir("sf0.001")).collect()
    assert rows_of(got) == rows_of(want)


def test_latest_building_record_matches_python(spark):
    best = {}
    for rid, table, fetched, i, el in envelope_elements("odd"):
        if table == "buildings" and isinstance(el, dict) and type(el.get("BuildingId")) is int:
            key = (fetched, rid, i)
            if el["BuildingId"] not in best or key > best[el["BuildingId"]][0]:
                best[el["BuildingId"]] = (key, el)
    got = {r.building_id: (r.fetched_at, r.response_id, r.element_no, json.loads(r.raw))
           for r in property_api.latest_building_record(spark, data_dir("odd")).collect()}
    assert got == {b: (*k, el) for b, (k, el) in best.items()}


# --- planning exports --------------------------------------------------------


def parsed_exports(folder):
    files = {}
    for e, s, c in py_rows(folder, "export_chunks", "export_id, seq"):
        files.setdefault(e, []).append(bytes(c))
    meta = {e: names for e, _, names, _, _ in py_rows(folder, "exports")}
    recs = {e: list(pycsv.reader(io.StringIO(b"".join(p).decode("utf-8"), newline=""))) for e, p in files.items()}
    return files, meta, recs


# --- raw copies and CSV ------------------------------------------------------


def test_raw_copy_casts_back_to_the_row(spark):
    out = ledger.gl_postings_raw_load(spark, data_dir("sf0.001"))
    src_cols = ledger.postings(spark, data_dir("sf0.001")).schema
    parsed = out.withColumn("__j", F.from_json("_ingest__raw", "map<string,string>"))
    back = parsed.select(*[F.col("__j")[f.name].cast(f.dataType).alias(f.name) for f in src_cols.fields])
    assert rows_of(back.collect()) == rows_of(out.select(*src_cols.names).collect())
    assert out.columns.index("_ingest__raw") == 11
    sample = json.loads(out.where("amount IS NOT NULL").first()["_ingest__raw"])
    assert isinstance(sample["posting_id"], int) and len(sample["amount"].split(".")[1]) == 5


@pytest.mark.parametrize("query,table", [(handoff.postings_csv_export, "postings"), (handoff.write_csv, "work_orders")])
def test_csv_exports_read_back_as_sql_text(spark, query, table):
    d = data_dir("odd")
    src = spark.read.parquet(f"{d}/{table}.parquet")
    assert rows_of(query(spark, d).collect()) == rows_of(as_text(src).collect())


def test_stage_files_and_manifest_laws(spark):
    d = data_dir("sf0.01")
    staged = handoff.stage_files(spark, d)
    src = as_text(ledger.postings(spark, d))
    assert rows_of(staged.drop("file_no").collect()) == rows_of(src.collect())
    nos = sorted(r[0] for r in staged.select("file_no").distinct().collect())
    assert nos == list(range(len(nos)))
    manifest = handoff.load_manifest(spark, d).collect()
    assert [m.number for m in manifest] == list(range(len(manifest)))
    assert sum(m.rows for m in manifest) == src.count() and all(m.size_bytes > 0 for m in manifest)


# --- reports and loops ---------------------------------------------------------


def test_ingest_run_report(spark):
    d = data_dir("sf0.001")
    r = ledger.ingest_run_report(spark, d).first()
    assert (r.source, r.sink, r.start) == ("postings", "snapshot", dt.datetime(2025, 3, 1))
    assert r.stop >= r.start and r.files >= 1 and r.rows == ledger.postings(spark, d).count()
    assert r.columns == ledger.postings(spark, d).columns + [
        "_ingest__source_env", "_ingest__run_id", "_ingest__job_name", "_ingest__version", "_ingest__load_time"]


def test_column_profile_is_close_to_exact(spark):
    d = data_dir("sf0.01")
    p = ledger.postings(spark, d)
    exact = {c: (p.where(F.col(c).isNull()).count(), p.select(c).where(F.col(c).isNotNull()).distinct().count()) for c in p.columns}
    prof = {r.column_name: r for r in ledger.load_column_profile(spark, d).collect()}
    assert set(prof) == set(p.columns)
    for c, (nulls, distinct) in exact.items():
        assert prof[c].rows == p.count() and prof[c].nulls == nulls
        assert abs(prof[c].distinct_approx - distinct) <= 0.05 * distinct


def test_catch_up_runs_match_a_plain_loop(spark):
    d = data_dir("sf0.001")
    rows = py_rows("sf0.001", "postings")
    ts = [r[9] for r in rows if r[9] is not None]
    top, mark, k, want = max(ts), dt.datetime(2023, 1, 1), 0, Counter()
    loaded = []
    while True:
        k += 1
        upper = mark + dt.timedelta(days=30)
        batch = [r for r in rows if r[9] is not None and mark < r[9] <= upper]
        want.update((r, k) for r in batch)
        loaded += [r[9] for r in batch]
        mark = max(loaded) if batch else upper
        if mark >= top:
            break
    got = Counter((tuple(r[:11]), r[11]) for r in ledger.gl_postings_catch_up_runs(spark, d).collect())
    assert got == want


# --- streams -------------------------------------------------------------------
