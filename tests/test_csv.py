"""CSV hand-offs: round trips, bounded staging files, manifest, load by name."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import types as T

from sluice.sinks import csv

TRICKY = [
    (1, None), (2, ""), (3, " lead and trail "), (4, 'quote " inside'), (5, "comma, inside"),
    (6, "line\nfeed"), (7, "cr\r\nlf"), (8, "tab\there"), (9, "æøå 😀 中文"), (10, "\r"), (11, '""'),
]


def test_round_trip_keeps_null_apart_from_empty(spark, tmp_path):
    df = spark.createDataFrame(TRICKY, "id int, s string")
    path = str(tmp_path / "out")
    csv.write_csv(df, path)
    back = sorted((int(r.id), r.s) for r in csv.read_csv_text(spark, path).collect())
    assert back == TRICKY


def test_all_null_and_empty_rows_survive(spark, tmp_path):
    df = spark.createDataFrame([(None, None), ("", ""), ("x", None)], "s string, t string")
    path = str(tmp_path / "one")
    csv.write_csv(df, path)
    assert sorted(csv.read_csv_text(spark, path).collect(), key=repr) == sorted(df.collect(), key=repr)


def _files(path):
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv.gz"))


def test_staged_files_are_headed_and_bounded(spark, tmp_path):
    rows = [(i, ("x" * (i % 50)) + "\n" + ("y" * (i % 7))) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, s string").repartition(3)
    path = str(tmp_path / "stage")
    limit = 4096
    csv.stage_files(df, path, limit)
    files = _files(path)
    assert len(files) > 3
    for f in files:
        data = gzip.open(f, "rb").read()
        assert data.startswith(b"id,s\n") and data.count(b"id,s\n") == 1
        assert len(data) <= 2 * limit
    manifest = csv.csv_manifest(spark, path).collect()
    assert [m.number for m in manifest] == list(range(len(files)))
    assert sum(m.rows for m in manifest) == 2000
    assert all(m.size_bytes > 0 for m in manifest)
    loaded = csv.load_by_name(spark, path, df.schema)
    assert sorted(tuple(r) for r in loaded.collect()) == sorted(rows)


def test_empty_load_has_one_manifest_entry(spark, tmp_path):
    path = str(tmp_path / "empty")
    csv.stage_files(spark.createDataFrame([], "a int"), path, 1024)
    assert [(m.number, m.rows) for m in csv.csv_manifest(spark, path).collect()] == [(0, 0)]


def test_load_by_name_ignores_case_order_and_extras(spark, tmp_path):
    src = spark.createDataFrame([(1, "a", "2024-01-01 10:00:00.5", "1.25")], "ID int, NAME string, TS string, AMT string")
    path = str(tmp_path / "named")
    csv.write_csv(src.select("TS", "AMT", "NAME", "ID").withColumn("EXTRA", src.ID), path)
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("amt", T.DecimalType(10, 2)),
        T.StructField("missing", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    ])
    row = csv.load_by_name(spark, path, schema).first()
    assert row.id == 1 and str(row.amt) == "1.25" and row.missing is None and row.ts.microsecond == 500000


def test_a_few_wide_records_do_not_shrink_every_file(spark, tmp_path):
    rows = [(i, "x" * (20_000 if i % 500 == 0 else 20)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id int, s string").repartition(2)
    path = str(tmp_path / "wide")
    limit = 64 * 1024
    csv.stage_files(df, path, limit)
    files = _files(path)
    sizes = [len(gzip.open(f, "rb").read()) for f in files]
    assert max(sizes) <= 2 * limit
    assert len(files) < 20
    assert sum(m.rows for m in csv.csv_manifest(spark, path).collect()) == 5000
    assert sorted(tuple(r) for r in csv.load_by_name(spark, path, df.schema).collect()) == sorted(rows)


@pytest.mark.parametrize("dialect", ["round_trip", "excel"])
@pytest.mark.parametrize("parts", [1, 7, 40])
def test_staged_files_are_full_however_the_input_is_partitioned(spark, tmp_path, parts, dialect):
    rows = [(i, "x" * (i * 37 % 90)) for i in range(3000)] + [(3000, "w" * 30_000), (3001, None), (3001, None)]
    df = spark.createDataFrame(rows, "width int, record string").repartition(parts)
    path, limit = str(tmp_path / "full"), 8192
    csv.stage_files(df, path, limit, dialect)
    bodies = [gzip.open(f, "rb").read().splitlines(keepends=True) for f in part_files(path)]
    # the limit counts two quotes and a separator for each field, written or not
    bound = [sum(len(line) + 5 for line in lines) for lines in bodies]
    assert all(sum(map(len, lines[:-1])) <= limit for lines in bodies)
    # the last file and the one after the very wide record may be short
    assert sum(b < limit - 150 for b in bound) <= 2
    assert sum(m.rows for m in csv.csv_manifest(spark, path).collect()) == len(rows)


def python_csv(columns, rows) -> bytes:
    import csv as pycsv
    import io

    buf = io.StringIO()
    w = pycsv.writer(buf)
    w.writerow(columns)
    w.writerows(rows)
    return buf.getvalue().encode("utf-8")


def part_files(path):
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-"))


def test_excel_dialect_is_byte_for_byte_pythons(spark, tmp_path):
    df = spark.createDataFrame([(str(i), s) for i, s in TRICKY], "id string, `s,t` string")
    path = str(tmp_path / "excel")
    csv.write_excel_csv(df.coalesce(1), path)
    [only] = part_files(path)
    assert open(only, "rb").read() == python_csv(df.columns, [tuple(r) for r in df.collect()])


def test_excel_dialect_one_column_and_empty_values(spark, tmp_path):
    df = spark.createDataFrame([(None,), ("",), ("x",)], "s string")
    path = str(tmp_path / "one")
    csv.write_excel_csv(df.coalesce(1), path)
    [only] = part_files(path)
    assert open(only, "rb").read() == b's\r\n""\r\n""\r\nx\r\n'


def test_excel_dialect_heads_every_file(spark, tmp_path):
    import csv as pycsv
    import io

    df = spark.createDataFrame([(i, s) for i, s in TRICKY * 5], "id int, s string").repartition(4)
    path = str(tmp_path / "many")
    csv.write_excel_csv(df, path, compression="gzip")
    files = part_files(path)
    assert len(files) > 1
    rows = []
    for f in files:
        text = gzip.open(f, "rb").read().decode("utf-8")
        assert text.startswith("id,s\r\n")
        rows += list(pycsv.reader(io.StringIO(text, newline="")))[1:]
    want = [[str(i), "" if s is None else s] for i, s in TRICKY * 5]
    assert sorted(rows) == sorted(want)


def test_excel_dialect_empty_input_is_one_header_file(spark, tmp_path):
    path = str(tmp_path / "empty")
    csv.write_excel_csv(spark.createDataFrame([], "a int, b string"), path)
    assert [open(f, "rb").read() for f in part_files(path)] == [b"a,b\r\n"]


def test_excel_dialect_rolls_files_each_with_a_header(spark, tmp_path):
    rows = [(str(i), s) for i, s in TRICKY * 3]
    df = spark.createDataFrame(rows, "id string, s string").coalesce(1)
    path = str(tmp_path / "rolled")
    csv.write_excel_csv(df, path, max_records_per_file=4)
    files = part_files(path)
    assert len(files) == (len(rows) + 3) // 4
    body = b"".join(open(f, "rb").read().removeprefix(b"id,s\r\n") for f in files)
    assert all(open(f, "rb").read().startswith(b"id,s\r\n") for f in files)
    assert b"id,s\r\n" + body == python_csv(df.columns, [tuple(r) for r in df.collect()])


def test_excel_staging_is_headed_bounded_and_whole(spark, tmp_path):
    import csv as pycsv
    import io

    rows = [(i, ("x" * (i % 50)) + "\r\n" + ("y" * (i % 7))) for i in range(2000)] + [(9999, "w" * 3000)]
    df = spark.createDataFrame(rows, "id int, s string").repartition(3)
    path = str(tmp_path / "stage_excel")
    limit = 4096
    csv.stage_files(df, path, limit, dialect="excel")
    files = part_files(path)
    assert len(files) > 3
    got = []
    for f in files:
        text = gzip.open(f, "rb").read().decode("utf-8")
        records = list(pycsv.reader(io.StringIO(text, newline="")))
        assert records[0] == ["id", "s"] and ["id", "s"] not in records[1:]
        last = io.StringIO()
        pycsv.writer(last).writerow(records[-1])
        assert len(text.encode()) - len(last.getvalue().encode()) <= limit
        got += [(int(i), s) for i, s in records[1:]]
    assert sorted(got) == sorted(rows)
    assert sum(m.rows for m in csv.csv_manifest(spark, path).collect()) == len(rows)


def test_excel_dialect_matches_python_on_random_text(spark, tmp_path):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\n\t\u0000é😀')), max_size=6))
    runs = iter(range(10**6))

    @settings(max_examples=12, deadline=None)
    @given(rows=st.lists(st.tuples(text, text), min_size=1, max_size=8))
    def check(rows):
        path = str(tmp_path / f"r{next(runs)}")
        df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
        csv.write_excel_csv(df, path)
        [only] = part_files(path)
        assert open(only, "rb").read() == python_csv(df.columns, [tuple(r) for r in df.collect()])

    check()
