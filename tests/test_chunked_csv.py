"""Reassembling CSV files from byte chunks cut anywhere."""

from __future__ import annotations

import csv as pycsv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.sources.chunked_csv import chunk_summaries, chunks_from_files, file_totals, records, scan_chunked_csv

SCHEMA = "export_id string, seq int, content binary"


def chunks_df(spark, files: dict[str, list[bytes]]):
    rows = [(e, i, bytearray(c)) for e, parts in files.items() for i, c in enumerate(parts)]
    return spark.createDataFrame(rows, SCHEMA)


def expected(files):
    out = {}
    for e, parts in files.items():
        text = b"".join(parts).decode("utf-8")
        for i, r in enumerate(pycsv.reader(io.StringIO(text, newline=""))):
            if i > 0:
                out[(e, i)] = r
    return out


def got(spark, files):
    return {(r.export_id, r.record_no): list(r.fields) for r in scan_chunked_csv(chunks_df(spark, files)).collect()}


def test_header_is_dropped(spark):
    assert got(spark, {"e": [b"header\nfirst\n"]}) == {("e", 1): ["first"]}
    assert got(spark, {"e": [b"header\n", b"second\n"]}) == {("e", 1): ["second"]}
    assert got(spark, {"e": [b""]}) == {}
    assert got(spark, {"e": [b"only,header"]}) == {}


def test_empty_fields_are_empty_strings(spark):
    assert got(spark, {"e": [b"a,b,c\r\n,\"\",x\r\n"]}) == {("e", 1): ["", "", "x"]}


# Made-up export content with the hard cases: quoted line ends, doubled
# quotes, commas, CRLF, multi-byte characters, no final line end.
SAMPLE = (
    'Plan,Område,Note\r\n'
    'P1,"Fjøs, nord","first line\nsecond ""quoted"" line"\r\n'
    'P2,Åsen,ø😀中\r\n'
    'P3,,"trailing\r\n"\r\n'
    'P4,"x",y'
).encode("utf-8")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=len(SAMPLE)), max_size=12))
def test_any_split_gives_the_same_rows(spark, cuts):
    points = sorted(set(cuts))
    parts, last = [], 0
    for p in points + [len(SAMPLE)]:
        parts.append(SAMPLE[last:p])
        last = p
    files = {"x": parts, "y": [b"h\n", b"a,\"b\n", b"c\"\n"]}
    assert got(spark, files) == expected(files)


# Made-up rows of a sloppy exporter: stray quotes in, before and behind fields, and one that stays open
SLOPPY = 'h,i\na"b,c\n"d"e,"f""g"h"\n"",",\n\n"x" "y",z""\n ""q"",\n"ø,\n1""2"3,"4\n5"\n6,7\n,"open\n,'.encode()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=len(SLOPPY)), max_size=30), st.text('",\nab', max_size=40))
def test_stray_quotes_harm_their_own_field_only(spark, cuts, more):
    points = [0, *sorted(cuts), len(SLOPPY)]
    files = {"x": [SLOPPY[a:b] for a, b in zip(points, points[1:])], "y": [c.encode() for c in "h\n" + more], "z": [("h\n" + more).encode()]}
    assert got(spark, files) == expected(files)


def test_totals_count_records_without_parsing(spark):
    files = {"x": [SAMPLE[:17], SAMPLE[17:]], "y": [b"h\r\n"], "z": [b""]}
    totals = {r.export_id: (r.bytes, r.records) for r in file_totals(chunk_summaries(chunks_df(spark, files))).collect()}
    assert totals == {"x": (len(SAMPLE), 5), "y": (3, 1), "z": (0, 0)}
    assert records(chunks_df(spark, files)).where("export_id = 'x'").count() == 5


def test_chunks_from_files(spark, tmp_path):
    cuts = [0, 9, 40, 41, len(SAMPLE)]
    for e in ("exp-a", "exp-b"):
        (tmp_path / e).mkdir()
        for i in range(len(cuts) - 1):
            (tmp_path / e / f"{i}.part").write_bytes(SAMPLE[cuts[i]:cuts[i + 1]])
    chunks = chunks_from_files(spark, str(tmp_path))
    assert sorted((r.export_id, r.seq) for r in chunks.select("export_id", "seq").collect()) == [
        (e, i) for e in ("exp-a", "exp-b") for i in range(4)]
    got = {(r.export_id, r.record_no): list(r.fields) for r in scan_chunked_csv(chunks).collect()}
    assert got == expected({"exp-a": [SAMPLE], "exp-b": [SAMPLE]})
