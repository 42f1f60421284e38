"""JSON envelopes: failures, element splitting, raw text."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sluice.sources.envelope import element_text, envelope_failures, scan_json_envelope


def bodies(spark, items):
    return spark.createDataFrame([(i, "t", b) for i, b in enumerate(items)], "response_id bigint, source_table string, body string")


def wrap(table, **extra):
    return json.dumps({**extra, "DataTable": json.dumps({"table": table})})


def test_two_records_from_one_envelope(spark):
    body = '{"DataTable": "{\\"table\\":[{\\"test\\":\\"wohoo\\"}, {\\"test2\\":\\"jippi\\"}]}"}'
    rows = scan_json_envelope(bodies(spark, [body])).select("element_no", element_text(F.col("element")).alias("raw")).collect()
    assert [(r.element_no, json.loads(r.raw)) for r in rows] == [(0, {"test": "wohoo"}), (1, {"test2": "jippi"})]


def test_failures_empty_tables_and_odd_elements(spark):
    # Made-up API responses for the test, including a failed login.
    items = [
        json.dumps({"Success": False, "Message": "Session expired", "DataTable": None}),
        wrap([], Success=True),
        wrap([None, "bare", 3, [1, {"a": None}], {"k": "ø"}, {"k": "ø"}]),
        json.dumps({"Success": "false", "DataTable": json.dumps({"table": [1]})}),
    ]
    df = bodies(spark, items)
    fails = [(r.response_id, r.message) for r in envelope_failures(df).collect()]
    assert fails == [(0, "Session expired")]
    rows = scan_json_envelope(df).select("response_id", "element_no", element_text(F.col("element")).alias("raw")).collect()
    got = [(r.response_id, r.element_no, json.loads(r.raw)) for r in rows]
    assert got == [
        (2, 0, None), (2, 1, "bare"), (2, 2, 3), (2, 3, [1, {"a": None}]), (2, 4, {"k": "ø"}), (2, 5, {"k": "ø"}),
        (3, 0, 1),
    ]
    raw_string = [r.raw for r in rows if r.response_id == 2 and r.element_no == 1][0]
    assert raw_string == '"bare"'
