"""Property-management API responses (``api_responses``): splitting
envelopes into raw records, quarantining failures, and typed views."""

from __future__ import annotations

import json
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lineage import RunInfo
from ..sinks.tables import append_rows
from ..sources import envelope as env
from ..sources.tables import read_table
from ..workspace import new_database, qualified
from .pipeline import StagedLoad, stage_load
from .runs import job_run

TARGET = "property_api"
# how JSON writes a number; a cast would also take 'NaN' and '12d'
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "api_responses")


def records(resp: DataFrame) -> DataFrame:
    """response_id, source_table, element_no and raw JSON text of every element."""
    return env.scan_json_envelope(resp, keep=("response_id", "source_table")).select(
        "response_id", "source_table", F.col("element_no").cast("int").alias("element_no"), env.element_text(F.col("element")).alias("raw")
    )


def scan_json_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw JSON record per element of each successful response."""
    return env.scan_json_envelope(responses(spark, source_dir)).select(
        "response_id", F.col("element_no").cast("int").alias("element_no"), env.element_text(F.col("element")).alias("raw")
    )


def envelope_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses that reported failure, with their messages."""
    return env.envelope_failures(responses(spark, source_dir))


def quarantine(resp: DataFrame) -> DataFrame:
    """Responses a load refuses: reported failures and bodies that are not JSON."""
    return env.envelope_failures(resp).unionByName(env.malformed(resp))


def stage_responses(spark: SparkSession, source_dir: str, db: str, run: RunInfo) -> StagedLoad:
    """Split envelopes into raw records and stage them; failed responses go to a quarantine table."""
    resp = responses(spark, source_dir)
    append_rows(spark, quarantine(resp).withColumn("run_id", F.lit(run.run_id)), qualified(db, f"{TARGET}__quarantine"))
    return stage_load(spark, records(resp), db, TARGET, run, source_name="api_responses")


def property_api_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split envelopes into raw records, quarantine failed responses and
    append the records with lineage to history (and the snapshot). Returns
    the rows this run appended."""
    run = job_run("property_api")
    result = stage_responses(spark, source_dir, new_database(spark, TARGET), run).publish()
    return spark.table(result.history).where(F.col("_ingest__run_id") == run.run_id)


def building_elements(resp: DataFrame) -> DataFrame:
    """Elements of successful 'buildings' responses that are JSON objects."""
    e = env.scan_json_envelope(resp.where(F.col("source_table") == "buildings"), keep=("response_id", "fetched_at"))
    return e.where(F.schema_of_variant("element").startswith("OBJECT"))


def _number(v, data_type: str):
    """A JSON number, or a string holding one, as ``data_type``; else null."""
    t = F.schema_of_variant(v)
    text = (t == "STRING") & F.try_variant_get(v, "$", "string").rlike(JSON_NUMBER)
    return F.when(env.is_numeric(v) | text, F.try_variant_get(v, "$", data_type))


def building_records_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw building records turned into typed columns for analysts."""
    e = building_elements(responses(spark, source_dir))
    el = F.col("element")
    return e.select(
        "response_id",
        F.col("element_no").cast("int").alias("element_no"),
        F.try_variant_get(el, "$.BuildingId", "bigint").alias("building_id"),
        F.try_variant_get(el, "$.Name", "string").alias("name"),
        F.try_variant_get(el, "$.Address", "string").alias("address"),
        _number(F.variant_get(el, "$.AreaM2", "variant"), "double").alias("area_m2"),
        F.try_variant_get(el, "$.Built", "int").alias("built"),
        F.try_variant_get(el, "$.Tags", "array<string>").alias("tags"),
        F.try_variant_get(el, "$.Owner.OrgNo", "string").alias("owner_org_no"),
    )


def identified_buildings(resp: DataFrame) -> DataFrame:
    """Raw building records that carry an integer BuildingId."""
    e = building_elements(resp)
    bid = F.variant_get(F.col("element"), "$.BuildingId", "variant")
    return e.where(F.schema_of_variant(bid) == "BIGINT").select(
        F.variant_get(F.col("element"), "$.BuildingId", "bigint").alias("building_id"),
        "fetched_at",
        "response_id",
        F.col("element_no").cast("int").alias("element_no"),
        env.element_text(F.col("element")).alias("raw"),
    )


def latest_building_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently fetched raw record of each building (ties: greatest
    response_id, then element_no). Partial aggregation keeps one candidate
    per building and task before the shuffle."""
    keyed = identified_buildings(responses(spark, source_dir))
    latest = keyed.groupBy("building_id").agg(F.max(F.struct("fetched_at", "response_id", "element_no", "raw")).alias("r"))
    return latest.select("building_id", "r.response_id", "r.element_no", "r.fetched_at", "r.raw")


def comparable(value: Any) -> Any:
    """A parsed JSON value such that equal means the same JSON: Python would
    hold true equal to 1."""
    if isinstance(value, dict):
        return {k: comparable(v) for k, v in value.items()}
    if isinstance(value, list):
        return [comparable(v) for v in value]
    return ("boolean", value) if isinstance(value, bool) else value


def differing_keys(old: str, new: str) -> list[str]:
    """Top-level keys on which two JSON objects differ; a missing key is null."""
    a, b = (comparable(json.loads(text, parse_float=Decimal)) for text in (old, new))
    return [k for k in sorted(a.keys() | b.keys()) if a.get(k) != b.get(k)]


def building_changes(resp: DataFrame) -> DataFrame:
    """What changed in each building's record from one delivery to the next.

    Records with the text of the one before are left out before Python
    compares the others by value, a batch at a time."""

    @F.pandas_udf("array<string>")
    def changed(old: pd.Series, new: pd.Series) -> pd.Series:
        return pd.Series([differing_keys(a, b) for a, b in zip(old, new)], dtype=object)

    def value(text: str):
        entries = F.try_parse_json(F.col(text)).cast("map<string,variant>")
        return F.nullif(F.to_json(F.try_element_at(entries, F.col("key"))), F.lit("null"))

    in_order = Window.partitionBy("building_id").orderBy("fetched_at", "response_id", "element_no")
    pairs = identified_buildings(resp).withColumn("before", F.lag("raw").over(in_order)).where("before <> raw")
    return pairs.withColumn("key", F.explode(changed("before", "raw"))).select(
        "building_id", "response_id", "element_no", "fetched_at", "key", value("before").alias("old_value"), value("raw").alias("new_value")
    )


def building_record_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key by key, what each delivery changed in a building's record."""
    return building_changes(responses(spark, source_dir))


def api_record_count_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Responses whose stated record total differs from the records delivered."""
    d = env.decode(responses(spark, source_dir)).where(F.col("__env").isNotNull() & ~F.col("__failed"))
    total = F.variant_get(F.col("__env"), "$.TotalNumberOfRecords", "variant")
    stated = F.try_variant_get(F.col("__env"), "$.TotalNumberOfRecords", "bigint")
    elements = env.table_elements(F.col("__env"))
    actual = F.when(elements.isNull(), F.lit(0)).otherwise(F.size(elements)).cast("bigint")
    return (
        d.where(env.is_numeric(total))
        .select("response_id", "source_table", stated.alias("stated"), actual.alias("actual"))
        .where(F.col("stated") != F.col("actual"))
    )


# --- what the checks return, stated as SQL over the same tables ---------------

ENVELOPE_FAILURES_SQL = """
SELECT response_id, source_table, json_extract_string(body, '$.Message') AS message
FROM api_responses
WHERE json_extract(body, '$.Success')::VARCHAR = 'false'
"""

API_RECORD_COUNT_MISMATCH_SQL = """
WITH ok AS (
  SELECT response_id, source_table, body FROM api_responses
  WHERE coalesce(json_extract(body, '$.Success')::VARCHAR, '') <> 'false'
    AND json_type(body, '$.TotalNumberOfRecords') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT response_id, source_table, CAST(json_extract(body, '$.TotalNumberOfRecords') AS BIGINT) AS stated,
       CAST(coalesce(json_array_length(CAST(json_extract_string(body, '$.DataTable') AS JSON), '$.table'), 0) AS BIGINT) AS actual
FROM ok
WHERE CAST(json_extract(body, '$.TotalNumberOfRecords') AS BIGINT)
   <> coalesce(json_array_length(CAST(json_extract_string(body, '$.DataTable') AS JSON), '$.table'), 0)
"""

BUILDING_RECORDS_TYPED_SQL = """
WITH ok AS (
  SELECT response_id, CAST(json_extract_string(body, '$.DataTable') AS JSON) AS dt FROM api_responses
  WHERE coalesce(json_extract(body, '$.Success')::VARCHAR, '') <> 'false' AND source_table = 'buildings'),
el AS (
  SELECT response_id, i - 1 AS element_no, json_extract(dt, '$.table[' || (i - 1) || ']') AS e
  FROM ok, range(1, CAST(coalesce(json_array_length(dt, '$.table'), 0) AS BIGINT) + 1) t(i))
SELECT response_id, CAST(element_no AS INTEGER) AS element_no,
       CAST(json_extract(e, '$.BuildingId') AS BIGINT) AS building_id,
       json_extract_string(e, '$.Name') AS name,
       json_extract_string(e, '$.Address') AS address,
       TRY_CAST(json_extract_string(e, '$.AreaM2') AS DOUBLE) AS area_m2,
       CAST(json_extract(e, '$.Built') AS INTEGER) AS built,
       CAST(json_extract(e, '$.Tags') AS VARCHAR[]) AS tags,
       json_extract_string(e, '$.Owner.OrgNo') AS owner_org_no
FROM el WHERE json_type(e) = 'OBJECT'
"""
