"""JSON envelopes from a property-management API.

A response body is a JSON object ``{"Success", "Message",
"TotalNumberOfRecords", "DataTable"}`` where ``DataTable`` is itself a JSON
string (encoded a second time) holding ``{"table": [...]}``. Only a literal
``false`` in ``Success`` marks a failure; a missing ``Success`` is success.

Bodies are decoded with ``parse_json`` into variants, which keep every
element as sent (objects, arrays, strings with their quotes, numbers, null),
and split with ``posexplode``: each response becomes its own rows on the
executor that read it, with no shuffle. A key that an object repeats keeps its
last value. What cannot be decoded is listed by :func:`malformed` with a reason, so
that every response ends up in the records or in the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def envelope(body: Column) -> Column:
    """The decoded body; null when it is not valid JSON."""
    return F.try_parse_json(body)


def failed(env: Column) -> Column:
    """True only when ``Success`` is the JSON literal false."""
    return F.coalesce(F.to_json(F.variant_get(env, "$.Success", "variant")) == F.lit("false"), F.lit(False))


def is_numeric(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")


def table_elements(env: Column) -> Column:
    """The ``table`` array inside the JSON string ``DataTable``, as variants."""
    inner = F.try_parse_json(F.variant_get(env, "$.DataTable", "string"))
    return F.try_variant_get(inner, "$.table", "array<variant>")


def decode(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``__env`` (the decoded body) and ``__failed``. Repeated keys are a setting
    of the session, which this turns on."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    env = envelope(F.col(body))
    return responses.withColumn("__env", env).withColumn("__failed", failed(F.col("__env")))


def scan_json_envelope(responses: DataFrame, keep: tuple[str, ...] = ("response_id",), body: str = "body") -> DataFrame:
    """One row per element of each successful response's table, in array
    order: the ``keep`` columns, element_no (from 0) and the element as
    variant ``element``."""
    d = decode(responses, body).where(F.col("__env").isNotNull() & ~F.col("__failed"))
    return d.select(*keep, F.posexplode(table_elements(F.col("__env"))).alias("element_no", "element"))


def element_text(element: Column) -> Column:
    """An element as JSON text."""
    return F.to_json(element)


def envelope_failures(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "source_table"), body: str = "body") -> DataFrame:
    """Responses whose Success is literal false, with their Message."""
    d = decode(responses, body).where(F.col("__failed"))
    return d.select(*keep, F.variant_get(F.col("__env"), "$.Message", "string").alias("message"))


def malformed(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "source_table"), body: str = "body") -> DataFrame:
    """Responses without a reported failure whose body or data table cannot be decoded."""
    env = F.col("__env")
    table = F.try_variant_get(env, "$.DataTable", "string")
    lost = table.isNotNull() & table_elements(env).isNull()
    reason = F.when(env.isNull(), "body is not valid JSON").when(lost, "DataTable holds no readable table")
    return decode(responses, body).where(~F.col("__failed")).select(*keep, reason.alias("message")).where("message IS NOT NULL")
