"""Conforming source column descriptions to target names and types.

Sources report each column as (name, type, precision, scale, nullable). A
conformer maps a description to the target's: a name, a target type
('number', 'varchar', 'datetime', 'boolean') and, for numbers, precision and
scale. Two forms exist:

* over a table of descriptions (one row per source column), as DataFrame
  expressions, for auditing many source tables at once;
* over one DataFrame, where the mapped descriptions become a single
  ``select`` of renames and casts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import fold_name_or_null, fold_names
from ..functions.text import timestamp_text

# Oracle source types with their own target type; every other type is text.
ORACLE_TYPES = {"NUMBER": "number", "VARCHAR": "varchar", "DATE": "datetime"}
# Unconstrained Oracle numbers get these.
ORACLE_DEFAULT_PRECISION = 38
ORACLE_DEFAULT_SCALE = 5

# SQL Server driver types and their target types; any other type is refused.
SQLSERVER_TYPES = {
    "bool": "boolean",
    "bit": "boolean",
    "datetime": "datetime",
    "int": "number",
    "Decimal": "number",
    "str": "varchar",
}

MAX_DECIMAL_PRECISION = 38


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])[key]


def _spark_type_text(target_type: Column, precision: Column, scale: Column) -> Column:
    return (
        F.when(target_type == "number", F.format_string("decimal(%d,%d)", precision, scale))
        .when(target_type == "varchar", F.lit("string"))
        .when(target_type == "datetime", F.lit("timestamp_ntz"))
        .when(target_type == "boolean", F.lit("boolean"))
    )


def conform_oracle_descriptions(descriptions: DataFrame) -> DataFrame:
    """Oracle descriptions: folded names (null when invalid), NUMBER, VARCHAR
    and DATE mapped, everything else text; precision null or 0 becomes 38,
    scale null or negative becomes 5."""
    st = F.col("source_type")
    target = F.coalesce(_map_lookup(ORACLE_TYPES, st), F.lit("varchar"))
    precision = F.when(F.col("precision").isNull() | (F.col("precision") == 0), F.lit(ORACLE_DEFAULT_PRECISION)).otherwise(F.col("precision"))
    scale = F.when(F.col("scale").isNull() | (F.col("scale") < 0), F.lit(ORACLE_DEFAULT_SCALE)).otherwise(F.col("scale"))
    return (
        descriptions.where(F.col("source_system") == "oracle")
        .select(
            "column_id",
            "source_table",
            "ordinal",
            fold_name_or_null(F.col("column_name")).alias("name"),
            target.alias("target_type"),
            precision.cast("int").alias("precision"),
            scale.cast("int").alias("scale"),
        )
        .withColumn("spark_type", _spark_type_text(F.col("target_type"), F.col("precision"), F.col("scale")))
    )


def conform_sqlserver_descriptions(descriptions: DataFrame) -> DataFrame:
    """SQL Server descriptions through a strict type table: names unchanged,
    unmapped types give a null target type. Integers become decimal(P,0)."""
    target = _map_lookup(SQLSERVER_TYPES, F.col("source_type"))
    scale_for_type = F.when(F.col("source_type") == "int", F.lit(0)).otherwise(F.col("scale"))
    spark_type = F.when(
        F.col("source_type") == "int",
        F.format_string("decimal(%d,0)", F.coalesce(F.col("precision"), F.lit(MAX_DECIMAL_PRECISION))),
    ).otherwise(_spark_type_text(target, F.col("precision"), scale_for_type))
    return descriptions.where(F.col("source_system") == "sqlserver").select(
        "column_id",
        "source_table",
        "ordinal",
        F.col("column_name").alias("name"),
        target.alias("target_type"),
        F.col("precision").cast("int").alias("precision"),
        F.col("scale").cast("int").alias("scale"),
        F.when(target.isNotNull(), spark_type).alias("spark_type"),
    )


def conform_text_descriptions(descriptions: DataFrame) -> DataFrame:
    """Planning-export descriptions: every column text, names unchanged."""
    return descriptions.where(F.col("source_system") == "planning").select(
        "column_id",
        "source_table",
        "ordinal",
        F.col("column_name").alias("name"),
        F.lit("varchar").alias("target_type"),
        F.lit("string").alias("spark_type"),
        F.col("precision").cast("int").alias("precision"),
        F.col("scale").cast("int").alias("scale"),
        F.lit(True).alias("nullable"),
    )


# --- one DataFrame -----------------------------------------------------------


@dataclass(frozen=True)
class Description:
    """One source column as a source database reports it."""

    name: str
    type: str
    precision: int | None = None
    scale: int | None = None
    nullable: bool = True


@dataclass(frozen=True)
class ColumnPlan:
    source: str
    name: str
    data_type: T.DataType


def describe_sqlserver(schema: T.StructType) -> list[Description]:
    """Describe Spark columns the way a SQL Server driver reports them."""
    out = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            width = {T.LongType: 19, T.IntegerType: 10, T.ShortType: 5, T.ByteType: 3}[type(t)]
            out.append(Description(f.name, "int", width, 0, f.nullable))
        elif isinstance(t, T.DecimalType):
            out.append(Description(f.name, "Decimal", t.precision, t.scale, f.nullable))
        elif isinstance(t, T.BooleanType):
            out.append(Description(f.name, "bool", 1, None, f.nullable))
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            out.append(Description(f.name, "datetime", 23, 3, f.nullable))
        elif isinstance(t, T.StringType):
            out.append(Description(f.name, "str", None, None, f.nullable))
        else:
            out.append(Description(f.name, t.simpleString(), None, None, f.nullable))
    return out


def describe_oracle(schema: T.StructType) -> list[Description]:
    """Describe Spark columns the way an Oracle driver reports them."""
    out = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.DecimalType):
            out.append(Description(f.name, "NUMBER", t.precision, t.scale, f.nullable))
        elif isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            out.append(Description(f.name, "NUMBER", {T.LongType: 19, T.IntegerType: 10, T.ShortType: 5, T.ByteType: 3}[type(t)], 0, f.nullable))
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            out.append(Description(f.name, "DATE", None, None, f.nullable))
        elif isinstance(t, T.StringType):
            out.append(Description(f.name, "VARCHAR", None, None, f.nullable))
        else:
            out.append(Description(f.name, t.simpleString().upper(), None, None, f.nullable))
    return out


def _decimal(precision: int, scale: int) -> T.DecimalType:
    if precision > MAX_DECIMAL_PRECISION:
        precision = MAX_DECIMAL_PRECISION
    if scale > precision:
        raise ValueError(f"scale {scale} is larger than precision {precision}")
    return T.DecimalType(precision, scale)


def oracle_plan(descriptions: list[Description]) -> list[ColumnPlan]:
    """Renames and casts for an Oracle source; raises on names that cannot be
    folded or that fold to the same identifier."""
    names = fold_names([d.name for d in descriptions])
    plan = []
    for d, name in zip(descriptions, names):
        target = ORACLE_TYPES.get(d.type, "varchar")
        if target == "number":
            precision = ORACLE_DEFAULT_PRECISION if not d.precision else d.precision
            scale = ORACLE_DEFAULT_SCALE if d.scale is None or d.scale < 0 else d.scale
            data_type: T.DataType = _decimal(precision, scale)
        elif target == "datetime":
            data_type = T.TimestampNTZType()
        else:
            data_type = T.StringType()
        plan.append(ColumnPlan(d.name, name, data_type))
    return plan


def sqlserver_plan(descriptions: list[Description]) -> list[ColumnPlan]:
    """Casts for a SQL Server source; raises when any type has no mapping."""
    unmapped = [f"{d.name} ({d.type})" for d in descriptions if d.type not in SQLSERVER_TYPES]
    if unmapped:
        raise ValueError(f"no target type for source columns: {', '.join(unmapped)}")
    plan = []
    for d in descriptions:
        target = SQLSERVER_TYPES[d.type]
        if d.type == "int":
            data_type: T.DataType = _decimal(d.precision or MAX_DECIMAL_PRECISION, 0)
        elif target == "number":
            data_type = _decimal(d.precision or MAX_DECIMAL_PRECISION, d.scale or 0)
        elif target == "boolean":
            data_type = T.BooleanType()
        elif target == "datetime":
            data_type = T.TimestampNTZType()
        else:
            data_type = T.StringType()
        plan.append(ColumnPlan(d.name, d.name, data_type))
    return plan


def text_plan(descriptions: list[Description]) -> list[ColumnPlan]:
    return [ColumnPlan(d.name, d.name, T.StringType()) for d in descriptions]


def rename(df: DataFrame, plan: list[ColumnPlan]) -> DataFrame:
    return df.select(*[F.col(f"`{p.source}`").alias(p.name) for p in plan])


def cast(df: DataFrame, plan: list[ColumnPlan], renamed: bool = True) -> DataFrame:
    """One projection of casts; columns not in the plan (lineage, raw) pass.
    Timestamps become text as in the raw copy, with no or six fraction digits."""
    by_name = {(p.name if renamed else p.source): p for p in plan}
    cols = []
    for f in df.schema.fields:
        p, value = by_name.get(f.name), F.col(f"`{f.name}`")
        if p and isinstance(p.data_type, T.StringType) and isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            value = timestamp_text(value)
        cols.append(value.cast(p.data_type).alias(p.name) if p else value)
    return df.select(*cols)


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its folded ASCII identifier; raises when a name
    cannot be folded or two names fold to the same identifier."""
    return df.toDF(*fold_names(df.columns))


def conform_sqlserver(df: DataFrame) -> DataFrame:
    """Conform a DataFrame read from SQL Server by the server's type rules."""
    return cast(df, sqlserver_plan(describe_sqlserver(df.schema)), renamed=False)


def conform_oracle(df: DataFrame, declared: list[Description] | None = None) -> DataFrame:
    """Fold names and conform types of a DataFrame read from Oracle, by the
    types the source declares or, without them, by those Spark read."""
    plan = oracle_plan(declared or describe_oracle(df.schema))
    return cast(rename(df, plan), plan)


def conform_text(df: DataFrame) -> DataFrame:
    return cast(df, text_plan([Description(c, "TEXT") for c in df.columns]), renamed=False)


def mapper_plan(schema: T.StructType, mapper: Callable[[T.StructField], T.StructField]) -> list[ColumnPlan]:
    """Renames and casts to what a user's mapper returns for each field."""
    plan = []
    for f in schema.fields:
        mapped = mapper(f)
        plan.append(ColumnPlan(f.name, mapped.name, mapped.dataType))
    names = [p.name.lower() for p in plan]
    if len(set(names)) != len(names):
        raise ValueError(f"mapped column names collide: {[p.name for p in plan]}")
    return plan


def apply_mapper(df: DataFrame, mapper: Callable[[T.StructField], T.StructField]) -> DataFrame:
    """Conform ``df`` with a user's mapper, all in one projection."""
    plan = mapper_plan(df.schema, mapper)
    return cast(rename(df, plan), plan)
