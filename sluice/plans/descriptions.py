"""Column descriptions reported by the sources (``source_columns``) and
their conformed target form, for auditing source tables before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import folded_name, is_identifier
from ..operators import conform
from ..sources.tables import read_table


def source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "source_columns")


def normalized_names(descriptions: DataFrame) -> DataFrame:
    folded = folded_name(F.col("column_name"))
    valid = is_identifier(folded)
    return descriptions.select(
        "column_id",
        "source_system",
        "source_table",
        "column_name",
        F.when(valid, folded).alias("normalized"),
        valid.alias("valid"),
    )


def normalize_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold every reported name into a lower-case ASCII identifier, or mark it invalid."""
    return normalized_names(source_columns(spark, source_dir))


def name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of one source table whose valid names fold to the same identifier."""
    n = normalized_names(source_columns(spark, source_dir)).where("valid")
    return (
        n.groupBy("source_system", "source_table", "normalized")
        .agg(F.array_sort(F.collect_list(F.struct("column_id", "column_name"))).alias("c"))
        .where(F.size("c") >= 2)
        .select(
            "source_system",
            "source_table",
            "normalized",
            F.col("c.column_id").alias("column_ids"),
            F.col("c.column_name").alias("names"),
        )
    )


def conform_oracle_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target names, types, precision and scale of Oracle columns."""
    return conform.conform_oracle_descriptions(source_columns(spark, source_dir))


def conform_sqlserver_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target types of SQL Server columns by the strict type table."""
    return conform.conform_sqlserver_descriptions(source_columns(spark, source_dir))


def conform_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planning-export columns: all text, names unchanged."""
    return conform.conform_text_descriptions(source_columns(spark, source_dir))


def loadable_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Oracle and SQL Server source table: whether a load can conform it."""
    return loadable_tables(source_columns(spark, source_dir))


def loadable_tables(descriptions: DataFrame) -> DataFrame:
    """Per source table: whether a load can conform it, and why not.

    Oracle tables fail on a name that cannot be folded or two names folding
    to one; SQL Server tables fail on a type without a mapping."""
    ora = conform.conform_oracle_descriptions(descriptions)
    ora_t = ora.groupBy("source_table").agg(
        F.count_if(F.col("name").isNull()).alias("invalid"),
        (F.count("name") - F.count_distinct("name")).alias("dup"),
    )
    ora_r = ora_t.select(
        F.lit("oracle").alias("source_system"),
        "source_table",
        ((F.col("invalid") == 0) & (F.col("dup") == 0)).alias("loadable"),
    )
    mss = conform.conform_sqlserver_descriptions(descriptions)
    mss_r = mss.groupBy("source_table").agg((F.count_if(F.col("target_type").isNull()) == 0).alias("loadable")).select(
        F.lit("sqlserver").alias("source_system"), "source_table", "loadable"
    )
    return ora_r.unionByName(mss_r)


# --- what the audits return, stated as SQL over the same tables ---------------

FOLDED_NAME_SQL = "replace(replace(replace(lower(column_name), 'æ', 'ae'), 'ø', 'o'), 'å', 'a')"

NORMALIZE_NAMES_SQL = f"""
SELECT column_id, source_system, source_table, column_name,
       CASE WHEN regexp_full_match({FOLDED_NAME_SQL}, '[a-z_][a-z0-9_]*') THEN {FOLDED_NAME_SQL} END AS normalized,
       regexp_full_match({FOLDED_NAME_SQL}, '[a-z_][a-z0-9_]*') AS valid
FROM source_columns
"""

NAME_COLLISIONS_SQL = f"""
SELECT source_system, source_table, normalized,
       list(column_id ORDER BY column_id) AS column_ids, list(column_name ORDER BY column_id) AS names
FROM ({NORMALIZE_NAMES_SQL}) WHERE valid
GROUP BY source_system, source_table, normalized
HAVING count(*) >= 2
"""

CONFORM_ORACLE_TYPES_SQL = f"""
SELECT column_id, source_table, ordinal,
       CASE WHEN regexp_full_match({FOLDED_NAME_SQL}, '[a-z_][a-z0-9_]*') THEN {FOLDED_NAME_SQL} END AS name,
       CASE source_type WHEN 'NUMBER' THEN 'number' WHEN 'VARCHAR' THEN 'varchar' WHEN 'DATE' THEN 'datetime'
            ELSE 'varchar' END AS target_type,
       CAST(CASE WHEN precision IS NULL OR precision = 0 THEN 38 ELSE precision END AS INTEGER) AS precision,
       CAST(CASE WHEN scale IS NULL OR scale < 0 THEN 5 ELSE scale END AS INTEGER) AS scale,
       CASE source_type
         WHEN 'NUMBER' THEN 'decimal(' || CASE WHEN precision IS NULL OR precision = 0 THEN 38 ELSE precision END
                            || ',' || CASE WHEN scale IS NULL OR scale < 0 THEN 5 ELSE scale END || ')'
         WHEN 'DATE' THEN 'timestamp_ntz' ELSE 'string' END AS spark_type
FROM source_columns WHERE source_system = 'oracle'
"""

CONFORM_SQLSERVER_TYPES_SQL = """
SELECT column_id, source_table, ordinal, column_name AS name,
       CASE source_type WHEN 'bool' THEN 'boolean' WHEN 'bit' THEN 'boolean' WHEN 'datetime' THEN 'datetime'
            WHEN 'int' THEN 'number' WHEN 'Decimal' THEN 'number' WHEN 'str' THEN 'varchar' END AS target_type,
       precision, scale,
       CASE source_type WHEN 'bool' THEN 'boolean' WHEN 'bit' THEN 'boolean' WHEN 'datetime' THEN 'timestamp_ntz'
            WHEN 'int' THEN 'decimal(' || coalesce(precision, 38) || ',0)'
            WHEN 'Decimal' THEN 'decimal(' || precision || ',' || scale || ')'
            WHEN 'str' THEN 'string' END AS spark_type
FROM source_columns WHERE source_system = 'sqlserver'
"""

CONFORM_TEXT_SQL = """
SELECT column_id, source_table, ordinal, column_name AS name, 'varchar' AS target_type, 'string' AS spark_type,
       precision, scale, true AS nullable
FROM source_columns WHERE source_system = 'planning'
"""

LOADABLE_SOURCE_TABLES_SQL = f"""
WITH o AS (
  SELECT source_table,
         CASE WHEN regexp_full_match({FOLDED_NAME_SQL}, '[a-z_][a-z0-9_]*') THEN {FOLDED_NAME_SQL} END AS name
  FROM source_columns WHERE source_system = 'oracle')
SELECT 'oracle' AS source_system, source_table,
       (count(*) FILTER (WHERE name IS NULL) = 0 AND count(name) = count(DISTINCT name)) AS loadable
FROM o GROUP BY source_table
UNION ALL
SELECT 'sqlserver', source_table,
       count(*) FILTER (WHERE source_type NOT IN ('bool', 'bit', 'datetime', 'int', 'Decimal', 'str')) = 0
FROM source_columns WHERE source_system = 'sqlserver' GROUP BY source_table
"""
