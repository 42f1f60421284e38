"""Folding names and conforming descriptions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.names import fold_name, fold_name_or_null, fold_names
from sluice.operators import conform
from sluice.operators.conform import Description


@pytest.mark.parametrize(
    "name,expected",
    [("føø", "foo"), ("fææ", "faeae"), ("FOO", "foo"), ("fåå", "faa"), ("ØRE", "ore"), ("Område_Kode", "omrade_kode"),
     ("ö", None), ("REF NR", None), ("2ND_REF", None), ("Sats$", None), ("", None), (" foo", None)],
)
def test_fold_name(name, expected):
    assert fold_name(name) == expected


def test_fold_names_rejects_invalid_and_colliding():
    assert fold_names(["BILAG_ID", "Beløp"]) == ["bilag_id", "belop"]
    with pytest.raises(ValueError):
        fold_names(["KÖR_ID"])
    with pytest.raises(ValueError):
        fold_names(["ANSVAR", "Ansvar"])


ALPHABET = "aAzZ_09 $æøåÆØÅöÖé"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=6), min_size=1, max_size=20))
def test_column_and_python_folding_agree(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(fold_name_or_null(F.col("n"))).collect()]
    assert got == [fold_name(n) for n in names]


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet=ALPHABET, max_size=8))
def test_folding_is_idempotent_and_case_blind(name):
    folded = fold_name(name)
    if folded is not None:
        assert fold_name(folded) == folded
    assert fold_name(name.upper()) == fold_name(name.lower()) or "ß" in name


def test_oracle_plan_defaults_precision_and_scale():
    plan = conform.oracle_plan([
        Description("foo", "VARCHAR", 38, 0), Description("BAR", "CHAR"), Description("Beløp", "NUMBER"),
        Description("N", "NUMBER", 0, -127), Description("D", "DATE"), Description("T", "TIMESTAMP", None, 6),
    ])
    assert [(p.name, p.data_type) for p in plan] == [
        ("foo", T.StringType()), ("bar", T.StringType()), ("belop", T.DecimalType(38, 5)),
        ("n", T.DecimalType(38, 5)), ("d", T.TimestampNTZType()), ("t", T.StringType()),
    ]


def test_sqlserver_plan_refuses_unmapped_types():
    with pytest.raises(ValueError, match="ratio"):
        conform.sqlserver_plan([Description("id", "int", 10, 0), Description("ratio", "float", 53)])


def test_conform_sqlserver_frame_types(spark):
    df = spark.createDataFrame([(1, 2, True, "x")], "a bigint, b int, c boolean, d string")
    out = conform.conform_sqlserver(df)
    assert [f.dataType for f in out.schema.fields] == [T.DecimalType(19, 0), T.DecimalType(10, 0), T.BooleanType(), T.StringType()]


def test_decimal_cast_rounds_half_away_from_zero(spark):
    df = spark.sql("SELECT CAST(-0.00500 AS DECIMAL(38,5)) a UNION ALL SELECT CAST(0.00500 AS DECIMAL(38,5))")
    plan = [conform.ColumnPlan("a", "a", T.DecimalType(38, 2))]
    assert sorted(r[0] for r in conform.cast(df, plan).collect()) == sorted([Decimal("-0.01"), Decimal("0.01")])


def test_conform_text_descriptions_keep_names(spark):
    df = spark.createDataFrame(
        [(1, "planning", "t", 1, "Cost Center", "NUMBER", None, None, True)],
        "column_id bigint, source_system string, source_table string, ordinal int, column_name string, "
        "source_type string, precision int, scale int, is_nullable boolean",
    )
    r = conform.conform_text_descriptions(df).first()
    assert (r["name"], r["target_type"], r["spark_type"], r["nullable"]) == ("Cost Center", "varchar", "string", True)


def test_user_mapper_is_one_projection(spark):
    df = spark.createDataFrame([(1, "2.5")], "ID int, Amount string")

    def mapper(f):
        return T.StructField(f.name.lower(), T.DecimalType(10, 2) if f.name == "Amount" else T.LongType())

    out = conform.apply_mapper(df, mapper)
    assert out.columns == ["id", "amount"] and str(out.first().amount) == "2.50"


def test_normalize_names_on_a_frame(spark):
    df = spark.createDataFrame([(1, 2)], "`BELØP` int, `Område_Kode` int")
    assert conform.normalize_names(df).columns == ["belop", "omrade_kode"]
    with pytest.raises(ValueError):
        conform.normalize_names(spark.createDataFrame([(1, 2)], "`føø` int, `foo` int"))


def test_conform_oracle_frame(spark):
    df = spark.createDataFrame([(1, "x", Decimal("2.5"))], "`BILAG_ID` bigint, `Tekst` string, `Beløp` decimal(10,2)")
    out = conform.conform_oracle(df)
    assert out.columns == ["bilag_id", "tekst", "belop"]
    assert [f.dataType for f in out.schema.fields] == [T.DecimalType(19, 0), T.StringType(), T.DecimalType(10, 2)]
