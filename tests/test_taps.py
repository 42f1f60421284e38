"""A user's own source: one task per part, the mark handed over, loads like any other."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.plans.pipeline import run_ingest
from sluice.sources.taps import Tap, read_tap
from sluice.workspace import new_database


class Numbers(Tap):
    def __init__(self, honest: bool = True, tens: tuple[int, ...] = (0, 10, 20)) -> None:
        self.honest, self.tens = honest, tens

    def schema(self):
        return T.StructType([T.StructField("n", T.LongType()), T.StructField("asked", T.StringType())])

    def parts(self, mark):
        return [t for t in self.tens if mark is None or t + 9 > mark]

    def rows(self, part, mark):
        return ((n, str(mark)) for n in range(part, part + 10) if not self.honest or mark is None or n > mark)


def test_a_tap_loads_like_any_source(spark):
    rows = read_tap(spark, Numbers(), "n", 14)
    assert {r.asked for r in rows.collect()} == {"14"} and rows.select(F.spark_partition_id()).distinct().count() == 2
    result = run_ingest(spark, rows, new_database(spark, "tap"), "t")
    assert sorted(r.n for r in spark.table(result.snapshot).collect()) == list(range(15, 30))


def test_old_rows_never_pass(spark):
    assert sorted(r.n for r in read_tap(spark, Numbers(honest=False), "n", 17).collect()) == list(range(18, 30))
    assert read_tap(spark, Numbers(), "n", 99).count() == 0
    assert read_tap(spark, Numbers()).count() == 30
    assert read_tap(spark, Numbers(tens=())).count() == 0
