"""Row-for-row comparison of two tables that should hold the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import quote_ident


def multiset_diff(
    left: DataFrame,
    right: DataFrame,
    columns: list[str],
    left_side: str = "left_only",
    right_side: str = "right_only",
) -> DataFrame:
    """Rows that ``left`` and ``right`` hold a different number of times,
    compared on ``columns``: (side, *columns, copies).

    ``side`` names the table with more copies and ``copies`` says by how
    many, so a row loaded twice on one side and once on the other shows as
    one extra copy. Nulls compare equal to nulls. Both inputs go through one
    shuffle on the compared columns; each side's copies are counted map-side
    first, so a row repeated millions of times moves as one partial count.
    """
    cols = [quote_ident(c) for c in columns]
    tagged = left.select(*cols, F.lit(1).cast("long").alias("__sign")).unionByName(
        right.select(*cols, F.lit(-1).cast("long").alias("__sign"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("__sign").alias("__net")).where(F.col("__net") != 0)
    return net.select(
        F.when(F.col("__net") > 0, F.lit(left_side)).otherwise(F.lit(right_side)).alias("side"),
        *cols,
        F.abs("__net").alias("copies"),
    )
