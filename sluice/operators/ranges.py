"""Step-function lookups: attach to each row the value of a per-key step
function of time, without pairing every row with every step.

A step table holds, per key, intervals (lo, hi] of time with a value. Rows
are joined on key and on a coarse time bucket (so a hot key is spread over
many join keys and each row meets only the few intervals of its bucket),
then filtered to the interval that holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small

BUCKET = "month"


def _bucket(col):
    return F.date_trunc(BUCKET, col)


def explode_buckets(steps: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row per (interval, bucket it overlaps); intervals must be bounded."""
    return steps.withColumn(
        "__bucket",
        F.explode(F.sequence(_bucket(F.col(lo)), _bucket(F.col(hi)), F.expr(f"INTERVAL 1 {BUCKET.upper()}"))),
    )


def lookup_steps(rows: DataFrame, steps: DataFrame, row_key: str, row_time: str, key: str, lo: str, hi: str) -> DataFrame:
    """Inner join of rows to the bounded interval (lo, hi] of their key that
    holds their time; step columns other than key/lo/hi are appended."""
    s = explode_buckets(steps, lo, hi)
    s = broadcast_if_small(s)
    r = rows.withColumn("__rbucket", _bucket(F.col(row_time)))
    cond = (
        (r[row_key] == s[key])
        & (r["__rbucket"] == s["__bucket"])
        & (r[row_time] > s[lo])
        & (r[row_time] <= s[hi])
    )
    return r.join(s, cond, "inner").drop("__rbucket", "__bucket", key, lo, hi)
