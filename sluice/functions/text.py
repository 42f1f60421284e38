"""Small text expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical(col: Column | str) -> Column:
    """Lower-cased text without surrounding white space, for matching codes
    such as ``'DONE '`` or ``' Prod'`` written by hand."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def timestamp_text(col: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', plus '.' and six digits when the fraction is not zero.
    The clock value is taken as it is, whatever the session's time zone."""
    text = col.cast("string")
    fraction = F.split_part(text, F.lit("."), F.lit(2))
    return F.when(fraction == "", text).otherwise(F.concat(F.split_part(text, F.lit("."), F.lit(1)), F.lit("."), F.rpad(fraction, 6, "0")))
