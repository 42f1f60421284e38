"""Run lineage and the raw JSON copy of each source row.

Lineage is five per-run constants appended to every row. They are
literals, never ``current_timestamp()``: the load time is taken once when
the run is described, so every row of a run carries the same value and a
re-executed task writes the same value again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import __version__
from ..functions.text import timestamp_text

DEFAULT_PREFIX = "_ingest__"
LINEAGE_FIELDS = ("source_env", "run_id", "job_name", "version", "load_time")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunInfo:
    """Who loaded a row, when and from where."""

    source_env: str
    run_id: str
    job_name: str
    version: str = __version__
    load_time: dt.datetime = field(default_factory=_now)

    def columns(self, prefix: str = DEFAULT_PREFIX) -> dict[str, Column]:
        load_time = F.lit(self.load_time.isoformat(sep=" ")).cast(T.TimestampNTZType())
        return {
            f"{prefix}source_env": F.lit(self.source_env),
            f"{prefix}run_id": F.lit(self.run_id),
            f"{prefix}job_name": F.lit(self.job_name),
            f"{prefix}version": F.lit(self.version),
            f"{prefix}load_time": load_time,
        }


def lineage_names(prefix: str = DEFAULT_PREFIX) -> list[str]:
    return [f"{prefix}{name}" for name in LINEAGE_FIELDS]


def add_lineage(df: DataFrame, run: RunInfo | None, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Append the five lineage columns; without a run the input is returned."""
    if run is None:
        return df
    clash = set(lineage_names(prefix)) & {c.lower() for c in df.columns}
    if clash:
        raise ValueError(f"input already has lineage columns {sorted(clash)}")
    return df.withColumns(run.columns(prefix))


def json_value(col: Column, data_type: T.DataType) -> Column:
    """The value as it goes into the raw JSON copy.

    Decimals become strings in plain notation with their declared scale and
    timestamps become 'YYYY-MM-DD HH:MM:SS[.ffffff]' strings, so the copy
    keeps exactly what the source sent; other values stay JSON scalars.
    """
    if isinstance(data_type, T.DecimalType):
        return col.cast(T.StringType())
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(col)
    if isinstance(data_type, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(data_type, T.BinaryType):
        return F.base64(col)
    return col


def raw_json(df: DataFrame, names: list[str] | None = None) -> Column:
    """A JSON object of the whole row, keys named as the columns (or ``names``),
    with nulls kept as JSON null."""
    keys = names or df.columns
    if len(keys) != len(df.columns):
        raise ValueError("one key name per column is needed")
    fields = [
        json_value(F.col(f"`{c}`"), df.schema[c].dataType).alias(key)
        for c, key in zip(df.columns, keys)
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def add_raw(df: DataFrame, prefix: str = DEFAULT_PREFIX, names: list[str] | None = None) -> DataFrame:
    """Append ``<prefix>raw``, a JSON copy of the row, after the data columns.

    Take it before any cast so it holds the source values; ``names`` gives the
    keys when the columns are renamed afterwards.
    """
    return df.withColumn(f"{prefix}raw", raw_json(df, names))
