"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a job broadcasts to every executor. Marks,
# export metadata and per-chunk summaries stay far below it; anything larger
# is joined with a shuffle and left to adaptive execution (skew splitting).
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most
    ``max_rows`` rows. Call it on pinned (written) data, where the count is
    read from file metadata and the plan is not run twice."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
