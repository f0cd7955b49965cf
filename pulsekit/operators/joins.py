"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only when it has at most this many rows; beyond it the
# optimizer plans an ordinary shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking its size.

    The check runs a bounded job (``limit(max_rows + 1).count()``) rather than
    trusting an estimate.  A side over the limit is returned unmarked, so
    Spark falls back to a sort-merge or shuffled-hash join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame | None:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows,
    else None, for callers that only want a filtering join when it is cheap."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else None
