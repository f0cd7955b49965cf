"""Repeatable pseudo-random draws keyed by a row's own key.

``rand(seed)`` depends on how rows are split into partitions, so a label drawn
with it changes when the data is repartitioned or rerun.  A draw computed from
a hash of ``seed:salt:key`` is a pure function of the row and therefore the
same on every run, partitioning and engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_TWO_TO_32 = 4294967296.0


def uniform_draw(salt: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Uniform draw on [0, 1): the first 8 hex digits of
    ``md5('<seed>:<salt>:<key as decimal text>')`` read as an unsigned 32-bit
    integer, divided by 2^32."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_TWO_TO_32)


def duckdb_uniform_draw(salt: str, key: str, seed: int = DEFAULT_SEED) -> str:
    """The same draw as a DuckDB SQL expression, for SQL statements of results."""
    return (f"(CAST(CAST(concat('0x', substr(md5(concat('{seed}:{salt}:', "
            f"CAST({key} AS VARCHAR))), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0)")
