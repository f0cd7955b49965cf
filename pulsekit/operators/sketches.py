"""Bounded-memory estimates of distinct counts.

A single HyperLogLog++ sketch over a whole table is merged in one final
task, one sketch per map task.  Here the key space is first split into
``buckets`` by a hash independent of the sketch's own hash; each bucket gets
a small sketch, the buckets merge in parallel, and their estimates (of
disjoint sets) are summed.  The relative error of the sum shrinks with the
square root of the number of buckets, so small sketches give a tight total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
DEFAULT_RSD = 0.02


def approx_distinct_count(df: DataFrame, col: str, by=(), buckets: int = DEFAULT_BUCKETS,
                          rsd: float = DEFAULT_RSD, out: str = "estimate") -> DataFrame:
    """Estimated number of distinct ``col`` values per ``by`` group (one
    row overall without ``by``), as a double."""
    bucket = F.pmod(F.hash(F.col(col)), F.lit(buckets)).alias("_bucket")
    per_bucket = (df.select(*by, col, bucket)
                  .groupBy(*by, "_bucket")
                  .agg(F.approx_count_distinct(col, rsd).alias("_n")))
    return per_bucket.groupBy(*by).agg(F.sum("_n").cast("double").alias(out))
