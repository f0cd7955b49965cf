"""What differs between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(current: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns, former`` for each key whose row differs: 'added',
    'removed' or 'changed', the sorted names of the columns that differ (for 'changed'),
    and the former row (null for 'added').

    Both sides have one row for each key and the same columns.  Values compare exactly;
    null equals null and NaN equals NaN."""
    if sorted(current.columns) != sorted(new.columns):
        raise ValueError(f"columns differ: {sorted(set(current.columns) ^ set(new.columns))}")
    values = [c for c in current.columns if c != key]
    old, now = (side.select(key, F.struct(*side.columns).alias(name)) for side, name in ((current, "former"), (new, "now")))
    differing = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col("former")[c].eqNullSafe(F.col("now")[c]), F.lit(c)) for c in values]))).cast("array<string>")
    change = (F.when(F.col("former").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(F.size("differing") > 0, "changed"))
    return (old.join(now, key, "full").withColumn("differing", differing).withColumn("change", change).where("change IS NOT NULL")
            .select(key, "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns"), "former"))
