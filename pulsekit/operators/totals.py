"""Running totals over values that are too many for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir


def running_totals(rows: DataFrame, by: str, value: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_until``: within each group of ``by``, the column's sum over all
    rows up to this ``value``.  Each ``(by, value)`` occurs once.

    Rows are range-partitioned, summed inside each range, and each range then adds
    the totals of the earlier ones: a table of one row for each range and group."""
    ensure_checkpoint_dir(rows.sparkSession)
    # Written once, since another run might draw the ranges elsewhere.
    ranges = rows.repartitionByRange(by, value).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(by, "range").agg(*[F.sum(c).alias(f"{c}_range") for c in columns]).select(
        by, "range", *[F.coalesce(F.sum(f"{c}_range").over(earlier), F.lit(0)).alias(f"{c}_before") for c in columns])
    inside = Window.partitionBy(by, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.join(totals, [by, "range"]).select(
        *rows.columns, *[(F.sum(c).over(inside) + F.col(f"{c}_before")).alias(f"{c}_until") for c in columns])
