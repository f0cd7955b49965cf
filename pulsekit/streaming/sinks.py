"""Idempotent micro-batch sinks and the views that read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.config import path_exists

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch to ``<table>/batch_id=<id>``, replacing that
    folder.  A micro-batch replayed after a failure rewrites the same folder,
    so the table never holds a batch twice."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All micro-batches written so far (with their ``batch_id``)."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} int")
    return spark.read.option("basePath", table).parquet(table)


def latest_per_key(log: DataFrame, key: str) -> DataFrame:
    """The last written row of each key in an upsert log: the row of the
    highest ``batch_id``.  Keys of a log are unique within a batch."""
    latest = F.max(BATCH_COLUMN).over(Window.partitionBy(key))
    return (log.withColumn("_latest", latest)
            .where(F.col(BATCH_COLUMN) == F.col("_latest"))
            .drop("_latest", BATCH_COLUMN))
