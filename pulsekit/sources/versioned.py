"""Tables that are replaced completely or not at all.

Each version of a table lies in a folder of its own.  A small file names the version that
counts; it is written under another name and renamed when the version's data are complete.
Readers therefore see the former version until the new one is whole, and a job that stops
halfway leaves it in place.  One job at a time may write a table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of the table's complete versions, oldest first."""
    files, commits = _files(spark, f"{table}/commits")
    if not files.exists(commits):
        return []
    names = sorted(status.getPath().getName() for status in files.listStatus(commits))
    return [f"{table}/versions/{name}" for name in names if not name.startswith(".")]


def new_version(spark: SparkSession, table: str) -> str:
    """A folder for the next version's data."""
    return f"{table}/versions/{len(versions(spark, table)) + 1:09d}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Make a complete version the one that counts."""
    name = version.rsplit("/", 1)[1]
    files, hidden = _files(spark, f"{table}/commits/.{name}")
    files.create(hidden, True).close()
    if not files.rename(hidden, _files(spark, f"{table}/commits/{name}")[1]):
        raise OSError(f"{version} could not be published")


def read_version(spark: SparkSession, table: str, part: str = "rows") -> DataFrame:
    """The latest complete version's data."""
    found = versions(spark, table)
    if not found:
        raise FileNotFoundError(f"{table} has no complete version")
    return spark.read.parquet(f"{found[-1]}/{part}")
