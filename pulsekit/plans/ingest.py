"""Ingest jobs: the clean recordings table and the typed statement lookup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.config import work_dir
from pulsekit.operators.changes import table_changes
from pulsekit.plans.common import DISTINCT_RECORDS_SQL, records
from pulsekit.sources import records as record_io
from pulsekit.sources import versioned
from pulsekit.sources.archive import read_folder
from pulsekit.sources.statements import ingest_statement_lookup as type_lookup
from pulsekit.sources.tables import STATEMENTS, read_table


def ingest_records(spark: SparkSession, data_dir: str, out: str | None = None,
                   replace: bool = False) -> DataFrame:
    """Drop repeated export rows and write the clean recordings table;
    returns the written table.  The job's own table under the work root is
    replaced by each run; a caller-given ``out`` is replaced only with
    ``replace``."""
    path = out or work_dir(spark, data_dir, "tables", "records_clean")
    mode = "overwrite" if out is None or replace else "errorifexists"
    record_io.write_table(record_io.ingest_records(records(spark, data_dir)), path, mode)
    return spark.read.parquet(path)


INGEST_RECORDS_SQL = f"SELECT * FROM {DISTINCT_RECORDS_SQL}"


def ingest_statement_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup with boolean kind flags and clean column names."""
    return type_lookup(read_table(spark, data_dir, STATEMENTS))


INGEST_STATEMENT_LOOKUP_SQL = (
    "SELECT code, description, coalesce(diagnostic = 1.0, false) AS diagnostic, "
    "coalesce(form = 1.0, false) AS form, coalesce(rhythm = 1.0, false) AS rhythm, "
    "diagnostic_class, diagnostic_subclass, statement_category AS category, scp_description, "
    "aha_code, aecg_refid, cdisc_code, dicom_code FROM ecg_statements")


def read_records_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Recordings delivered as headered CSV, bound by header name."""
    return record_io.read_records_csv(spark, csv_path)


def import_public_records(spark: SparkSession, csv_path: str, out: str | None = None) -> DataFrame:
    """Load recordings from the CSV layout in which they are published, once each,
    into a clean table, which replaces an earlier one.  ``unreadable`` names the
    columns of each recording whose field couldn't be read."""
    path = out or work_dir(spark, csv_path, "tables", "records_public")
    record_io.write_table(record_io.read_public_records(spark, csv_path).distinct(), path, "overwrite" if out is None else "errorifexists")
    return spark.read.parquet(path)


def ingest_archive_folder(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every file of a waveform archive's folder into the file table that
    decoding and conversion read, which replaces an earlier one."""
    path = out or work_dir(spark, folder, "tables", "archive_files")
    record_io.write_table(read_folder(spark, folder), path, "overwrite" if out is None else "errorifexists")
    return spark.read.parquet(path).select("path", "length", "content")


def apply_records_export(spark: SparkSession, export_path: str, table: str) -> DataFrame:
    """Bring a versioned recordings table up to date with a newer export (a Parquet table
    that may repeat rows): ``ecg_id, change, changed_columns`` of every recording that was
    added, changed or removed.

    The new version holds the export's distinct rows, the list of changes, and the former
    rows of changed and removed recordings; it counts only once all three are written.  A
    table without a version starts empty."""
    new = spark.read.parquet(export_path).distinct()
    version = versioned.new_version(spark, table)
    new.write.parquet(f"{version}/rows")
    new = spark.read.parquet(f"{version}/rows")
    current = versioned.read_version(spark, table) if versioned.versions(spark, table) else new.limit(0)
    table_changes(current, new, "ecg_id").write.parquet(f"{version}/changes")
    versioned.publish(spark, table, version)
    return spark.read.parquet(f"{version}/changes").select("ecg_id", "change", "changed_columns")


def records_history(spark: SparkSession, table: str) -> DataFrame:
    """Every former row that a newer export replaced or removed, with the ``version`` that
    did so, counted from 1."""
    parts = [spark.read.parquet(f"{folder}/changes").where("former IS NOT NULL").select(F.lit(number).alias("version"), "change", "former.*")
             for number, folder in enumerate(versioned.versions(spark, table), 1)]
    if not parts:
        raise FileNotFoundError(f"{table} has no complete version")
    return reduce(DataFrame.unionByName, parts)
