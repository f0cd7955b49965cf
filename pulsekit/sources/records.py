"""The recording export: Parquet and headered CSV, and its clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.operators.dedupe import distinct_records
from pulsekit.sources.tables import RECORD_SCHEMA

# Timestamps keep their microseconds and zone offset in text form.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FILE_RECORDS = 100_000
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


def write_records_csv(df: DataFrame, path: str, single_file: bool = False,
                      mode: str = "errorifexists", file_records: int = FILE_RECORDS) -> None:
    """Export recordings as headered CSV: quoted text, empty fields for null,
    ``NaN`` for NaN, microsecond timestamps.  One task reads each file, so no file has
    more than ``file_records`` rows.  ``single_file`` coalesces to one part file
    instead, which only suits small exports.  An existing ``path`` is an
    error unless ``mode`` says otherwise."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).options(**CSV_OPTIONS)
     # Text keeps its surrounding white space, and an empty string stays
     # distinguishable from null.
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""')
     .option("maxRecordsPerFile", 0 if single_file else file_records)
     .csv(path))


def read_records_csv(spark: SparkSession, path: str, multiline: bool = True,
                     schema: T.StructType = RECORD_SCHEMA, infer: bool = False) -> DataFrame:
    """Read headered CSV recordings, binding each column by its header name.

    Every field is read as text first and then cast by name to its declared
    type, so a file whose columns come in another order gives the same rows.
    (A schema given to the CSV reader would bind by position.)  Quoted text
    may span lines when ``multiline`` is true; one task then reads each file, so
    large exports should come as many files.  A missing path fails the job, and so
    does text that its column's type cannot hold: nothing turns null unnoticed.
    With ``infer`` the types are inferred from the data instead (an extra
    pass over the file) and every column of the file is kept.
    """
    if infer:
        return (spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
                .option("multiLine", "true" if multiline else "false").csv(path))
    raw = (spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "timestampFormat"})
           .option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("multiLine", "true" if multiline else "false")
           .option("mode", "PERMISSIVE")
           .csv(path))
    present = set(raw.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {missing}")
    cols = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            value = F.coalesce(F.try_to_timestamp(text, F.lit(CSV_TIMESTAMP_FORMAT)), text.try_cast(field.dataType))
        elif isinstance(field.dataType, T.StringType):
            value = text
        elif isinstance(field.dataType, T.IntegralType):
            # Exports of nullable integer columns write them as 2.0.
            value = F.regexp_replace(text, r"\.0+$", "").try_cast(field.dataType)
        else:
            value = text.try_cast(field.dataType)
        if not isinstance(field.dataType, T.StringType):
            problem = F.concat(F.lit(f"{field.name} is not {field.dataType.simpleString()}: "), text)
            value = F.when(value.isNull() & (F.trim(text) != ""), F.raise_error(problem)).otherwise(value)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def ingest_records(records: DataFrame) -> DataFrame:
    """The clean recordings table: one row per distinct ``ecg_id`` with all
    export columns unchanged.  Repeated rows of the export are identical
    copies, so any copy may survive."""
    return distinct_records(records, *[f.name for f in RECORD_SCHEMA.fields if f.name != "ecg_id"])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table as Parquet; ``mode="overwrite"`` replaces an earlier
    table at the same path."""
    df.write.mode(mode).parquet(path)


def read_public_records(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Recordings in the CSV layout in which they are published, with ``unreadable``.

    That layout writes nullable integers as ``123.0`` and times without a zone, which
    are UTC.  Columns bind by header name.  An empty field is null and a quoted empty
    one is an empty text.  A field that its column's type cannot hold becomes null,
    and ``unreadable`` lists the names of such columns.  Texts may hold line breaks,
    so one task reads each file; large exports should come as many files."""
    raw = (spark.read.options(header="true", quote='"', escape='"', multiLine="true", inferSchema="false",
                              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
                              # Anything but "", which would turn quoted empty texts into null.
                              nullValue="\x00", emptyValue="")
           .csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns: {missing}")
    columns, problems = [], []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            columns.append(text)
            continue
        if isinstance(field.dataType, T.TimestampType):
            value = F.coalesce(F.concat(text, F.lit("+00:00")).try_cast(field.dataType), text.try_cast(field.dataType))
        elif isinstance(field.dataType, T.IntegralType):
            value = F.regexp_replace(text, r"\.0*$", "").try_cast(field.dataType)
        else:
            value = text.try_cast(field.dataType)
        columns.append(value.alias(field.name))
        problems.append(F.when(value.isNull() & (text != ""), F.lit(field.name)))
    unreadable = F.array_sort(F.array_compact(F.array(*problems)))
    return raw.select(*columns, unreadable.alias("unreadable"))
