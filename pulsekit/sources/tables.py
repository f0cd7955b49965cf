"""Where the raw tables live and what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsekit.config import is_folder

RECORDS = "ecg_records"
STATEMENTS = "ecg_statements"
REQUESTS = "predict_requests"
FILES = "record_files"

# The recording export: 25 columns, in export order.
RECORD_SCHEMA = T.StructType([
    T.StructField("ecg_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sex", T.IntegerType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("nurse", T.IntegerType()),
    T.StructField("site", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("recording_date", T.TimestampType()),
    T.StructField("report", T.StringType()),
    T.StructField("scp_codes", T.StringType()),
    T.StructField("heart_axis", T.StringType()),
    T.StructField("validated_by", T.IntegerType()),
    T.StructField("second_opinion", T.BooleanType()),
    T.StructField("validated_by_human", T.BooleanType()),
    T.StructField("baseline_drift", T.StringType()),
    T.StructField("static_noise", T.StringType()),
    T.StructField("burst_noise", T.StringType()),
    T.StructField("electrodes_problems", T.StringType()),
    T.StructField("extra_beats", T.StringType()),
    T.StructField("pacemaker", T.StringType()),
    T.StructField("strat_fold", T.IntegerType()),
    T.StructField("filename_lr", T.StringType()),
    T.StructField("filename_hr", T.StringType()),
])

# The statement lookup as delivered, with its raw 1.0/null kind flags.
RAW_STATEMENT_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("diagnostic", T.DoubleType()),
    T.StructField("form", T.DoubleType()),
    T.StructField("rhythm", T.DoubleType()),
    T.StructField("diagnostic_class", T.StringType()),
    T.StructField("diagnostic_subclass", T.StringType()),
    T.StructField("statement_category", T.StringType()),
    T.StructField("scp_description", T.StringType()),
    T.StructField("aha_code", T.IntegerType()),
    T.StructField("aecg_refid", T.StringType()),
    T.StructField("cdisc_code", T.StringType()),
    T.StructField("dicom_code", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# The shape of Spark's ``binaryFile`` source: one row per archive file.
FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {RECORDS: RECORD_SCHEMA, STATEMENTS: RAW_STATEMENT_SCHEMA,
           REQUESTS: REQUEST_SCHEMA, FILES: FILE_SCHEMA}


# Part files that a micro-batch reads at most, so that a first run over a large
# table is cut into steps of bounded size.
FILES_PER_TRIGGER = 64


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw Parquet table of a dataset folder with its declared
    schema.  Parquet binds columns by name, so a file whose columns come in
    another order reads the same; a missing file fails the job."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Read a raw table as a stream of arriving files.

    A table stored as a folder is watched for part files, at most
    ``max_files_per_trigger`` of them in a micro-batch.  Otherwise ``data_dir``
    is watched for the single file ``<name>.parquet``."""
    if is_folder(spark, table_path(data_dir, name)):
        return stream_folder(spark, table_path(data_dir, name), name, max_files_per_trigger)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(str(data_dir))


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of arriving Parquet part files of one raw table as a
    stream; ``maxFilesPerTrigger`` bounds each micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
