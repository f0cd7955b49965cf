"""The statement-code lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.sources.tables import RAW_STATEMENT_SCHEMA


def _flag(c: str):
    # The lookup marks a kind with 1.0 and leaves it empty otherwise.
    return F.coalesce(F.col(c) == F.lit(1.0), F.lit(False)).alias(c)


def ingest_statement_lookup(raw: DataFrame) -> DataFrame:
    """Type the raw lookup: boolean kind flags, clean column names, every
    code and text kept as delivered."""
    return raw.select(
        "code", "description",
        _flag("diagnostic"), _flag("form"), _flag("rhythm"),
        "diagnostic_class", "diagnostic_subclass",
        F.col("statement_category").alias("category"),
        "scp_description", "aha_code", "aecg_refid", "cdisc_code", "dicom_code",
    )


# Header names of the lookup as it is distributed in CSV form (the first
# header is blank), and the column each one becomes.
CSV_HEADER_NAMES = {
    "_c0": "code",
    "description": "description",
    "diagnostic": "diagnostic",
    "form": "form",
    "rhythm": "rhythm",
    "diagnostic_class": "diagnostic_class",
    "diagnostic_subclass": "diagnostic_subclass",
    "Statement Category": "statement_category",
    "SCP-ECG Statement Description": "scp_description",
    "AHA code": "aha_code",
    "aECG REFID": "aecg_refid",
    "CDISC Code": "cdisc_code",
    "DICOM Code": "dicom_code",
}


def read_statements_csv(spark, path: str) -> DataFrame:
    """Read the lookup from its distributed CSV form into the raw table's
    columns and types: the blank first header becomes ``code``, headers are
    bound by name, kind flags stay as delivered ('1.0' or empty)."""
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("quote", '"').option("escape", '"').option("multiLine", "true").csv(path))
    renamed = raw.select(*[F.col(f"`{c}`").alias(CSV_HEADER_NAMES.get(c, c)) for c in raw.columns])
    missing = [f.name for f in RAW_STATEMENT_SCHEMA.fields if f.name not in renamed.columns]
    if missing:
        raise ValueError(f"statement CSV at {path} lacks columns: {missing}")
    return renamed.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                            if f.dataType.simpleString() != "string" else F.col(f.name)
                            for f in RAW_STATEMENT_SCHEMA.fields])
