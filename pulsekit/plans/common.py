"""Inputs shared by the jobs, and the same inputs as DuckDB SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.functions.draws import duckdb_uniform_draw
from pulsekit.operators.dedupe import distinct_records
from pulsekit.operators.labels import assign_rule_labels
from pulsekit.sources.statements import ingest_statement_lookup
from pulsekit.sources.tables import RECORDS, STATEMENTS, read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def distinct(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct recordings with the given columns."""
    return distinct_records(records(spark, data_dir), *cols)


def labelled(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct recordings with the simulated rule label."""
    need = {"age", "weight"} | set(cols)
    return assign_rule_labels(distinct(spark, data_dir, *sorted(need)))


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed statement lookup."""
    return ingest_statement_lookup(read_table(spark, data_dir, STATEMENTS))


# DuckDB fragments for the SQL statements of query results: distinct recordings and the
# simulated label over them.
DISTINCT_RECORDS_SQL = "(SELECT DISTINCT ON (ecg_id) * FROM ecg_records)"
RULE_LABEL_SQL = (
    "CASE WHEN age > 70 AND NOT isnan(age) AND " + duckdb_uniform_draw("age", "ecg_id") + " < 0.25 THEN 1 "
    "WHEN weight > 90 AND NOT isnan(weight) AND " + duckdb_uniform_draw("weight", "ecg_id") + " < 0.2 THEN 1 "
    "WHEN " + duckdb_uniform_draw("base", "ecg_id") + " < 0.01 THEN 1 ELSE 0 END"
)
LABELLED_SQL = f"(SELECT *, CAST({RULE_LABEL_SQL} AS INTEGER) AS label FROM {DISTINCT_RECORDS_SQL})"
SEX_GROUP_SQL = "CASE sex WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' ELSE 'Unknown' END"
SEX_NAME_SQL = "CASE sex WHEN 0 THEN 'Male' WHEN 1 THEN 'Female' END"
CODES_SQL = r"list_distinct(regexp_extract_all(scp_codes, '''([^'']+)''\s*:', 1))"
RECORD_CODES_SQL = (f"(SELECT ecg_id, unnest({CODES_SQL}) AS code FROM {DISTINCT_RECORDS_SQL})")
FAILURE_LABEL_SQL = (
    f"(SELECT d.ecg_id, CAST(EXISTS (SELECT 1 FROM {RECORD_CODES_SQL} rc JOIN ecg_statements s "
    "ON s.code = rc.code WHERE rc.ecg_id = d.ecg_id AND contains(lower(s.description), 'failure')) "
    f"AS INTEGER) AS label FROM {DISTINCT_RECORDS_SQL} d)"
)
