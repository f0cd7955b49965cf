"""Cohort studies: codes that occur together, time until a finding, matched controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.operators import studies
from pulsekit.operators.labels import label_by_statement
from pulsekit.plans.common import DISTINCT_RECORDS_SQL, RECORD_CODES_SQL, distinct, statements


def statement_associations(spark: SparkSession, data_dir: str, one_in: int = 1_000) -> DataFrame:
    """Combinations of statement codes that at least one in ``one_in`` recordings carry, and
    how much more often than by chance."""
    return studies.code_associations(distinct(spark, data_dir, "scp_codes"), one_in)


def time_to_finding_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long patients stay free of each diagnostic class after their first recording."""
    return studies.time_to_finding(distinct(spark, data_dir, "patient_id", "recording_date", "scp_codes"), statements(spark, data_dir))


TIME_TO_FINDING_CURVE_SQL = (
    "WITH v AS (SELECT patient_id, ecg_id, recording_date, row_number() OVER "
    f"(PARTITION BY patient_id ORDER BY recording_date, ecg_id) AS nth FROM {DISTINCT_RECORDS_SQL}), "
    "p AS (SELECT patient_id, min(recording_date) AS first_date, max(recording_date) AS last_date FROM v GROUP BY 1), "
    "c AS (SELECT DISTINCT diagnostic_class FROM ecg_statements WHERE diagnostic = 1 AND diagnostic_class IS NOT NULL), "
    "f AS (SELECT v.patient_id, s.diagnostic_class, min(v.nth) AS nth, min(v.recording_date) AS found "
    f"FROM v JOIN {RECORD_CODES_SQL} rc ON rc.ecg_id = v.ecg_id JOIN ecg_statements s ON s.code = rc.code "
    "WHERE s.diagnostic = 1 AND s.diagnostic_class IS NOT NULL GROUP BY 1, 2), "
    "t AS (SELECT c.diagnostic_class, f.found IS NOT NULL AS hit, CAST(floor((epoch_us(coalesce(f.found, p.last_date)) "
    "- epoch_us(p.first_date)) / 86400000000) AS INTEGER) AS day "
    "FROM p CROSS JOIN c LEFT JOIN f ON f.patient_id = p.patient_id AND f.diagnostic_class = c.diagnostic_class "
    "WHERE f.nth IS NULL OR f.nth > 1), "
    "d AS (SELECT diagnostic_class, day, count(*) AS followed, count(*) FILTER (hit) AS findings FROM t GROUP BY 1, 2), "
    "r AS (SELECT diagnostic_class, day, findings, "
    "CAST(sum(followed) OVER (PARTITION BY diagnostic_class ORDER BY day DESC) AS BIGINT) AS at_risk FROM d) "
    "SELECT diagnostic_class, day, at_risk, findings, product(1 - findings / at_risk) OVER "
    "(PARTITION BY diagnostic_class ORDER BY day) AS free_share FROM r WHERE findings > 0")


def match_control_patients(spark: SparkSession, data_dir: str, keyword: str = "failure", most_apart: float = 2.0) -> DataFrame:
    """A comparable patient without heart failure for each patient with it."""
    ensure_checkpoint_dir(spark)
    recordings = distinct(spark, data_dir, "patient_id", "recording_date", "age", "sex", "scp_codes")
    return studies.match_controls(label_by_statement(recordings, statements(spark, data_dir), keyword), most_apart)
