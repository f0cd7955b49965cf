"""Cohort jobs: labels, class balance, demographics, statement breakdowns
and the dashboard figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import cohort as ops
from pulsekit.operators.labels import label_by_statement as statement_labels
from pulsekit.operators.labels import rule_group
from pulsekit.operators.statements import (
    diagnostic_class_distribution as class_breakdown,
    new_findings,
    statement_code_frequency as code_frequency,
)
from pulsekit.functions.values import sex_group
from pulsekit.functions.codes import statement_codes
from pulsekit.functions.values import usable
from pulsekit.operators.sketches import approx_distinct_count
from pulsekit.plans.common import (
    DISTINCT_RECORDS_SQL, FAILURE_LABEL_SQL, LABELLED_SQL, RECORD_CODES_SQL,
    SEX_GROUP_SQL, distinct, labelled, records, statements,
)


def assign_rule_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct recording with its simulated heart-failure label."""
    return labelled(spark, data_dir, "patient_id").select(
        "ecg_id", "patient_id", "age", "weight", "label")


ASSIGN_RULE_LABELS_SQL = f"SELECT ecg_id, patient_id, age, weight, label FROM {LABELLED_SQL}"


def label_by_statement(spark: SparkSession, data_dir: str, keyword: str = "failure") -> DataFrame:
    """Label 1 for recordings with a statement whose description mentions
    ``keyword``; 0 otherwise."""
    return statement_labels(distinct(spark, data_dir, "scp_codes"), statements(spark, data_dir),
                            keyword).select("ecg_id", "label")


LABEL_BY_STATEMENT_SQL = f"SELECT ecg_id, label FROM {FAILURE_LABEL_SQL}"


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recordings per simulated label."""
    return ops.class_distribution(labelled(spark, data_dir))


CLASS_DISTRIBUTION_SQL = f"SELECT label, count(*) AS records FROM {LABELLED_SQL} GROUP BY label"


def sex_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recordings per sex name ('Unknown' for unnamed codes)."""
    return ops.sex_distribution(distinct(spark, data_dir, "sex"))


SEX_DISTRIBUTION_SQL = (f"SELECT {SEX_GROUP_SQL} AS sex, count(*) AS records "
                        f"FROM {DISTINCT_RECORDS_SQL} GROUP BY 1")


def label_rate_by_rule_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and rates per combination of the two label conditions."""
    return ops.label_rates(labelled(spark, data_dir), rule_group(), "rule_group")


RULE_GROUP_SQL = ("CASE WHEN age > 70 AND NOT isnan(age) AND weight > 90 AND NOT isnan(weight) THEN 'both' "
                  "WHEN age > 70 AND NOT isnan(age) THEN 'age_only' "
                  "WHEN weight > 90 AND NOT isnan(weight) THEN 'weight_only' ELSE 'neither' END")
LABEL_RATE_BY_RULE_GROUP_SQL = (
    f"SELECT {RULE_GROUP_SQL} AS rule_group, count(*) AS records, CAST(sum(label) AS BIGINT) AS positives, "
    f"sum(label) / count(*) AS rate FROM {LABELLED_SQL} GROUP BY 1")


def label_rate_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and rates per sex name."""
    return ops.label_rates(labelled(spark, data_dir, "sex"), sex_group("sex"), "sex")


LABEL_RATE_BY_SEX_SQL = (
    f"SELECT {SEX_GROUP_SQL} AS sex, count(*) AS records, CAST(sum(label) AS BIGINT) AS positives, "
    f"sum(label) / count(*) AS rate FROM {LABELLED_SQL} GROUP BY 1")


def statement_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recordings per statement code, with its lookup description."""
    return code_frequency(distinct(spark, data_dir, "scp_codes"), statements(spark, data_dir))


STATEMENT_CODE_FREQUENCY_SQL = (
    f"SELECT rc.code, count(*) AS records, s.code IS NOT NULL AS in_lookup, s.description "
    f"FROM {RECORD_CODES_SQL} rc LEFT JOIN ecg_statements s ON s.code = rc.code "
    "GROUP BY rc.code, s.code, s.description")


def diagnostic_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recordings per diagnostic class of their statement codes."""
    return class_breakdown(distinct(spark, data_dir, "scp_codes"), statements(spark, data_dir))


DIAGNOSTIC_CLASS_DISTRIBUTION_SQL = (
    f"SELECT s.diagnostic_class, count(DISTINCT rc.ecg_id) AS records FROM {RECORD_CODES_SQL} rc "
    "JOIN ecg_statements s ON s.code = rc.code "
    "WHERE s.diagnostic = 1.0 AND s.diagnostic_class IS NOT NULL GROUP BY 1")


def records_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: distinct recordings, first and last recording time."""
    return ops.records_per_patient(distinct(spark, data_dir, "patient_id", "recording_date"))


RECORDS_PER_PATIENT_SQL = (
    "SELECT patient_id, count(*) AS records, min(recording_date) AS first_recording, "
    f"max(recording_date) AS last_recording FROM {DISTINCT_RECORDS_SQL} GROUP BY patient_id")


def patient_cohort_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, recordings, recordings per patient and patients with a
    label-1 recording."""
    return ops.patient_statistics(labelled(spark, data_dir, "patient_id"))


PATIENT_COHORT_STATISTICS_SQL = (
    "SELECT count(DISTINCT patient_id) AS patients, count(*) AS records, "
    "count(*) / count(DISTINCT patient_id) AS records_per_patient, "
    f"count(DISTINCT CASE WHEN label = 1 THEN patient_id END) AS chf_patients FROM {LABELLED_SQL}")


def cohort_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures from the simulated labels."""
    return ops.cohort_statistics(labelled(spark, data_dir))


COHORT_STATISTICS_SQL = (
    "SELECT count(*) AS total_records, avg(CASE WHEN NOT isnan(age) THEN age END) AS average_age, "
    "CAST(count_if(label = 1) AS BIGINT) AS chf_cases, CAST(count_if(label = 0) AS BIGINT) AS non_chf_cases "
    f"FROM {LABELLED_SQL}")


def statement_cohort_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures with cases taken from statement descriptions."""
    recs = distinct(spark, data_dir, "age", "scp_codes")
    return ops.cohort_statistics(statement_labels(recs, statements(spark, data_dir)))


STATEMENT_COHORT_STATISTICS_SQL = (
    "SELECT count(*) AS total_records, avg(CASE WHEN NOT isnan(d.age) THEN d.age END) AS average_age, "
    "CAST(count_if(l.label = 1) AS BIGINT) AS chf_cases, CAST(count_if(l.label = 0) AS BIGINT) AS non_chf_cases "
    f"FROM {DISTINCT_RECORDS_SQL} d JOIN {FAILURE_LABEL_SQL} l ON l.ecg_id = d.ecg_id")


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure and its display text in one row."""
    return ops.dashboard_summary(labelled(spark, data_dir, "sex"))


def repeated_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings the export delivered more than once, with their copies."""
    return ops.repeated_records(records(spark, data_dir).select("ecg_id"))


REPEATED_RECORD_REPORT_SQL = ("SELECT ecg_id, count(*) AS copies FROM ecg_records "
                              "GROUP BY ecg_id HAVING count(*) > 1")


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients estimated in one pass with bounded memory: bucketed
    HyperLogLog++ sketches merged in parallel (see
    :mod:`pulsekit.operators.sketches`)."""
    return approx_distinct_count(records(spark, data_dir), "patient_id", out="patients_estimate")


QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def approx_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Age quantiles of distinct recordings from a mergeable quantile sketch
    (rank error about 1 / accuracy); each result is a stored age."""
    ages = distinct(spark, data_dir, "age").where(F.col("age").isNotNull() & ~F.isnan("age"))
    qs = ages.agg(F.percentile_approx("age", list(QUANTILES), accuracy).alias("ages"))
    return qs.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"),
                                            F.col("ages").alias("age"))).alias("z")
                     ).select(F.col("z.q").alias("q"), F.col("z.age").alias("age"))


def approx_statement_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings per statement code, estimated in one pass: bucketed
    sketches of recording ids per code, so repeated export rows need no
    deduplication shuffle and memory stays bounded per code."""
    per_code = records(spark, data_dir).select(
        "ecg_id", F.explode(statement_codes("scp_codes")).alias("code"))
    return approx_distinct_count(per_code, "ecg_id", by=("code",), out="records_estimate")


def label_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-label counts and rates per ten-year age band: '0-9', '10-19', ...,
    '90+' (withheld ages are stored above 89), 'unknown' for a missing,
    NaN or negative age."""
    age = F.col("age")
    low = (F.floor(age / 10) * 10).cast("int")
    band = (F.when(~usable(age) | (age < 0), F.lit("unknown"))
            .when(age >= 90, F.lit("90+"))
            .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))))
    return ops.label_rates(labelled(spark, data_dir), band, "age_band")


LABEL_RATE_BY_AGE_BAND_SQL = (
    "SELECT CASE WHEN age IS NULL OR isnan(age) OR age < 0 THEN 'unknown' WHEN age >= 90 THEN '90+' "
    "ELSE CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || "
    "CAST(CAST(floor(age / 10) * 10 AS INTEGER) + 9 AS VARCHAR) END AS age_band, "
    "count(*) AS records, CAST(sum(label) AS BIGINT) AS positives, sum(label) / count(*) AS rate "
    f"FROM {LABELLED_SQL} GROUP BY 1")


def new_findings_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement codes that first appear in a patient's later recordings, for
    following patients over time."""
    return new_findings(distinct(spark, data_dir, "patient_id", "recording_date", "scp_codes"),
                        statements(spark, data_dir))


NEW_FINDINGS_BY_PATIENT_SQL = (
    "WITH v AS (SELECT patient_id, ecg_id, recording_date, row_number() OVER "
    f"(PARTITION BY patient_id ORDER BY recording_date, ecg_id) AS nth FROM {DISTINCT_RECORDS_SQL}), "
    "f AS (SELECT v.patient_id, rc.code, min(v.nth) AS nth "
    f"FROM v JOIN {RECORD_CODES_SQL} rc ON rc.ecg_id = v.ecg_id GROUP BY 1, 2) "
    "SELECT f.patient_id, f.code, v.ecg_id, v.recording_date AS first_seen, f.nth - 1 AS earlier_records, s.description "
    "FROM f JOIN v ON v.patient_id = f.patient_id AND v.nth = f.nth LEFT JOIN ecg_statements s ON s.code = f.code "
    "WHERE f.nth > 1")
