"""Cohort summaries over distinct recordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.display import grouped_count_text, one_decimal_text, percent_text
from pulsekit.functions.values import SEX_NAMES, UNKNOWN_SEX, mean_or_null, sex_group


def class_distribution(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Recordings per label value; an absent class has no row."""
    return labelled.groupBy(label).agg(F.count(F.lit(1)).alias("records"))


def sex_distribution(records: DataFrame, sex: str = "sex") -> DataFrame:
    """Recordings per sex name, unnamed codes counted as 'Unknown'."""
    return (records.groupBy(sex_group(sex).alias("sex"))
            .agg(F.count(F.lit(1)).alias("records")))


def label_rates(labelled: DataFrame, group: Column, name: str, label: str = "label") -> DataFrame:
    """Recordings, positives and positive rate per group value."""
    return (labelled.groupBy(group.alias(name))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col(label)).cast("long").alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("records")))


def cohort_statistics(labelled: DataFrame, label: str = "label", age: str = "age") -> DataFrame:
    """The headline figures: recordings, mean age (null and NaN skipped,
    every other stored value kept), label-1 and label-0 recordings."""
    return labelled.agg(
        F.count(F.lit(1)).alias("total_records"),
        mean_or_null(age).alias("average_age"),
        F.count_if(F.col(label) == 1).alias("chf_cases"),
        F.count_if(F.col(label) == 0).alias("non_chf_cases"),
    )


def dashboard_summary(labelled: DataFrame, label: str = "label", age: str = "age",
                      sex: str = "sex") -> DataFrame:
    """Every dashboard figure in one row and one pass: the headline figures,
    the sex distribution as a map of the names present, and display texts."""
    name = sex_group(sex)
    names = list(SEX_NAMES.values()) + [UNKNOWN_SEX]
    sums = labelled.agg(
        F.count(F.lit(1)).alias("total_records"),
        mean_or_null(age).alias("average_age"),
        F.count_if(F.col(label) == 1).alias("chf_cases"),
        F.count_if(F.col(label) == 0).alias("non_chf_cases"),
        *[F.count_if(name == F.lit(n)).alias(f"_sex_{i}") for i, n in enumerate(names)],
    )
    pairs = []
    for i, n in enumerate(names):
        pairs += [F.lit(n), F.col(f"_sex_{i}")]
    distribution = F.map_filter(F.create_map(*pairs), lambda k, v: v > 0)
    return sums.select(
        "total_records", "average_age", "chf_cases", "non_chf_cases",
        distribution.alias("gender_distribution"),
        grouped_count_text("total_records").alias("total_records_text"),
        one_decimal_text("average_age").alias("average_age_text"),
        grouped_count_text("chf_cases").alias("chf_cases_text"),
        grouped_count_text("non_chf_cases").alias("non_chf_cases_text"),
        percent_text("chf_cases", "total_records").alias("chf_share_text"),
    )


def records_per_patient(records: DataFrame, patient: str = "patient_id",
                        when: str = "recording_date") -> DataFrame:
    """Per patient: distinct recordings and first and last recording time.

    The input holds distinct recordings.  The aggregate is partial on the map
    side, so a patient holding a large share of the rows reaches the shuffle
    as one row per input partition."""
    return records.groupBy(patient).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(when).alias("first_recording"),
        F.max(when).alias("last_recording"),
    )


def patient_statistics(labelled: DataFrame, patient: str = "patient_id",
                       label: str = "label") -> DataFrame:
    """Patients, recordings, recordings per patient and patients with any
    label-1 recording.  Per-patient partial aggregates come first, so the
    final one-row aggregate reads one row per patient."""
    per_patient = labelled.groupBy(patient).agg(
        F.count(F.lit(1)).alias("n"), F.max(label).alias("any_label"))
    return per_patient.agg(
        F.count(F.lit(1)).alias("patients"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records"),
        F.try_divide(F.sum("n").cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("records_per_patient"),
        F.count_if(F.col("any_label") == 1).alias("chf_patients"),
    )


def repeated_records(records: DataFrame, key: str = "ecg_id") -> DataFrame:
    """Keys that occur in more than one row, with their number of rows."""
    return (records.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
