"""Cohort breakdowns by statement code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.codes import statement_codes
from pulsekit.operators.joins import bounded_broadcast
from pulsekit.operators.labels import record_codes


def statement_code_frequency(records: DataFrame, statements: DataFrame,
                             key: str = "ecg_id") -> DataFrame:
    """Distinct recordings per code, with the lookup description and whether
    the lookup has the code.  Lookup codes no recording uses have no row."""
    counts = record_codes(records, key).groupBy("code").agg(F.count(F.lit(1)).alias("records"))
    lookup = bounded_broadcast(statements.select("code", "description")
                               .withColumn("in_lookup", F.lit(True)))
    return (counts.join(lookup, "code", "left")
            .select("code", "records",
                    F.coalesce(F.col("in_lookup"), F.lit(False)).alias("in_lookup"),
                    "description"))


def diagnostic_class_distribution(records: DataFrame, statements: DataFrame,
                                  key: str = "ecg_id") -> DataFrame:
    """Distinct recordings per diagnostic class of their codes.  Only lookup
    rows marked diagnostic carry a class; a recording with two classes counts
    in both."""
    classes = bounded_broadcast(
        statements.where(F.col("diagnostic") & F.col("diagnostic_class").isNotNull())
        .select("code", "diagnostic_class").distinct())
    pairs = record_codes(records, key).join(classes, "code").select(key, "diagnostic_class").distinct()
    return pairs.groupBy("diagnostic_class").agg(F.count(F.lit(1)).alias("records"))


# Recordings of one patient that are counted together; patients with more are spread.
PATIENT_SLICE = 100_000


def new_findings(records: DataFrame, statements: DataFrame) -> DataFrame:
    """Codes that a patient's first recording lacks and a later one carries:
    ``patient_id, code, ecg_id, first_seen, earlier_records, description``.

    ``records`` are distinct recordings with ``patient_id``, ``recording_date`` and
    ``scp_codes``; equal dates go by ``ecg_id``.  First occurrences are minima, so no
    patient's history is sorted.  To count the recordings before each finding, those
    of patients with very many are dealt to several tasks."""
    at = F.struct("recording_date", "ecg_id")
    visits = records.select("patient_id", at.alias("at"), "ecg_id")
    patients = visits.groupBy("patient_id").agg(F.min("at").alias("first_visit"), F.count("*").alias("n"))
    found = (records.select("patient_id", at.alias("at"), F.explode(statement_codes("scp_codes")).alias("code"))
             .groupBy("patient_id", "code").agg(F.min("at").alias("seen"))
             .join(patients, "patient_id").where(F.col("seen") > F.col("first_visit")))
    slices = F.ceil(F.col("n") / PATIENT_SLICE)
    # At most one row for each PATIENT_SLICE recordings.
    busy = bounded_broadcast(patients.where(F.col("n") > PATIENT_SLICE).select("patient_id", slices.alias("slices")))
    dealt = visits.join(busy, "patient_id", "left").select(
        "patient_id", "at", F.pmod(F.xxhash64("ecg_id"), F.coalesce("slices", F.lit(1))).alias("slice"))
    # One row for each patient and slice: a patient has few different codes.
    asked = (found.groupBy("patient_id", slices.alias("slices")).agg(F.collect_list(F.struct("code", "seen")).alias("findings"))
             .select("patient_id", "findings", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice")))
    earlier = (dealt.join(asked, ["patient_id", "slice"]).select("patient_id", "at", F.explode("findings").alias("finding"))
               .where(F.col("at") < F.col("finding.seen"))
               .groupBy("patient_id", "finding").agg(F.count("*").alias("earlier_records")))
    lookup = bounded_broadcast(statements.select("code", "description"))
    return (earlier.select("patient_id", "finding.code", F.col("finding.seen.ecg_id").alias("ecg_id"),
                           F.col("finding.seen.recording_date").alias("first_seen"), "earlier_records")
            .join(lookup, "code", "left")
            .select("patient_id", "code", "ecg_id", "first_seen", "earlier_records", "description"))
