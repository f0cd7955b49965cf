"""Studies over a cohort: codes that occur together, time until a finding, and matched
controls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.codes import statement_codes
from pulsekit.functions.values import sex_name, usable
from pulsekit.operators.joins import bounded_broadcast

DAY_SECONDS = 86_400
SLICES = 64     # parts in which the patients of one sex and age are numbered


def code_associations(records: DataFrame, one_in: int = 1_000) -> DataFrame:
    """``codes, records, lift``: every set of two or more codes that at least one in
    ``one_in`` distinct recordings carry together, and how much more often than if codes
    occurred independently.

    Frequent sets are grown from a prefix tree of each part of the codes (FP-growth), so no
    task sees all recordings.  A recording with a code has few of them, so at most a few
    thousand single codes are frequent; their counts are put into the expression."""
    baskets = records.select(F.coalesce(statement_codes("scp_codes"), F.array().cast("array<string>")).alias("items"))
    n = baskets.count()
    if not n:
        return records.sparkSession.createDataFrame([], "codes array<string>, records bigint, lift double")
    # The exact limit follows in whole numbers.
    found = (FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / one_in).fit(baskets).freqItemsets
             .where(F.col("freq") * one_in >= n).select(F.array_sort("items").alias("codes"), F.col("freq").alias("records")))
    counts = {row["codes"][0]: row["records"] for row in found.where(F.size("codes") == 1).collect()}
    share = F.create_map(*[F.lit(x) for code, count in sorted(counts.items()) for x in (code, count / n)])
    expected = F.aggregate("codes", F.lit(float(n)), lambda total, code: total * share[code])
    return found.where(F.size("codes") > 1).select("codes", "records", (F.col("records") / expected).alias("lift"))


def _days(later: str, earlier: str) -> Column:
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / (DAY_SECONDS * 1_000_000)).cast("int")


def time_to_finding(records: DataFrame, statements: DataFrame) -> DataFrame:
    """``diagnostic_class, day, at_risk, findings, free_share``: for each class the
    Kaplan-Meier estimate of how many patients are still free of it, by days since their
    first recording.

    ``records`` are distinct recordings with ``patient_id``, ``recording_date`` and
    ``scp_codes``.  Patients whose first recording has the class don't count for it; others
    are followed until the finding or their last recording.  Histories are only reduced to
    minima and maxima, and patients to counts by day.  Those without a class are counted
    once for all classes; each class then corrects that count for its own patients."""
    at = F.struct("recording_date", "ecg_id").alias("at")
    patients = (records.select("patient_id", at).groupBy("patient_id").agg(F.min("at").alias("first"), F.max("at.recording_date").alias("last"))
                .withColumn("followed", _days("last", "first.recording_date")))
    classes = bounded_broadcast(statements.where(F.col("diagnostic") & F.col("diagnostic_class").isNotNull())
                                .select("code", "diagnostic_class").distinct())
    carriers = (records.select("patient_id", at, F.explode(statement_codes("scp_codes")).alias("code")).join(classes, "code")
                .groupBy("patient_id", "diagnostic_class").agg(F.min("at").alias("seen")).join(patients, "patient_id")
                .withColumn("day", F.when(F.col("seen") > F.col("first"), _days("seen.recording_date", "first.recording_date"))))
    corrected = carriers.select("diagnostic_class", F.explode(F.array(
        F.struct(F.col("followed").alias("day"), F.lit(-1).alias("patients"), F.lit(0).alias("findings")),
        F.struct("day", F.lit(1).alias("patients"), F.lit(1).alias("findings")))).alias("at")).select("diagnostic_class", "at.*")
    by_class = (corrected.where("day IS NOT NULL").groupBy("diagnostic_class", "day")
                .agg(F.sum("patients").alias("patients"), F.sum("findings").alias("findings")))

    # One row for each day from here on: decades have some ten thousand.
    everyone = patients.groupBy(F.col("followed").alias("day")).agg(F.count("*").alias("patients"))
    everyone = (everyone.unionByName(by_class.select("day", F.lit(0).cast("bigint").alias("patients")).distinct())
                .groupBy("day").agg(F.sum("patients").alias("patients"))
                .select("day", F.sum("patients").over(Window.orderBy(F.desc("day"))).alias("all_followed")))
    later = Window.partitionBy("diagnostic_class").orderBy(F.desc("day"))
    until = Window.partitionBy("diagnostic_class").orderBy("day")
    return (by_class.withColumn("correction", F.sum("patients").over(later)).where("findings > 0").join(everyone, "day")
            .withColumn("at_risk", F.col("all_followed") + F.col("correction"))
            .select("diagnostic_class", "day", "at_risk", "findings",
                    F.product(1 - F.col("findings") / F.col("at_risk")).over(until).alias("free_share")))


def pair_ages(ages: Iterable[tuple[float, int, int]], most_apart: float) -> list[tuple[float, float, int, int, int]]:
    """As many pairs of cases and controls as possible, of ``(age, cases, controls)``.

    Returns ``(case age, control age, cases before, controls before, pairs)``: how many
    cases and controls of these ages are used up before.  The youngest case left takes the
    youngest control left that fits.  A control that is too young for it fits no later case
    either, and the other way round, so no other choice gives more pairs."""
    ages = sorted(ages)
    cases, controls = ([(row[0], row[side]) for row in ages if row[side]] for side in (1, 2))
    found, i, j, used, taken = [], 0, 0, 0, 0
    while i < len(cases) and j < len(controls):
        (case_age, n), (control_age, m) = cases[i], controls[j]
        if abs(case_age - control_age) <= most_apart:
            pairs = min(n - used, m - taken)
            found.append((case_age, control_age, used, taken, pairs))
            used, taken = used + pairs, taken + pairs
        if used == n or control_age - case_age > most_apart:
            i, used = i + 1, 0
        if taken == m or case_age - control_age > most_apart:
            j, taken = j + 1, 0
    return found


def match_controls(labelled: DataFrame, most_apart: float = 2.0) -> DataFrame:
    """``patient_id, ecg_id, control_patient_id, control_ecg_id``: each patient with a
    recording of ``label`` 1, with a patient without one of the same sex whose age differs
    by at most ``most_apart`` years.  No control serves twice, and as many cases as possible
    get one.

    ``labelled`` are distinct recordings with ``patient_id``, ``recording_date``, ``age``,
    ``sex`` and ``label``.  A case counts with its first recording of label 1, a control
    with its first one.  Which ages are paired is decided from the number of patients of
    each sex and age, a small table; patients are then numbered within their age and joined
    by the number of their pair."""
    spark = labelled.sparkSession
    chosen = (labelled.groupBy("patient_id").agg(F.min(F.struct(
        (1 - F.col("label")).alias("control"), "recording_date", "ecg_id", "age", sex_name("sex").alias("sex"))).alias("of"))
        .select("patient_id", F.col("of.control").alias("control"), "of.ecg_id", "of.age", "of.sex")).checkpoint()
    fit = chosen.where(F.col("sex").isNotNull() & usable("age")).withColumn("slice", F.pmod(F.xxhash64("patient_id"), F.lit(SLICES)))
    key = ["control", "sex", "age"]
    sizes = fit.groupBy(*key, "slice").count()
    before = sizes.select(*key, "slice", (F.sum("count").over(Window.partitionBy(*key).orderBy("slice")) - F.col("count")).alias("before"))
    numbered = (fit.withColumn("number", F.row_number().over(Window.partitionBy(*key, "slice").orderBy("patient_id")) - 1)
                .join(before, [*key, "slice"]).withColumn("number", F.col("number") + F.col("before")))

    counts = sizes.groupBy("sex", "age").agg(F.sum(F.when(F.col("control") == 0, F.col("count")).otherwise(0)).alias("cases"),
                                             F.sum(F.when(F.col("control") == 1, F.col("count")).otherwise(0)).alias("controls"))
    by_sex: dict[str, list[tuple[float, int, int]]] = {}
    for sex, *row in counts.collect():
        by_sex.setdefault(sex, []).append(tuple(row))
    sides, first_pair = [], 0
    for sex, rows in sorted(by_sex.items()):
        for case_age, control_age, used, taken, pairs in pair_ages(rows, most_apart):
            sides += [(0, sex, case_age, used, used + pairs, first_pair - used), (1, sex, control_age, taken, taken + pairs, first_pair - taken)]
            first_pair += pairs
    paired = bounded_broadcast(spark.createDataFrame(sides, "control int, sex string, age double, start bigint, end bigint, shift bigint"))
    placed = (numbered.join(paired, key).where((F.col("number") >= F.col("start")) & (F.col("number") < F.col("end")))
              .select("control", "patient_id", "ecg_id", (F.col("number") + F.col("shift")).alias("pair")))
    controls = placed.where("control = 1").select("pair", F.col("patient_id").alias("control_patient_id"), F.col("ecg_id").alias("control_ecg_id"))
    pairs = placed.where("control = 0").join(controls, "pair").select("patient_id", "control_patient_id", "control_ecg_id")
    return (chosen.where("control = 0").select("patient_id", "ecg_id").join(pairs, "patient_id", "left")
            .select("patient_id", "ecg_id", "control_patient_id", "control_ecg_id"))
