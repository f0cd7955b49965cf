"""Heart-failure labels: the simulated rule label and the statement label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.codes import statement_codes
from pulsekit.functions.draws import DEFAULT_SEED, uniform_draw
from pulsekit.functions.values import greater
from pulsekit.operators.joins import bounded_broadcast


@dataclass(frozen=True)
class Rule:
    """Label 1 with chance ``rate`` when ``column > threshold``; a rule
    without a column applies to everyone."""
    name: str
    rate: float
    column: str | None = None
    threshold: float | None = None

    def condition(self) -> Column:
        if self.column is None:
            return F.lit(True)
        return greater(self.column, self.threshold)


# The simulated label of the training script, tried in this order: over 70
# years at 25%, over 90 kg at 20%, then anyone at 1%.
DEFAULT_RULES = (
    Rule("age", 0.25, "age", 70.0),
    Rule("weight", 0.20, "weight", 90.0),
    Rule("base", 0.01),
)


def rule_label(key: str = "ecg_id", rules=DEFAULT_RULES, seed: int = DEFAULT_SEED) -> Column:
    """The simulated label as one native expression.

    Each rule has its own keyed draw.  A failed condition (null and NaN
    fail) or a lost draw falls through to the next rule; the label is never
    null.  The draws depend only on the key, so labels do not change with
    reruns, row order or partitioning.
    """
    expr = None
    for rule in rules:
        hit = rule.condition() & (uniform_draw(rule.name, key, seed) < F.lit(rule.rate))
        expr = F.when(hit, F.lit(1)) if expr is None else expr.when(hit, F.lit(1))
    return expr.otherwise(F.lit(0)).cast("int")


def assign_rule_labels(records: DataFrame, key: str = "ecg_id", rules=DEFAULT_RULES,
                       seed: int = DEFAULT_SEED, label: str = "label") -> DataFrame:
    """Add the simulated label column to (already distinct) recordings."""
    return records.withColumn(label, rule_label(key, rules, seed))


def labelled_only(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows that carry a label (training ignores unlabelled rows)."""
    return df.where(F.col(label).isNotNull())


def rule_group(age: str = "age", weight: str = "weight",
               age_over: float = 70.0, weight_over: float = 90.0) -> Column:
    """Which label conditions a recording meets: 'both', 'age_only',
    'weight_only' or 'neither'."""
    a = greater(age, age_over)
    w = greater(weight, weight_over)
    return (F.when(a & w, F.lit("both")).when(a, F.lit("age_only"))
            .when(w, F.lit("weight_only")).otherwise(F.lit("neither")))


# Codes that are tested as a literal list; beyond it they are joined.
MATCHING_CODES = 1_000


def matching_codes(statements: DataFrame, keyword: str = "failure") -> DataFrame:
    """Lookup codes whose description contains ``keyword``, ignoring case."""
    return (statements
            .where(F.lower(F.col("description")).contains(keyword.lower()))
            .select("code").distinct())


def record_codes(records: DataFrame, key: str = "ecg_id") -> DataFrame:
    """One row per (recording, distinct statement code) of distinct
    recordings."""
    return (records.select(key, F.explode(statement_codes("scp_codes")).alias("code")))


def label_by_statement(records: DataFrame, statements: DataFrame, keyword: str = "failure",
                       key: str = "ecg_id", label: str = "label") -> DataFrame:
    """Label each distinct recording 1 when any of its codes has a lookup
    description containing ``keyword`` (case ignored), else 0.

    Adds the label to the recordings.  The matching codes are a subset of the
    lookup; up to ``MATCHING_CODES`` of them are tested in each row, without a
    shuffle.  Codes absent from the lookup never match.
    """
    found = matching_codes(statements, keyword).limit(MATCHING_CODES + 1).collect()
    if len(found) <= MATCHING_CODES:
        wanted = F.array(*[F.lit(row["code"]) for row in found]).cast("array<string>")
        hit = F.arrays_overlap(statement_codes("scp_codes"), wanted)
        return records.withColumn(label, F.coalesce(hit, F.lit(False)).cast("int"))
    matches = bounded_broadcast(matching_codes(statements, keyword).withColumn("_hit", F.lit(1)))
    per_code = (records.select(key, F.explode_outer(statement_codes("scp_codes")).alias("code"))
                .join(matches, "code", "left"))
    labels = per_code.groupBy(key).agg(F.coalesce(F.max("_hit"), F.lit(0)).cast("int").alias(label))
    return records.join(labels, key)
