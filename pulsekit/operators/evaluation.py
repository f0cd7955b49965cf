"""Confusion counts and rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.values import usable
from pulsekit.operators.totals import running_totals


def _rate(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> list[Column]:
    """Aggregate expressions for tp, fp, tn and fn."""
    y, p = F.col(label), F.col(prediction)
    return [
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision (null without predicted positives) and recall
    (null without positives) to a row of tp, fp, tn, fn."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return (counts
            .withColumn("accuracy", _rate(tp + tn, tp + fp + tn + fn))
            .withColumn("precision", _rate(tp, F.nullif(tp + fp, F.lit(0))))
            .withColumn("recall", _rate(tp, F.nullif(tp + fn, F.lit(0)))))


def evaluate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: records, positives, tp, fp, tn, fn, accuracy, precision,
    recall.  A single aggregate pass."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(label) == 1).alias("positives"),
        *confusion_counts(scored, label, prediction),
    )
    return with_rates(counts)


def majority_baseline(labelled: DataFrame, label: str = "label") -> DataFrame:
    """What always predicting the majority label (tie: 0) scores.  On
    imbalanced labels its accuracy looks excellent while recall is zero."""
    counts = labelled.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(label) == 1).alias("positives"),
    )
    majority = F.when(F.col("positives") > F.col("records") - F.col("positives"), F.lit(1)).otherwise(F.lit(0))
    negatives = F.col("records") - F.col("positives")
    zero = F.lit(0).cast("long")
    out = counts.withColumn("majority_label", majority.cast("int")).select(
        "records", "positives", "majority_label",
        F.when(F.col("majority_label") == 1, F.col("positives")).otherwise(zero).alias("tp"),
        F.when(F.col("majority_label") == 1, negatives).otherwise(zero).alias("fp"),
        F.when(F.col("majority_label") == 0, negatives).otherwise(zero).alias("tn"),
        F.when(F.col("majority_label") == 0, F.col("positives")).otherwise(zero).alias("fn"),
    )
    return with_rates(out)


def ranking_quality(scored: DataFrame, by: str, score: str = "risk", label: str = "label") -> DataFrame:
    """``by, auc``: for each group the share of pairs of a label 1 and a label 0 row
    in which the first has the higher score; ties count half.  Null without pairs.

    Equal scores are counted together first, so the work after the shuffle follows
    the number of different scores, and no group has to fit into one task."""
    counts = scored.groupBy(by, score).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives"))
    pairs = F.col("positives").cast("double") * (F.col("negatives_until") - F.col("negatives") / 2)
    return running_totals(counts, by, score, ("negatives",)).groupBy(by).agg(
        F.try_divide(F.sum(pairs), F.sum("positives").cast("double") * F.sum("negatives")).alias("auc"))


def threshold_curve(scored: DataFrame, score: str = "risk", label: str = "label") -> DataFrame:
    """``threshold_pct`` 0 to 100 with the confusion counts, precision and recall
    when rows from that score (in percent) on are flagged.

    Each row counts at the highest threshold that it reaches; sums over these 101
    counts give the curve."""
    spark = scored.sparkSession
    near = F.floor(F.col(score) * 100).cast("int")
    reached = (F.when(F.col(score) >= (near + 1) / 100, near + 1)      # rounding may be off by one
               .when(F.col(score) < near / 100, near - 1).otherwise(near))
    counts = scored.groupBy(reached.alias("threshold_pct")).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives"))
    everything = Window.partitionBy(F.lit(0))
    flagged = everything.orderBy(F.desc("threshold_pct")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c, over: F.coalesce(F.sum(c).over(over), F.lit(0)).cast("long")
    tp, fp, p, n = total("positives", flagged), total("negatives", flagged), total("positives", everything), total("negatives", everything)
    curve = (spark.range(101).select(F.col("id").cast("int").alias("threshold_pct")).join(counts, "threshold_pct", "left")
             .select("threshold_pct", (p + n).alias("test_records"), p.alias("test_positives"),
                     tp.alias("tp"), fp.alias("fp"), (n - fp).alias("tn"), (p - tp).alias("fn")))
    return with_rates(curve).drop("accuracy")


def distribution_distance(old: DataFrame, new: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, old_rows, new_rows, old_mean, new_mean, distance``: how far apart
    the two tables' distributions of each feature are.

    ``distance`` is the largest difference between the shares of values up to any
    number (Kolmogorov-Smirnov).  Null and NaN are left out; without values on one
    side its mean and the distance are null."""
    def values(side: DataFrame, is_old: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        return (side.select(F.explode(pairs).alias("v")).select("v.*").where(usable("value"))
                .groupBy("feature", "value").agg(F.count("*").alias("n"))
                .select("feature", "value", (F.col("n") * is_old).alias("old"), (F.col("n") * (1 - is_old)).alias("new")))
    counts = (values(old, 1).unionByName(values(new, 0)).groupBy("feature", "value")
              .agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    shares = running_totals(counts, "feature", "value", ("old", "new"))
    sums = counts.groupBy("feature").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        F.try_divide(F.sum(F.when(F.col("old") > 0, F.col("value") * F.col("old"))), F.sum("old")).alias("old_mean"),
        F.try_divide(F.sum(F.when(F.col("new") > 0, F.col("value") * F.col("new"))), F.sum("new")).alias("new_mean"))
    # One row for each feature.
    gap = F.abs(F.try_divide("old_until", "old_rows") - F.try_divide("new_until", "new_rows"))
    distances = shares.join(F.broadcast(sums), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    names = old.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    rows = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(sums, "feature", "left").join(distances, "feature", "left").select(
        "feature", rows("old_rows"), rows("new_rows"), "old_mean", "new_mean", "distance")
