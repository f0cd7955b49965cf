"""Rebalancing the rare heart-failure label: weights, oversampling,
undersampling, and the patient split that keeps evaluation honest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.draws import DEFAULT_SEED, uniform_draw


def class_sizes(labelled: DataFrame, label: str = "label") -> DataFrame:
    """One row per label value present: its size ``m``, the total ``n``, the
    number of classes ``c`` and the largest and smallest sizes.

    The per-class counts are a partial aggregate over the data; the totals
    are computed over those few rows only, and the result (one row per class)
    is broadcast back to the records: labels are few by nature, 0 and 1 here.
    """
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("m"))
    # A window without keys gathers its input in one task; its input here is
    # the per-class counts, one row per label.
    everything = Window.partitionBy()
    sized = counts.select(
        label, "m",
        F.sum("m").over(everything).alias("n"),
        F.count(F.lit(1)).over(everything).alias("c"),
        F.max("m").over(everything).alias("largest"),
        F.min("m").over(everything).alias("smallest"),
    )
    return F.broadcast(sized)


def class_weights(labelled: DataFrame, label: str = "label",
                  weight: str = "class_weight") -> DataFrame:
    """Weight each row by ``n / (c * m)``: every class then weighs n / c."""
    sizes = class_sizes(labelled, label)
    return (labelled.join(sizes, label)
            .withColumn(weight, F.col("n").cast("double") / (F.col("c") * F.col("m")))
            .drop("m", "n", "c", "largest", "smallest"))


def oversample(labelled: DataFrame, key: str = "ecg_id", label: str = "label",
               seed: int = DEFAULT_SEED, copy: str = "copy") -> DataFrame:
    """Repeat each row ``floor(r)`` times, plus once more when its keyed draw
    is below ``r - floor(r)``, where r = largest class / own class.  The
    largest class appears once each.  Copies are numbered 1, 2, ..."""
    sizes = class_sizes(labelled, label)
    ratio = F.col("largest").cast("double") / F.col("m")
    whole = F.floor(ratio)
    extra = F.when(uniform_draw("over", key, seed) < (ratio - whole), F.lit(1)).otherwise(F.lit(0))
    copies = (whole + extra).cast("int")
    return (labelled.join(sizes, label)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), copies)))
            .drop("m", "n", "c", "largest", "smallest"))


def undersample(labelled: DataFrame, key: str = "ecg_id", label: str = "label",
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each row when its keyed draw is below smallest class / own class;
    the smallest class is kept whole."""
    sizes = class_sizes(labelled, label)
    keep = uniform_draw("under", key, seed) < (F.col("smallest").cast("double") / F.col("m"))
    return (labelled.join(sizes, label).where(keep)
            .drop("m", "n", "c", "largest", "smallest"))


def patient_split(records: DataFrame, patient: str = "patient_id", test_share: float = 0.2,
                  seed: int = DEFAULT_SEED, split: str = "split") -> DataFrame:
    """Assign each recording the side of its patient: 'test' when the
    patient's keyed draw is below ``test_share``, else 'train'.  All
    recordings of a patient share a side, so no patient leaks across."""
    side = F.when(uniform_draw("split", patient, seed) < F.lit(test_share), F.lit("test"))
    return records.withColumn(split, side.otherwise(F.lit("train")))
