"""The heart-failure risk model: a random forest behind the feature stages.

The whole chain (imputation, category index, one-hot, assembly, forest) is
one ``Pipeline``, so the saved model carries the training means and
categories and scoring reapplies them unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.features import CATEGORY, NUMERIC, feature_stages, to_double
from pulsekit.operators.labels import labelled_only

# Forest settings of the original training script: 20 trees of depth 5 with
# the library's defaults otherwise, seed 42.
FOREST_DEFAULTS = {"numTrees": 20, "maxDepth": 5, "seed": 42}
MODEL_INPUTS = (*NUMERIC, CATEGORY)


def risk_pipeline(label: str = "label", weight_col: str | None = None, **params) -> Pipeline:
    forest = RandomForestClassifier(featuresCol="features", labelCol=label,
                                    **{**FOREST_DEFAULTS, **params})
    if weight_col:
        forest.setWeightCol(weight_col)
    return Pipeline(stages=[*feature_stages(NUMERIC, CATEGORY), forest])


def fit_risk_model(training: DataFrame, label: str = "label", weight_col: str | None = None,
                   **params) -> PipelineModel:
    """Fit the risk model on labelled rows (null labels are left out).

    The training rows are persisted for the fit, which makes several passes
    (means, categories, one pass per tree level) and would otherwise
    recompute the labelling each time."""
    cols = [*MODEL_INPUTS, label] + ([weight_col] if weight_col else [])
    data = to_double(labelled_only(training, label).select(*cols))
    data = data.withColumn(label, F.col(label).cast("double"))
    data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return risk_pipeline(label, weight_col, **params).fit(data)
    finally:
        data.unpersist()


def fit_forests(training: DataFrame, forests: Sequence[Mapping[str, int]], label: str = "label") -> list[PipelineModel]:
    """One risk model for each of the ``forests``' settings, all fitted on the same rows.

    The feature stages don't depend on these settings, so they are fitted once, and the
    forests learn from the same persisted vectors, from parallel threads."""
    data = to_double(labelled_only(training, label).select(*MODEL_INPUTS, label)).withColumn(label, F.col(label).cast("double"))
    stages = Pipeline(stages=feature_stages(NUMERIC, CATEGORY)).fit(data)
    vectors = stages.transform(data).select("features", label).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(settings: Mapping[str, int]) -> PipelineModel:
        return PipelineModel([*stages.stages, risk_pipeline(label, **settings).getStages()[-1].fit(vectors)])
    try:
        with ThreadPoolExecutor(max_workers=len(forests)) as pool:
            return list(pool.map(fit, forests))
    finally:
        vectors.unpersist()


def calibrate(model: PipelineModel, held_out: DataFrame, label: str = "label") -> PipelineModel:
    """The model with one more stage, ``calibrated_risk``: the never falling function of its
    risk that is closest to the labels of ``held_out``, which the model wasn't fitted on."""
    scored = model.transform(to_double(labelled_only(held_out, label))).select("probability", F.col(label).cast("double").alias(label))
    stage = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol=label, predictionCol="calibrated_risk").fit(scored)
    return PipelineModel([*model.stages, stage])


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing an earlier one; fails loudly."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; a missing folder fails the job."""
    return PipelineModel.load(path)


def score(model: PipelineModel, rows: DataFrame, keep=()) -> DataFrame:
    """Add ``prediction`` (0/1) and ``risk`` (probability of class 1) to rows
    holding the model inputs.  Keeps the ``keep`` columns alongside."""
    data = to_double(rows)
    out = model.transform(data)
    risk = vector_to_array(F.col("probability")).getItem(1)
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                      risk.alias("risk"))
