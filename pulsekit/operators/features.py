"""Model features: mean imputation, category indexing and one-hot slots.

The stages are Spark ML estimators, so the training means and categories are
fitted once (small aggregates) and then applied row by row, both when the
features are shown as tables and inside the saved risk model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.values import sex_name

NUMERIC = ("age", "height", "weight")
CATEGORY = "sex_name"


def with_sex_name(records: DataFrame, sex: str = "sex", out: str = CATEGORY) -> DataFrame:
    """Map the export's sex codes to the names the model is trained on, so
    that requests naming 'Male' or 'Female' meet the same categories."""
    return records.withColumn(out, sex_name(sex))


def imputer(cols=NUMERIC, suffix: str = "_filled") -> Imputer:
    """Replace null and NaN by the column mean of the fitting rows."""
    return Imputer(inputCols=list(cols), outputCols=[c + suffix for c in cols], strategy="mean")


def indexer(col: str = CATEGORY, out: str = "sex_index") -> StringIndexer:
    """Number categories 0..k-1 by falling frequency, ties alphabetically;
    null and unseen values get index k."""
    return StringIndexer(inputCol=col, outputCol=out, handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def encoder(col: str = "sex_index", out: str = "sex_vec") -> OneHotEncoder:
    """k slots; the dropped last slot is the one for null and unseen values,
    which therefore encode as all zeros."""
    return OneHotEncoder(inputCols=[col], outputCols=[out], dropLast=True, handleInvalid="error")


def assembler(cols=NUMERIC, suffix: str = "_filled", vec: str = "sex_vec",
              out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=[c + suffix for c in cols] + [vec], outputCol=out)


def feature_stages(cols=NUMERIC, category: str = CATEGORY):
    return [imputer(cols), indexer(category), encoder(), assembler(cols)]


def to_double(records: DataFrame, cols=NUMERIC) -> DataFrame:
    """Cast the numeric inputs to double before imputing: an integer column
    would otherwise receive a truncated mean."""
    return records.select(*[F.col(c).cast("double").alias(c) if c in cols else F.col(c)
                            for c in records.columns])


def impute_mean(records: DataFrame, cols=NUMERIC) -> DataFrame:
    """Replace null and NaN in ``cols`` by their means over ``records``; a
    column with no usable value fails the job."""
    data = to_double(records, cols)
    fitted = imputer(cols, "_filled").fit(data)
    out = fitted.transform(data)
    return out.select(*[F.col(c + "_filled").alias(c) if c in cols else F.col(c)
                        for c in data.columns])


def index_categories(records: DataFrame, col: str = CATEGORY, out: str = "sex_index") -> DataFrame:
    """Add the category index (k for null and unseen values)."""
    return indexer(col, out).fit(records).transform(records).withColumn(out, F.col(out).cast("int"))


def one_hot(records: DataFrame, col: str = CATEGORY, out: str = "sex_vec") -> DataFrame:
    """Add the one-hot slots as an array of doubles."""
    indexed = indexer(col, "_idx").fit(records).transform(records)
    encoded = encoder("_idx", "_vec").fit(indexed).transform(indexed)
    return encoded.withColumn(out, vector_to_array("_vec")).drop("_idx", "_vec")


def feature_vectors(records: DataFrame, cols=NUMERIC, category: str = CATEGORY,
                    out: str = "features") -> DataFrame:
    """Add the model input as an array: imputed numerics, then the one-hot
    category slots."""
    data = to_double(records, cols)
    model = Pipeline(stages=feature_stages(cols, category)).fit(data)
    return model.transform(data).withColumn(out, vector_to_array("features"))
