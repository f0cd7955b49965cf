"""Feature and rebalancing jobs over distinct recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.draws import duckdb_uniform_draw
from pulsekit.operators import balance, evaluation
from pulsekit.operators import features as feats
from pulsekit.plans.common import DISTINCT_RECORDS_SQL, LABELLED_SQL, SEX_NAME_SQL, distinct, labelled


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, height and weight with null and NaN replaced by their means."""
    return feats.impute_mean(distinct(spark, data_dir, "age", "height", "weight"))


_MEANS_SQL = ("(SELECT avg(CASE WHEN NOT isnan(age) THEN age END) AS m_age, "
              "avg(CASE WHEN NOT isnan(height) THEN height END) AS m_height, "
              f"avg(CASE WHEN NOT isnan(weight) THEN weight END) AS m_weight FROM {DISTINCT_RECORDS_SQL})")
_FILLED_SQL = ("CASE WHEN age IS NULL OR isnan(age) THEN m_age ELSE age END AS age, "
               "CASE WHEN height IS NULL OR isnan(height) THEN m_height ELSE height END AS height, "
               "CASE WHEN weight IS NULL OR isnan(weight) THEN m_weight ELSE weight END AS weight")
IMPUTE_MEAN_SQL = f"SELECT ecg_id, {_FILLED_SQL} FROM {DISTINCT_RECORDS_SQL}, {_MEANS_SQL}"


def _with_names(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return feats.with_sex_name(distinct(spark, data_dir, "sex", *cols))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sex name and its frequency-ranked index (k for no name)."""
    out = feats.index_categories(_with_names(spark, data_dir))
    return out.select("ecg_id", F.col("sex_name").alias("sex"), "sex_index")


_CATEGORIES_SQL = (
    f"(SELECT name, CAST(row_number() OVER (ORDER BY n DESC, name) - 1 AS INTEGER) AS idx "
    f"FROM (SELECT {SEX_NAME_SQL} AS name, count(*) AS n FROM {DISTINCT_RECORDS_SQL} "
    "WHERE sex IN (0, 1) GROUP BY 1))")
_K_SQL = f"(SELECT CAST(count(*) AS INTEGER) FROM {_CATEGORIES_SQL})"
INDEX_CATEGORIES_SQL = (
    f"SELECT d.ecg_id, c.name AS sex, coalesce(c.idx, {_K_SQL}) AS sex_index "
    f"FROM {DISTINCT_RECORDS_SQL} d LEFT JOIN {_CATEGORIES_SQL} c ON c.name = ({SEX_NAME_SQL.replace('sex', 'd.sex')})")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sex name as k one-hot slots; no name gives all zeros."""
    return feats.one_hot(_with_names(spark, data_dir)).select("ecg_id", "sex_vec")


_ONE_HOT_SQL = (f"list_transform(range({_K_SQL}), lambda i: CASE WHEN i = c.idx THEN 1.0 ELSE 0.0 END)")
ONE_HOT_ENCODE_SQL = (
    f"SELECT d.ecg_id, CAST({_ONE_HOT_SQL} AS DOUBLE[]) AS sex_vec "
    f"FROM {DISTINCT_RECORDS_SQL} d LEFT JOIN {_CATEGORIES_SQL} c ON c.name = ({SEX_NAME_SQL.replace('sex', 'd.sex')})")


def build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input per recording, next to its simulated label."""
    recs = feats.with_sex_name(labelled(spark, data_dir, "sex", "height"))
    return feats.feature_vectors(recs).select("ecg_id", "label", "features")


BUILD_FEATURE_VECTORS_SQL = (
    "SELECT d.ecg_id, d.label, CAST(list_concat([f.age, f.height, f.weight], "
    f"{_ONE_HOT_SQL}) AS DOUBLE[]) AS features "
    f"FROM {LABELLED_SQL} d JOIN (SELECT ecg_id, {_FILLED_SQL} FROM {DISTINCT_RECORDS_SQL}, {_MEANS_SQL}) f "
    f"ON f.ecg_id = d.ecg_id LEFT JOIN {_CATEGORIES_SQL} c ON c.name = ({SEX_NAME_SQL.replace('sex', 'd.sex')})")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording's inverse-class-size training weight."""
    return balance.class_weights(labelled(spark, data_dir)).select("ecg_id", "label", "class_weight")


_SIZES_SQL = (f"(SELECT label, count(*) AS m, sum(count(*)) OVER () AS n, count(*) OVER () AS c, "
              f"max(count(*)) OVER () AS largest, min(count(*)) OVER () AS smallest "
              f"FROM {LABELLED_SQL} GROUP BY label)")
CLASS_WEIGHTS_SQL = (f"SELECT l.ecg_id, l.label, CAST(s.n AS DOUBLE) / (s.c * s.m) AS class_weight "
                     f"FROM {LABELLED_SQL} l JOIN {_SIZES_SQL} s ON s.label = l.label")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings repeated until the classes are about equal."""
    return balance.oversample(labelled(spark, data_dir)).select("ecg_id", "label", "copy")


_RATIO = "(CAST(s.largest AS DOUBLE) / s.m)"
OVERSAMPLE_MINORITY_SQL = (
    f"SELECT ecg_id, label, CAST(unnest(range(1, copies + 1)) AS INTEGER) AS copy FROM ("
    f"SELECT l.ecg_id, l.label, CAST(floor({_RATIO}) + CASE WHEN "
    f"{duckdb_uniform_draw('over', 'l.ecg_id')} < {_RATIO} - floor({_RATIO}) THEN 1 ELSE 0 END AS BIGINT) AS copies "
    f"FROM {LABELLED_SQL} l JOIN {_SIZES_SQL} s ON s.label = l.label)")


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings kept so that each class is about the smallest's size."""
    return balance.undersample(labelled(spark, data_dir)).select("ecg_id", "label")


UNDERSAMPLE_MAJORITY_SQL = (
    f"SELECT l.ecg_id, l.label FROM {LABELLED_SQL} l JOIN {_SIZES_SQL} s ON s.label = l.label "
    f"WHERE {duckdb_uniform_draw('under', 'l.ecg_id')} < CAST(s.smallest AS DOUBLE) / s.m")


def patient_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording's side of a patient-level train/test split."""
    return balance.patient_split(distinct(spark, data_dir, "patient_id")).select(
        "ecg_id", "patient_id", "split")


PATIENT_HOLDOUT_SPLIT_SQL = (
    f"SELECT ecg_id, patient_id, CASE WHEN {duckdb_uniform_draw('split', 'patient_id')} < 0.2 "
    f"THEN 'test' ELSE 'train' END AS split FROM {DISTINCT_RECORDS_SQL}")


def majority_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a model that always predicts the majority label scores."""
    return evaluation.majority_baseline(labelled(spark, data_dir))


MAJORITY_BASELINE_METRICS_SQL = (
    "WITH c AS (SELECT count(*) AS records, CAST(count_if(label = 1) AS BIGINT) AS positives "
    f"FROM {LABELLED_SQL}), m AS (SELECT *, CASE WHEN positives > records - positives THEN 1 ELSE 0 END "
    "AS majority_label FROM c), k AS (SELECT records, positives, CAST(majority_label AS INTEGER) AS majority_label, "
    "CAST(CASE WHEN majority_label = 1 THEN positives ELSE 0 END AS BIGINT) AS tp, "
    "CAST(CASE WHEN majority_label = 1 THEN records - positives ELSE 0 END AS BIGINT) AS fp, "
    "CAST(CASE WHEN majority_label = 0 THEN records - positives ELSE 0 END AS BIGINT) AS tn, "
    "CAST(CASE WHEN majority_label = 0 THEN positives ELSE 0 END AS BIGINT) AS fn FROM m) "
    "SELECT *, CAST(tp + tn AS DOUBLE) / (tp + fp + tn + fn) AS accuracy, "
    "CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision, "
    "CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) END AS recall FROM k")
