"""Risk-model jobs: training (plain, weighted, resampled, statement labels),
scoring, hold-out evaluation and risk reports."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir, path_exists, work_dir
from pulsekit.operators import balance, cohort, evaluation
from pulsekit.operators.features import to_double, with_sex_name
from pulsekit.operators.labels import label_by_statement as statement_labels
from pulsekit.operators.model import calibrate, fit_forests, fit_risk_model, load_model, save_model, score
from pulsekit.plans.common import LABELLED_SQL, FAILURE_LABEL_SQL, distinct, labelled, statements

log = logging.getLogger(__name__)

MODEL_COLUMNS = ("patient_id", "sex", "height")


def model_path(spark: SparkSession, data_dir: str, name: str = "risk_model") -> str:
    return work_dir(spark, data_dir, "models", name)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recordings with the rule label and the model inputs."""
    return with_sex_name(labelled(spark, data_dir, *MODEL_COLUMNS))


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` in memory (spilling to disk) while a job reuses it."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def materialized(report: DataFrame) -> DataFrame:
    """Write a small report to the shared checkpoint folder and cut its
    lineage, so it no longer depends on inputs persisted for the job."""
    ensure_checkpoint_dir(report.sparkSession)
    return report.checkpoint(eager=True)


def _log_classes(counts: DataFrame, what: str) -> None:
    """Report the class counts at a level that a session shows by default."""
    for row in counts.orderBy("label").collect():
        log.warning("%s: label %s has %s recordings", what, row["label"], row["records"])


def train_risk_model(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Label every distinct recording, log the class counts, fit the risk
    model on all labelled rows and save it (replacing an earlier one).
    Returns the class counts."""
    with persisted(training_rows(spark, data_dir)) as rows:
        counts = materialized(cohort.class_distribution(rows))
        _log_classes(counts, "rule labels")
        save_model(fit_risk_model(rows), out or model_path(spark, data_dir))
    return counts


TRAIN_RISK_MODEL_SQL = f"SELECT label, count(*) AS records FROM {LABELLED_SQL} GROUP BY label"


def ensure_risk_model(spark: SparkSession, data_dir: str, train_if_missing: bool = True) -> str:
    """The dataset's saved risk model, trained first when there is none (or,
    with ``train_if_missing=False``, an error when there is none)."""
    path = model_path(spark, data_dir)
    if not path_exists(spark, f"{path}/metadata"):
        if not train_if_missing:
            raise FileNotFoundError(f"no saved risk model at {path}")
        train_risk_model(spark, data_dir, path)
    return path


def score_records(spark: SparkSession, data_dir: str, path: str | None = None,
                  train_if_missing: bool = False) -> DataFrame:
    """Every distinct recording scored by the saved risk model, next to its
    rule label.  Fails when there is no model, unless told to train one."""
    model = load_model(path or ensure_risk_model(spark, data_dir, train_if_missing))
    return score(model, training_rows(spark, data_dir), keep=("ecg_id", "label")).select(
        "ecg_id", "label", "prediction", "risk")


def _split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = balance.patient_split(training_rows(spark, data_dir))
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def _holdout_counts(model, test: DataFrame, majority_label: int | None = None) -> DataFrame:
    scored = score(model, test, keep=("ecg_id", "label"))
    extra = []
    if majority_label is not None:
        extra = [F.avg((F.col("label") == F.lit(majority_label)).cast("double"))
                 .alias("majority_accuracy")]
    return scored.agg(
        F.count(F.lit(1)).alias("test_records"),
        F.count_if(F.col("label") == 1).alias("test_positives"),
        *evaluation.confusion_counts(scored),
        *extra,
    )


def evaluate_risk_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training patients; confusion counts and rates on the
    held-out patients, with the accuracy of predicting the training side's
    majority label for comparison."""
    train, test = _split_rows(spark, data_dir)
    with persisted(train):
        model = fit_risk_model(train)
        majority = evaluation.majority_baseline(train).first()["majority_label"]
    counts = evaluation.with_rates(_holdout_counts(model, test, majority))
    return counts.select(
        "test_records", "test_positives", "tp", "fp", "tn", "fn",
        "accuracy", "precision", "recall", "majority_accuracy")


def _in_sample_report(model, fitted_rows: int | DataFrame, rows: DataFrame) -> DataFrame:
    scored = score(model, rows, keep=("ecg_id", "label"))
    counts = scored.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("label") == 1).alias("positives"),
        *evaluation.confusion_counts(scored),
    )
    return evaluation.with_rates(counts).select(
        F.lit(fitted_rows).cast("long").alias("fitted_rows"),
        "records", "positives", "tp", "fp", "tn", "fn", "recall")


def _weighted_fit(rows: DataFrame, out: str):
    model = fit_risk_model(balance.class_weights(rows), weight_col="class_weight")
    save_model(model, out)
    return model


def weighted_model(spark: SparkSession, data_dir: str, out: str | None = None):
    """Fit and save the class-weighted risk model."""
    return _weighted_fit(training_rows(spark, data_dir),
                         out or model_path(spark, data_dir, "weighted_risk_model"))


def ensure_weighted_model(spark: SparkSession, data_dir: str):
    path = model_path(spark, data_dir, "weighted_risk_model")
    if path_exists(spark, f"{path}/metadata"):
        return load_model(path)
    return weighted_model(spark, data_dir, path)


def train_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with inverse-class-size weights, save, and report in-sample
    confusion counts."""
    with persisted(training_rows(spark, data_dir)) as rows:
        model = _weighted_fit(rows, model_path(spark, data_dir, "weighted_risk_model"))
        return materialized(_in_sample_report(model, rows.count(), rows))


def train_oversampled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on oversampled recordings, save, and report in-sample confusion
    counts on the original recordings."""
    with persisted(training_rows(spark, data_dir)) as rows:
        sample = balance.oversample(rows)
        model = fit_risk_model(sample)
        save_model(model, model_path(spark, data_dir, "oversampled_risk_model"))
        return materialized(_in_sample_report(model, sample.count(), rows))


def train_undersampled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on undersampled recordings, save, and report in-sample confusion
    counts on all recordings."""
    with persisted(training_rows(spark, data_dir)) as rows:
        sample = balance.undersample(rows)
        model = fit_risk_model(sample)
        save_model(model, model_path(spark, data_dir, "undersampled_risk_model"))
        return materialized(_in_sample_report(model, sample.count(), rows))


def train_on_statement_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the risk model on statement-description labels; returns
    the class counts.  With a single class present no model is fitted."""
    recs = with_sex_name(distinct(spark, data_dir, "age", "weight", "scp_codes", *MODEL_COLUMNS))
    with persisted(statement_labels(recs, statements(spark, data_dir))) as rows:
        counts = materialized(cohort.class_distribution(rows))
        _log_classes(counts, "statement labels")
        if counts.count() > 1:
            save_model(fit_risk_model(rows), model_path(spark, data_dir, "statement_risk_model"))
        else:
            log.warning("statement labels have a single class; no model fitted")
    return counts


TRAIN_ON_STATEMENT_LABELS_SQL = f"SELECT label, count(*) AS records FROM {FAILURE_LABEL_SQL} GROUP BY label"


def _weighted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    model = ensure_weighted_model(spark, data_dir)
    return score(model, training_rows(spark, data_dir), keep=("ecg_id", "patient_id", "label"))


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings per tenth of predicted risk (class-weighted model)."""
    bucket = F.least(F.floor(F.col("risk") * 10), F.lit(9)).cast("int")
    return (_weighted_scores(spark, data_dir).groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("records")))


def flag_high_risk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings the class-weighted model predicts as at risk."""
    return (_weighted_scores(spark, data_dir).where(F.col("prediction") == 1)
            .select("ecg_id", "patient_id", "risk", "label"))


BALANCING_METHODS = ("none", "class_weight", "oversample", "undersample")


def _balanced_fit(train: DataFrame, method: str):
    if method == "none":
        return fit_risk_model(train)
    if method == "class_weight":
        return fit_risk_model(balance.class_weights(train), weight_col="class_weight")
    if method == "oversample":
        return fit_risk_model(balance.oversample(train))
    if method == "undersample":
        return fit_risk_model(balance.undersample(train))
    raise ValueError(f"unknown balancing method {method!r}")


def compare_balancing_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion counts of the risk model under each balancing
    method, each applied to the training patients only.

    The four fits are independent Spark jobs over the same persisted
    training side, submitted from parallel threads so that they share the
    cluster instead of queueing."""
    train, test = _split_rows(spark, data_dir)
    with persisted(train), persisted(test):
        with ThreadPoolExecutor(max_workers=len(BALANCING_METHODS)) as pool:
            models = list(pool.map(lambda m: _balanced_fit(train, m), BALANCING_METHODS))
        reports = []
        for method, model in zip(BALANCING_METHODS, models):
            counts = evaluation.with_rates(_holdout_counts(model, test))
            reports.append(counts.select(
                F.lit(method).alias("method"), "test_records", "test_positives",
                "tp", "fp", "tn", "fn", "precision", "recall"))
        out = reports[0]
        for other in reports[1:]:
            out = out.unionByName(other)
        return materialized(out)


def risk_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cases found and false alarms raised at every alarm threshold from 0
    to 100 percent, for choosing one: risks rarely reach one half."""
    train, test = _split_rows(spark, data_dir)
    model = fit_risk_model(train)
    return materialized(evaluation.threshold_curve(score(model, test, keep=("ecg_id", "label"))))


FOREST_CANDIDATES = tuple((trees, depth) for trees in (20, 50) for depth in (3, 5, 10))
DEFAULT_FOREST = (20, 5)
VALIDATION_FOLD, TEST_FOLD = 9, 10


def _choose_forest(quality: dict[tuple[int, int], float | None]) -> tuple[int, int]:
    """The candidate of the best quality; ties go to fewer, then flatter trees."""
    known = {forest: auc for forest, auc in quality.items() if auc is not None}
    return min(known, key=lambda forest: (-known[forest], forest), default=DEFAULT_FOREST)


def tune_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the forest's size and depth on the validation fold, check the choice
    on the test fold, and save a model of these settings, fitted on all recordings.

    The candidates are fitted together, on the same features."""
    fold = F.coalesce(F.col("strat_fold"), F.lit(0))
    rows = with_sex_name(labelled(spark, data_dir, "strat_fold", *MODEL_COLUMNS))
    with persisted(rows):
        train = rows.where(~fold.isin(VALIDATION_FOLD, TEST_FOLD))
        validation, test = rows.where(fold == VALIDATION_FOLD), rows.where(fold == TEST_FOLD)

        def quality(model, side: DataFrame) -> float | None:
            scored = score(model, side, keep=("label",)).withColumn("side", F.lit(0))
            row = evaluation.ranking_quality(scored, "side").first()
            return row["auc"] if row else None

        models = fit_forests(train, [{"numTrees": trees, "maxDepth": depth} for trees, depth in FOREST_CANDIDATES])
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            qualities = pool.map(lambda model: quality(model, validation), models)
            fitted = dict(zip(FOREST_CANDIDATES, zip(models, qualities, strict=True), strict=True))
        chosen = _choose_forest({forest: auc for forest, (_, auc) in fitted.items()})
        test_auc = quality(fitted[chosen][0], test)
        save_model(fit_risk_model(rows, numTrees=chosen[0], maxDepth=chosen[1]), model_path(spark, data_dir, "tuned_risk_model"))
        counts = validation.agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("positives")).first()
    return spark.createDataFrame(
        [(*forest, counts["n"], counts["positives"], auc, forest == chosen, test_auc if forest == chosen else None)
         for forest, (_, auc) in fitted.items()],
        "trees int, max_depth int, validation_records bigint, validation_positives bigint, validation_auc double, "
        "chosen boolean, test_auc double")


def calibrate_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-weighted model's risks as probabilities that match observed case rates.

    The model learns from all folds but the last two, the calibration from the next to last.
    Both are saved together, replacing earlier ones, and the mean squared differences from
    the labels of the last fold are logged.  Returns the recordings of the last two folds."""
    rows = with_sex_name(labelled(spark, data_dir, *MODEL_COLUMNS, "strat_fold"))
    with persisted(rows):
        learned = rows.where(~F.coalesce(F.col("strat_fold").isin(VALIDATION_FOLD, TEST_FOLD), F.lit(False)))
        model = fit_risk_model(balance.class_weights(learned), weight_col="class_weight")
        held_out = rows.where(F.col("strat_fold") == VALIDATION_FOLD)
        calibrated = not held_out.isEmpty()
        if calibrated:
            model = calibrate(model, held_out)
        save_model(model, model_path(spark, data_dir, "calibrated_risk_model"))
        scored = model.transform(to_double(rows.where(F.col("strat_fold").isin(VALIDATION_FOLD, TEST_FOLD))))
        result = materialized(scored.select(
            "ecg_id", "strat_fold", "label", vector_to_array("probability").getItem(1).alias("risk"),
            (F.col("calibrated_risk") if calibrated else F.lit(None).cast("double")).alias("calibrated_risk")))
    before, after = result.where(F.col("strat_fold") == TEST_FOLD).agg(
        *[F.avg((F.col(c) - F.col("label")) ** 2) for c in ("risk", "calibrated_risk")]).first()
    log.warning("mean squared difference from the label: %s before calibration, %s after", before, after)
    return result
