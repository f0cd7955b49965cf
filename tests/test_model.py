from pyspark.sql import functions as F

from pulsekit.operators import balance
from pulsekit.operators.features import one_hot, with_sex_name
from pulsekit.operators.model import fit_forests, fit_risk_model, load_model, save_model, score
from pulsekit.plans.common import distinct


def _margin_set(spark, data_dir):
    """Recordings far from the decision boundary: age <= 30 or >= 80, labelled
    by age >= 80, so a forest must recover the label exactly."""
    recs = with_sex_name(distinct(spark, data_dir, "age", "sex", "height", "weight"))
    usable = F.col("age").isNotNull() & ~F.isnan("age") & (F.col("age") < 200)
    return (recs.where(usable & ((F.col("age") <= 30) | (F.col("age") >= 80)))
            .withColumn("label", (F.col("age") >= 80).cast("int")))


def test_forest_recovers_margin_label_and_reloads_identically(spark, medium, scratch):
    rows = _margin_set(spark, medium)
    model = fit_risk_model(rows, featureSubsetStrategy="all")
    scored = score(model, rows, keep=("ecg_id", "label"))
    assert scored.where(F.col("prediction") != F.col("label")).count() == 0
    assert scored.where((F.col("prediction") == 1) != (F.col("risk") > 0.5)).count() == 0
    save_model(model, scratch + "/model")
    save_model(model, scratch + "/model")  # replacing an earlier model works
    again = score(load_model(scratch + "/model"), rows, keep=("ecg_id",))
    assert sorted(scored.select("ecg_id", "prediction", "risk").collect()) == sorted(again.collect())


def test_unseen_and_missing_categories_encode_as_zeros(spark):
    df = spark.createDataFrame([(1, "Male"), (2, "Male"), (3, "Female"), (4, None)],
                               "ecg_id bigint, sex_name string")
    got = dict(one_hot(df).select("ecg_id", "sex_vec").collect())
    assert got == {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [0.0, 1.0], 4: [0.0, 0.0]}


def test_balancing_laws(spark, medium):
    from pulsekit.plans.common import labelled
    rows = labelled(spark, medium)
    n = rows.count()
    sizes = dict(rows.groupBy("label").count().collect())
    weights = dict(balance.class_weights(rows).groupBy("label").agg(F.sum("class_weight")).collect())
    for label in sizes:
        assert abs(weights[label] - n / len(sizes)) < 1e-6
    big = max(sizes, key=sizes.get)
    over = balance.oversample(rows)
    assert over.where(F.col("label") == big).count() == sizes[big]
    assert over.where(F.col("label") == big).agg(F.max("copy")).first()[0] == 1
    small = min(sizes, key=sizes.get)
    under = balance.undersample(rows)
    assert under.where(F.col("label") == small).count() == sizes[small]


def test_patient_split_keeps_patients_together(spark, medium):
    split = balance.patient_split(distinct(spark, medium, "patient_id"))
    per_patient = split.groupBy("patient_id").agg(F.countDistinct("split").alias("sides"))
    assert per_patient.where(F.col("sides") > 1).count() == 0


def test_weighting_finds_positives(spark, medium):
    from pulsekit.plans.training import train_weighted_model
    row = train_weighted_model(spark, medium).first()
    assert row.tp + row.fp + row.tn + row.fn == row.records
    assert row.tp + row.fn == row.positives
    assert row.recall > 0


def test_risk_reports_follow_the_weighted_models_scores(spark, medium):
    from collections import Counter

    from pulsekit.operators.model import load_model
    from pulsekit.plans import training

    dist = dict(training.risk_score_distribution(spark, medium).collect())
    flagged = {r.ecg_id: r for r in training.flag_high_risk_records(spark, medium).collect()}
    model = load_model(training.model_path(spark, medium, "weighted_risk_model"))
    scores = score(model, training.training_rows(spark, medium),
                   keep=("ecg_id", "patient_id", "label")).collect()
    assert dist == dict(Counter(min(int(r.risk * 10), 9) for r in scores))
    want = {r.ecg_id: r for r in scores if r.prediction == 1}
    assert set(flagged) == set(want)
    for ecg_id, row in flagged.items():
        assert row.risk >= 0.5 and row.risk == want[ecg_id].risk
        assert (row.patient_id, row.label) == (want[ecg_id].patient_id, want[ecg_id].label)


def test_scored_records_follow_the_laws(spark, small):
    from pulsekit.plans import cohort, training
    scored = training.score_records(spark, small, train_if_missing=True)
    rows = scored.collect()
    assert len(rows) == len({r.ecg_id for r in rows})
    labels = dict(cohort.assign_rule_labels(spark, small).select("ecg_id", "label").collect())
    assert {r.ecg_id: r.label for r in rows} == labels
    for r in rows:
        assert 0.0 <= r.risk <= 1.0
        assert r.risk == 0.5 or (r.prediction == 1) == (r.risk > 0.5)
    again = {r.ecg_id: (r.prediction, r.risk) for r in training.score_records(spark, small, train_if_missing=True).collect()}
    assert again == {r.ecg_id: (r.prediction, r.risk) for r in rows}


def test_holdout_reports_add_up(spark, small):
    from pulsekit.plans import training
    row = training.evaluate_risk_model_holdout(spark, small).first()
    assert row.tp + row.fn == row.test_positives
    assert row.tp + row.fp + row.tn + row.fn == row.test_records
    assert 0.0 <= row.majority_accuracy <= 1.0
    methods = {r.method: r for r in training.compare_balancing_methods(spark, small).collect()}
    assert set(methods) == {"none", "class_weight", "oversample", "undersample"}
    assert len({(r.test_records, r.test_positives) for r in methods.values()}) == 1
    for r in methods.values():
        assert r.tp + r.fp + r.tn + r.fn == r.test_records


def test_scoring_without_a_model_fails_when_asked(spark, small, scratch):
    import pytest
    from pulsekit.operators.model import load_model
    from pulsekit.plans.requests import score_request_batch
    with pytest.raises(Exception):
        load_model(scratch + "/no-model-here")
    with pytest.raises(Exception):
        score_request_batch(spark, small, model_path=scratch + "/no-model-here").count()


def test_forests_fitted_together_equal_those_fitted_alone(spark):
    rows = spark.createDataFrame([(float(i % 90), 150.0 + i % 40, None if i % 9 == 0 else 50.0 + i % 70, "Male" if i % 3 else "Female", int(i % 90 > 60))
                                  for i in range(400)], "age double, height double, weight double, sex_name string, label int").coalesce(1)
    settings = [{"numTrees": 3, "maxDepth": 2}, {"numTrees": 5, "maxDepth": 4}]
    for one, model in zip(settings, fit_forests(rows, settings), strict=True):
        alone = fit_risk_model(rows, **one)
        assert model.stages[-1].toDebugString.split("\n")[1:] == alone.stages[-1].toDebugString.split("\n")[1:]
