import math

import pytest
from pyspark.sql import functions as F

from pulsekit.operators.labels import assign_rule_labels, label_by_statement, rule_group
from pulsekit.plans import cohort
from pulsekit.plans.common import labelled


def _rows(spark, rows):
    return spark.createDataFrame(rows, "ecg_id bigint, age double, weight double")


def test_labels_do_not_depend_on_partitioning(spark, medium):
    one = labelled(spark, medium).select("ecg_id", "label")
    many = labelled(spark, medium).repartition(13, "age").select("ecg_id", "label")
    assert sorted(one.collect()) == sorted(many.collect())


def test_conditions_treat_null_and_nan_as_false(spark):
    nan = float("nan")
    df = _rows(spark, [(1, nan, nan), (2, None, None), (3, 70.0, 90.0), (4, 300.0, 0.0),
                       (5, 71.0, 91.0)])
    groups = dict(df.select("ecg_id", rule_group().alias("g")).collect())
    assert groups == {1: "neither", 2: "neither", 3: "neither", 4: "age_only", 5: "both"}


def test_labels_are_never_null_and_only_zero_or_one(spark, odd):
    out = labelled(spark, odd)
    assert out.where(F.col("label").isNull() | ~F.col("label").isin(0, 1)).count() == 0


def test_rule_rates_follow_the_fall_through(spark):
    # Made-up recordings: many keys in each condition group.
    n = 40000
    rows = [(k, 80.0 if k % 4 in (0, 1) else 50.0, 95.0 if k % 4 in (0, 2) else 60.0)
            for k in range(n)]
    out = assign_rule_labels(_rows(spark, rows))
    rates = dict(out.groupBy(rule_group().alias("g")).agg(F.avg("label")).collect())
    expected = {"both": 0.25 + 0.75 * (0.2 + 0.8 * 0.01), "age_only": 0.25 + 0.75 * 0.01,
                "weight_only": 0.2 + 0.8 * 0.01, "neither": 0.01}
    for group, rate in expected.items():
        assert math.isclose(rates[group], rate, abs_tol=0.015), group


def test_statement_label_matches_case_insensitively_and_counts_once(spark):
    # Made-up recordings and lookup rows.
    recs = spark.createDataFrame(
        [(1, "{'AB1': 100.0, 'HF2': 0.0, 'HF3': 50.0}"), (2, "{'AB1': 100.0}"), (3, None),
         (4, "{}"), (5, "{'ZZ9': 100.0}"), (6, "{'hf2': 100.0}")], "ecg_id bigint, scp_codes string")
    lookup = spark.createDataFrame(
        [("AB1", "normal"), ("HF2", "Heart-FAILURE"), ("HF3", "failures, chronic")],
        "code string, description string")
    got = dict(label_by_statement(recs, lookup).select("ecg_id", "label").collect())
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}
    none = dict(label_by_statement(recs, lookup, keyword="infarct").select("ecg_id", "label").collect())
    assert set(none.values()) == {0}


def test_cohort_statistics_count_distinct_recordings(spark, odd):
    row = cohort.cohort_statistics(spark, odd).first()
    assert row.chf_cases + row.non_chf_cases == row.total_records


def test_dashboard_texts(spark, small):
    row = cohort.dashboard_summary(spark, small).first()
    assert row.total_records_text == f"{row.total_records:,}".replace(",", ".")
    assert row.average_age_text == f"{row.average_age:.1f}"
    assert row.chf_share_text.endswith("%")
    assert sum(row.gender_distribution.values()) == row.total_records
    assert all(v > 0 for v in row.gender_distribution.values())


def test_display_texts_round_half_away_from_zero(spark):
    from pulsekit.functions.display import grouped_count_text, one_decimal_text, percent_text
    df = spark.createDataFrame([(21799, 61.25, 450), (None, None, 0), (1234567, 0.05, 0)],
                               "n bigint, x double, k bigint")
    got = df.select(grouped_count_text("n"), one_decimal_text("x"), percent_text("k", "n")).collect()
    assert [tuple(r) for r in got] == [("21.799", "61.3", "2.1%"), ("0", None, None),
                                       ("1.234.567", "0.1", "0.0%")]


def test_dashboard_agrees_with_the_separate_figures(spark, odd):
    row = cohort.dashboard_summary(spark, odd).first()
    stats = cohort.cohort_statistics(spark, odd).first()
    assert (row.total_records, row.chf_cases, row.non_chf_cases) == \
        (stats.total_records, stats.chf_cases, stats.non_chf_cases)
    assert row.average_age == pytest.approx(stats.average_age)
    assert row.gender_distribution == dict(cohort.sex_distribution(spark, odd).collect())
