"""Cohort studies and heartbeats against plain Python.  All records are made up."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from duck_sql import assert_same
from pulsekit.operators import studies
from pulsekit.operators.model import load_model, score
from pulsekit.plans import ingest, requests, training
from pulsekit.plans import studies as jobs
from pulsekit.sources import versioned
from pulsekit.plans.common import distinct, statements
from pulsekit.operators.labels import label_by_statement
from pulsekit.functions.values import SEX_NAMES


def test_time_to_finding_equals_sql(spark, small, odd):
    for data in (small, odd):
        assert_same(jobs.time_to_finding_curve(spark, data), jobs.TIME_TO_FINDING_CURVE_SQL, data)


def test_associations_equal_brute_force(spark):
    draw = random.Random(4)
    baskets = [draw.sample(["A", "b", "C/D", "E(F)", "g"], draw.randint(0, 4)) for _ in range(60)]
    texts = ["{" + ", ".join(f"'{c}': 50.0" for c in codes) + "}" for codes in baskets] + [None, "{'A': 0.0, 'A': 1.0}"]
    baskets += [[], ["A"]]
    records = spark.createDataFrame(list(enumerate(texts)), "ecg_id bigint, scp_codes string")
    n, expected = len(baskets), {}
    for size in (2, 3, 4):
        for codes in itertools.combinations(sorted({c for b in baskets for c in b}), size):
            count = sum(set(codes) <= set(b) for b in baskets)
            if count * 10 >= n:
                expected[codes] = count, count / (n * math.prod(sum(c in b for b in baskets) / n for c in codes))
    got = {tuple(r.codes): (r.records, pytest.approx(r.lift)) for r in studies.code_associations(records, 10).collect()}
    assert expected and got == expected
    assert studies.code_associations(records.where("false")).count() == 0


def most_pairs(cases, controls, apart):
    """The size of a largest matching, by augmenting paths."""
    partner = {}

    def place(i, tried):
        for j, age in enumerate(controls):
            if abs(cases[i] - age) <= apart and j not in tried:
                tried.add(j)
                if j not in partner or place(partner[j], tried):
                    partner[j] = i
                    return True
        return False
    return sum(place(i, set()) for i in range(len(cases)))


def test_as_many_cases_as_possible_get_a_control():
    draw = random.Random(2)
    for _ in range(300):
        cases, controls = ([draw.choice([40.0, 41.5, 42, 44, 45, 47, 50, 52]) for _ in range(draw.randint(0, 7))] for _ in "ab")
        ages = [(a, cases.count(a), controls.count(a)) for a in {*cases, *controls}]
        found = studies.pair_ages(ages, 2)
        assert sum(pairs for *_, pairs in found) == most_pairs(cases, controls, 2)


def test_controls_fit_their_cases(spark, small, odd):
    for data in (small, odd):
        recordings = {r.ecg_id: r for r in label_by_statement(
            distinct(spark, data, "patient_id", "recording_date", "age", "sex", "scp_codes"), statements(spark, data)).collect()}
        first = {}
        for r in sorted(recordings.values(), key=lambda r: (-r.label, r.recording_date, r.ecg_id)):
            first.setdefault(r.patient_id, r)
        got = jobs.match_control_patients(spark, data).collect()
        assert {(r.patient_id, r.ecg_id) for r in got} == {(p, r.ecg_id) for p, r in first.items() if r.label}
        pairs = [(first[r.patient_id], first[r.control_patient_id]) for r in got if r.control_patient_id is not None]
        assert len({b.patient_id for _, b in pairs}) == len(pairs)
        assert all(not b.label and a.sex == b.sex and abs(a.age - b.age) <= 2 for a, b in pairs)
        usable = [r for r in first.values() if r.sex in SEX_NAMES and r.age is not None and not math.isnan(r.age)]
        assert len(pairs) == sum(most_pairs(*([r.age for r in usable if r.sex == sex and r.label == label] for label in (1, 0)), 2)
                                 for sex in SEX_NAMES)


def test_exports_replace_the_table_and_keep_former_rows(spark, scratch):
    columns = "ecg_id bigint, weight double, report string"
    nan = float("nan")
    exports = [[(1, nan, "a"), (2, 5.0, None), (3, 1.0, "x"), (3, 1.0, "x")],
               [(1, nan, "a"), (2, None, ""), (4, 1.0, "X"), (4, 1.0, "X")]]
    for i, rows in enumerate(exports):
        spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/{i}")
    table = f"{scratch}/table"
    assert {r.change for r in ingest.apply_records_export(spark, f"{scratch}/0", table).collect()} == {"added"}
    # A run that stopped before its version was complete.
    spark.range(1).write.parquet(f"{versioned.new_version(spark, table)}/rows")
    assert versioned.read_version(spark, table).count() == 3
    assert sorted(map(tuple, ingest.apply_records_export(spark, f"{scratch}/1", table).collect())) == [
        (2, "changed", ["report", "weight"]), (3, "removed", None), (4, "added", None)]
    assert sorted(r.ecg_id for r in versioned.read_version(spark, table).collect()) == [1, 2, 4]
    assert ingest.apply_records_export(spark, f"{scratch}/1", table).count() == 0
    assert sorted(map(tuple, ingest.records_history(spark, table).collect())) == [(2, "changed", 2, 5.0, None), (2, "removed", 3, 1.0, "x")]


def test_shares_add_up_to_the_risk(spark, small):
    rows = requests.explain_request_risks(spark, small, train_if_missing=True).collect()
    answers = {r.request_id: r.risk for r in requests.score_request_batch(spark, small).collect() if r.risk is not None}
    assert {r.request_id: r.risk for r in rows} == answers
    assert len({r.base_risk for r in rows}) == 1
    for r in rows:
        assert math.isclose(r.base_risk + r.age_share + r.sex_share + r.height_share + r.weight_share, r.risk, abs_tol=1e-12)
    # Against the definition: all orders of adding the inputs, for one request.
    request = (requests.ops.validate_requests(requests.distinct_requests(spark, small, "body")).where("status = 'ok'")
               .orderBy("request_id").select("request_id", F.col("age").cast("double").alias("age"), F.col("sex").alias("sex_name"), "height", "weight").first())
    names = ("age", "sex_name", "height", "weight")
    subsets = [set(s) for n in range(5) for s in itertools.combinations(names, n)]
    asked = spark.createDataFrame([(i, *(request[n] if n in s else None for n in names)) for i, s in enumerate(subsets)],
                                  "subset int, age double, sex_name string, height double, weight double")
    risk = {frozenset(subsets[r.subset]): r.risk for r in score(load_model(training.model_path(spark, small)), asked, keep=("subset",)).collect()}
    share = sum(risk[frozenset(order[:order.index("age") + 1])] - risk[frozenset(order[:order.index("age")])]
                for order in itertools.permutations(names)) / 24
    assert math.isclose(share, next(r.age_share for r in rows if r.request_id == request.request_id), abs_tol=1e-12)


def test_calibrated_risks_match_observed_rates(spark, medium):
    rows = training.calibrate_risk_model(spark, medium).collect()
    fitted = sorted((r.risk, r.calibrated_risk, r.label) for r in rows if r.strat_fold == 9)
    assert {r.strat_fold for r in rows} == {9, 10} and math.isclose(sum(c for _, c, _ in fitted), sum(y for *_, y in fitted), rel_tol=1e-9)
    # Neighbouring blocks of equal risk are merged until their means rise.
    blocks = []
    for risk, group in itertools.groupby(fitted, key=lambda r: r[0]):
        labels = [y for *_, y in group]
        blocks.append([sum(labels), len(labels), [risk]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] >= blocks[-1][0] / blocks[-1][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    best = {risk: total / n for total, n, risks in blocks for risk in risks}
    assert all(math.isclose(c, best[risk], abs_tol=1e-9) for risk, c, _ in fitted)
    for r in rows:
        below, above = ([best[x] for x in best if x <= r.risk], [best[x] for x in best if x >= r.risk])
        assert max(below, default=min(best.values())) - 1e-9 <= r.calibrated_risk <= min(above, default=max(best.values())) + 1e-9
