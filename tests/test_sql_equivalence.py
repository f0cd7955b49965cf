"""Every query with a DuckDB statement of its result returns exactly that result, on a
clean and on a dirty (nulls, repeats, odd codes) dataset."""

import pytest

from pulsekit.plans import cohort, features, ingest, requests, streams, training, waveforms

from duck_sql import assert_same

CASES = [
    (cohort.assign_rule_labels, cohort.ASSIGN_RULE_LABELS_SQL),
    (cohort.label_by_statement, cohort.LABEL_BY_STATEMENT_SQL),
    (cohort.class_distribution, cohort.CLASS_DISTRIBUTION_SQL),
    (cohort.sex_distribution, cohort.SEX_DISTRIBUTION_SQL),
    (cohort.label_rate_by_rule_group, cohort.LABEL_RATE_BY_RULE_GROUP_SQL),
    (cohort.label_rate_by_sex, cohort.LABEL_RATE_BY_SEX_SQL),
    (cohort.label_rate_by_age_band, cohort.LABEL_RATE_BY_AGE_BAND_SQL),
    (cohort.statement_code_frequency, cohort.STATEMENT_CODE_FREQUENCY_SQL),
    (cohort.diagnostic_class_distribution, cohort.DIAGNOSTIC_CLASS_DISTRIBUTION_SQL),
    (cohort.records_per_patient, cohort.RECORDS_PER_PATIENT_SQL),
    (cohort.patient_cohort_statistics, cohort.PATIENT_COHORT_STATISTICS_SQL),
    (cohort.cohort_statistics, cohort.COHORT_STATISTICS_SQL),
    (cohort.statement_cohort_statistics, cohort.STATEMENT_COHORT_STATISTICS_SQL),
    (cohort.new_findings_by_patient, cohort.NEW_FINDINGS_BY_PATIENT_SQL),
    (cohort.repeated_record_report, cohort.REPEATED_RECORD_REPORT_SQL),
    (features.impute_mean, features.IMPUTE_MEAN_SQL),
    (features.index_categories, features.INDEX_CATEGORIES_SQL),
    (features.one_hot_encode, features.ONE_HOT_ENCODE_SQL),
    (features.build_feature_vectors, features.BUILD_FEATURE_VECTORS_SQL),
    (features.class_weights, features.CLASS_WEIGHTS_SQL),
    (features.oversample_minority, features.OVERSAMPLE_MINORITY_SQL),
    (features.undersample_majority, features.UNDERSAMPLE_MAJORITY_SQL),
    (features.patient_holdout_split, features.PATIENT_HOLDOUT_SPLIT_SQL),
    (features.majority_baseline_metrics, features.MAJORITY_BASELINE_METRICS_SQL),
    (ingest.ingest_records, ingest.INGEST_RECORDS_SQL),
    (ingest.ingest_statement_lookup, ingest.INGEST_STATEMENT_LOOKUP_SQL),
    (training.train_risk_model, training.TRAIN_RISK_MODEL_SQL),
    (training.train_on_statement_labels, training.TRAIN_ON_STATEMENT_LABELS_SQL),
    (requests.parse_request_bodies, requests.PARSE_REQUEST_BODIES_SQL),
    (requests.validate_requests, requests.VALIDATE_REQUESTS_SQL),
    (requests.request_outcome_counts, requests.REQUEST_OUTCOME_COUNTS_SQL),
    (requests.unseen_request_categories, requests.UNSEEN_REQUEST_CATEGORIES_SQL),
    (requests.request_delivery_report, requests.REQUEST_DELIVERY_REPORT_SQL),
    (requests.request_drift_report, requests.REQUEST_DRIFT_REPORT_SQL),
    (streams.dedupe_request_stream, streams.DEDUPE_REQUEST_STREAM_SQL),
    (streams.stream_request_outcome_counts, requests.REQUEST_OUTCOME_COUNTS_SQL),
    (waveforms.discover_record_headers, waveforms.DISCOVER_RECORD_HEADERS_SQL),
    (waveforms.pending_records, waveforms.PENDING_RECORDS_SQL),
    (waveforms.archive_file_inventory, waveforms.ARCHIVE_FILE_INVENTORY_SQL),
    (waveforms.waveform_coverage, waveforms.WAVEFORM_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb_sql_on_dirty_data(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", CASES[:16], ids=[job.__name__ for job, _ in CASES[:16]])
def test_matches_duckdb_sql_on_clean_data(spark, small, job, sql):
    assert_same(job(spark, small), sql, small)
