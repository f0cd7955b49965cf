"""Tables stored as folders, odd archives, odd request bodies and odd exports."""

import logging

import pytest
from pyspark.sql import functions as F

from pulsekit.functions import requests as checks
from pulsekit.operators.requests import outcome_counts, validate_requests
from pulsekit.plans import requests, streams, training
from pulsekit.plans.waveforms import listing_fingerprint
from pulsekit.sources.records import read_records_csv
from pulsekit.sources.tables import FILES, RECORD_SCHEMA, RECORDS, REQUESTS, read_table


@pytest.fixture()
def folders(spark, small, scratch):
    """The small dataset with its tables as folders of part files."""
    for name in (REQUESTS, FILES, RECORDS):
        read_table(spark, small, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_folder_tables_in_several_batches(spark, folders, monkeypatch):
    real = streams.stream_table
    monkeypatch.setattr(streams, "stream_table", lambda s, d, n: real(s, d, n, 1))
    table = read_table(spark, folders, REQUESTS)
    assert streams.dedupe_request_stream(spark, folders).count() == table.select("request_id").distinct().count()
    batch = outcome_counts(validate_requests(table.dropDuplicates(["request_id"])))
    assert dict(streams.stream_request_outcome_counts(spark, folders).collect()) == dict(batch.collect())
    headers = table.sparkSession.read.parquet(f"{folders}/{FILES}.parquet").where(F.col("path").endswith(".hea"))
    assert streams.stream_waveform_ingest(spark, folders).count() == headers.count()
    assert streams.stream_convert_new_records(spark, folders).count() == headers.count()


def test_replaced_signal_changes_the_fingerprint(spark):
    listing = lambda t: spark.sql(f"SELECT 'a' path, 9L length, timestamp'{t}' modification_time "
                                  "UNION ALL SELECT 'b', 9L, timestamp'2020-01-01'")
    assert listing_fingerprint(listing("2001-01-01")) != listing_fingerprint(listing("2002-01-01"))


def test_only_a_single_json_object_is_a_body(spark):
    good = ['{"age":1}', ' {"a":{"b":[1]}} \n']
    bad = ['{"age":1}}', '{"age":1}{"age":1}', '{"age":1} trailing }', '{"age":1},{"b":1}', "[1]", "3", None]
    df = spark.createDataFrame([(b,) for b in good + bad], "body string")
    got = [r[0] for r in df.select(checks.is_object(F.col("body"), checks.parsed(F.col("body")))).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_published_csv_keeps_its_values(spark, scratch):
    values = {"ecg_id": "1", "patient_id": "15709.0", "nurse": "2.0", "recording_date": "1984-11-09 09:17:34"}
    names = RECORD_SCHEMA.names
    spark.createDataFrame([tuple(values.get(n) for n in names)], ", ".join(f"{n} string" for n in names)) \
        .write.option("header", "true").csv(scratch + "/good")
    row = read_records_csv(spark, scratch + "/good").first()
    assert (row["patient_id"], row["nurse"], str(row["recording_date"])) == (15709, 2, "1984-11-09 09:17:34")
    spark.createDataFrame([tuple({**values, "nurse": "two"}.get(n) for n in names)], ", ".join(f"{n} string" for n in names)) \
        .write.option("header", "true").csv(scratch + "/bad")
    with pytest.raises(Exception, match="nurse is not int: two"):
        read_records_csv(spark, scratch + "/bad").collect()


def test_scoring_needs_a_model_and_training_reports_classes(spark, folders, caplog):
    for job in (training.score_records, requests.score_request_batch, streams.score_request_stream):
        with pytest.raises(FileNotFoundError):
            job(spark, folders)
    with caplog.at_level(logging.WARNING):
        counts = training.train_risk_model(spark, folders).collect()
    assert all(f"label {r['label']} has {r['records']} recordings" in caplog.text for r in counts)


@pytest.mark.parametrize("job", [training.train_oversampled_model, training.train_undersampled_model])
def test_balanced_training_laws(spark, medium, job):
    from pulsekit.operators import balance
    rows = training.training_rows(spark, medium)
    sample = balance.oversample(rows) if job is training.train_oversampled_model else balance.undersample(rows)
    r = job(spark, medium).first()
    assert r["fitted_rows"] == sample.count()
    assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["records"] and r["tp"] + r["fn"] == r["positives"]
    assert r["recall"] > 0
