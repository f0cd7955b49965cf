import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import archive_fixture

from pulsekit.operators.requests import outcome_counts, validate_requests
from pulsekit.sources.tables import FILES, REQUESTS, read_table, stream_folder
from pulsekit.streaming import requests as rs
from pulsekit.streaming import waveforms as ws


def _split(df, order, parts):
    """Cut a table into ``parts`` files in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order)))
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def test_dedupe_survives_restart_and_late_copies(spark, medium, scratch):
    requests = read_table(spark, medium, REQUESTS)
    pieces = _split(requests, "received_at", 4)
    src, out, ck = scratch + "/src", scratch + "/out", scratch + "/ck"
    for i in range(2):
        pieces[i].write.mode("append").parquet(src)
    rs.start_dedupe(stream_folder(spark, src, REQUESTS, 1), out, ck).awaitTermination()
    first = spark.read.parquet(out).count()
    for i in range(2, 4):
        pieces[i].write.mode("append").parquet(src)
    # Redelivered copies of early requests arrive after the restart.
    pieces[0].limit(50).write.mode("append").parquet(src)
    rs.start_dedupe(stream_folder(spark, src, REQUESTS, 1), out, ck).awaitTermination()
    result = spark.read.parquet(out)
    distinct = requests.select("request_id").distinct().count()
    assert first < distinct
    assert result.count() == distinct
    assert result.select("request_id").distinct().count() == distinct


def test_outcome_counts_stream_equals_batch(spark, medium, scratch):
    requests = read_table(spark, medium, REQUESTS)
    src, out, ck = scratch + "/src", scratch + "/out", scratch + "/ck"
    for piece in _split(requests, "received_at", 3):
        piece.write.mode("append").parquet(src)
    rs.start_outcome_counts(stream_folder(spark, src, REQUESTS, 1), out, ck).awaitTermination()
    batch = outcome_counts(validate_requests(requests.dropDuplicates(["request_id"])))
    assert sorted(spark.read.parquet(out).collect()) == sorted(batch.collect())


def test_stream_conversion_draws_each_record_once(spark, medium, scratch):
    files = read_table(spark, medium, FILES)
    src, work = scratch + "/src", scratch + "/work"
    for i, piece in enumerate(_split(files, "path", 3)):
        piece.write.parquet(src + f"/p{i}")
    query = ws.start_convert(stream_folder(spark, src + "/*", FILES, 1), work, work + "/ck",
                             work + "/images", "file:/mnt/ecg-archive/")
    query.awaitTermination()
    status = {r.record: r.status for r in ws.read_status(spark, work).collect()}
    images = [os.path.join(d, f) for d, _, fs in os.walk(work + "/images") for f in fs]
    converted = sum(s == "converted" for s in status.values())
    # A record drawn before the archive's own image of it arrived ends as
    # 'skipped' but keeps the image drawn earlier.
    assert converted <= len(images) <= converted + sum(s == "skipped" for s in status.values())
    mtimes = {p: os.path.getmtime(p) for p in images}
    # A late copy of every header arrives; nothing is drawn again.
    files.where(F.col("path").endswith(".hea")).write.parquet(src + "/late")
    ws.start_convert(stream_folder(spark, src + "/*", FILES, 1), work, work + "/ck",
                     work + "/images", "file:/mnt/ecg-archive/").awaitTermination()
    assert {p: os.path.getmtime(p) for p in images} == mtimes
    assert {r.record: r.status for r in ws.read_status(spark, work).collect()} == status


def test_stopped_batch_keeps_its_images(spark, scratch, monkeypatch):
    src, work = scratch + "/src", scratch + "/work"
    archive_fixture.frame(spark).coalesce(1).write.parquet(src)     # one micro-batch

    def run():
        ws.start_convert(stream_folder(spark, src, FILES, 1), work, work + "/ck",
                         work + "/images", archive_fixture.ROOT).awaitTermination()

    def images():
        return {p: os.stat(p).st_mtime_ns for d, _, fs in os.walk(work + "/images")
                for p in (os.path.join(d, f) for f in fs) if p.endswith(".png")}

    def stop_after_drawing(df, path, batch_id):
        if path.endswith("/status"):
            df.collect()
            raise RuntimeError("stopped before the batch was reported")
        return write_batch(df, path, batch_id)

    write_batch = ws.write_batch
    monkeypatch.setattr(ws, "write_batch", stop_after_drawing)
    with pytest.raises(StreamingQueryException):
        run()
    drawn = images()
    assert drawn
    monkeypatch.undo()
    run()
    assert images() == drawn
    assert sum(r.status == "converted" for r in ws.read_status(spark, work).collect()) == len(drawn)


def test_dedupe_with_bounded_state(spark, medium, scratch):
    requests = read_table(spark, medium, REQUESTS)
    src, out, ck = scratch + "/src", scratch + "/out", scratch + "/ck"
    pieces = _split(requests, "received_at", 3)
    for piece in pieces:
        piece.write.mode("append").parquet(src)
    rs.start_dedupe(stream_folder(spark, src, REQUESTS, 1), out, ck, state_ttl="2 days").awaitTermination()
    # Copies of the first rows arrive much later; the watermark drops them.
    pieces[0].limit(30).write.mode("append").parquet(src)
    rs.start_dedupe(stream_folder(spark, src, REQUESTS, 1), out, ck, state_ttl="2 days").awaitTermination()
    result = spark.read.parquet(out)
    distinct = requests.select("request_id").distinct().count()
    assert result.count() == distinct
    assert result.select("request_id").distinct().count() == distinct


def test_scoring_and_counts_survive_restarts_with_late_copies(spark, medium, scratch):
    from pulsekit.operators.model import load_model
    from pulsekit.operators.requests import answer_requests
    from pulsekit.plans.training import ensure_risk_model

    model = load_model(ensure_risk_model(spark, medium))
    requests = read_table(spark, medium, REQUESTS)
    pieces = _split(requests, "received_at", 4)
    src = scratch + "/src"
    answers, answers_ck = scratch + "/answers", scratch + "/answers_ck"
    counts, counts_ck = scratch + "/counts", scratch + "/counts_ck"

    def run():
        stream = stream_folder(spark, src, REQUESTS, 1)
        rs.start_scoring(model, stream, answers, answers_ck).awaitTermination()
        stream = stream_folder(spark, src, REQUESTS, 1)
        rs.start_outcome_counts(stream, counts, counts_ck).awaitTermination()

    for piece in pieces[:2]:
        piece.write.mode("append").parquet(src)
    run()
    for piece in pieces[2:]:
        piece.write.mode("append").parquet(src)
    pieces[1].limit(40).write.mode("append").parquet(src)  # copies redelivered after the restart
    run()

    got = spark.read.parquet(answers).drop("batch_id")
    distinct = requests.dropDuplicates(["request_id"])
    assert got.count() == distinct.count() == got.select("request_id").distinct().count()
    batch = {r.request_id: (r.error, r.prediction, r.risk) for r in
             answer_requests(model, distinct.select("request_id", "body")).collect()}
    assert {r.request_id: (r.error, r.prediction, r.risk) for r in got.collect()} == batch
    want = outcome_counts(validate_requests(distinct))
    assert sorted(spark.read.parquet(counts).collect()) == sorted(want.collect())
