"""Streaming jobs over the raw tables.

Each job reads its table as a stream of arriving files, runs until every
available file is processed (``availableNow``), and returns the output table
it maintains.  Progress and state live in a checkpoint under the work root,
so running a job again resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.config import work_dir
from pulsekit.operators.model import load_model
from pulsekit.plans.training import ensure_risk_model
from pulsekit.plans.waveforms import ARCHIVE_ROOT
from pulsekit.sources.tables import FILES, REQUESTS, stream_table
from pulsekit.streaming import requests as rs
from pulsekit.streaming import waveforms as ws
from pulsekit.streaming.sinks import read_batches


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = work_dir(spark, data_dir, "streams", name)
    return f"{base}/output", f"{base}/checkpoint"


def dedupe_request_stream(spark: SparkSession, data_dir: str,
                          state_ttl: str | None = None) -> DataFrame:
    """Pass each request on once, dropping redelivered copies."""
    out, checkpoint = _paths(spark, data_dir, "dedupe_requests")
    query = rs.start_dedupe(stream_table(spark, data_dir, REQUESTS), out, checkpoint, state_ttl)
    query.awaitTermination()
    return spark.read.parquet(out).select("request_id", "client", "sent_at", "received_at", "body")


DEDUPE_REQUEST_STREAM_SQL = ("SELECT DISTINCT ON (request_id) request_id, client, sent_at, received_at, body "
                             "FROM predict_requests")


def stream_request_outcome_counts(spark: SparkSession, data_dir: str,
                                  state_ttl: str | None = None) -> DataFrame:
    """Running request counts per validation outcome."""
    out, checkpoint = _paths(spark, data_dir, "request_outcomes")
    query = rs.start_outcome_counts(stream_table(spark, data_dir, REQUESTS), out, checkpoint,
                                    state_ttl)
    query.awaitTermination()
    return spark.read.parquet(out).select("status", "requests")


def score_request_stream(spark: SparkSession, data_dir: str, state_ttl: str | None = None,
                         train_if_missing: bool = False) -> DataFrame:
    """Answer requests as they arrive with the saved risk model.  Fails when there is
    no model, unless told to train one."""
    out, checkpoint = _paths(spark, data_dir, "request_answers")
    model = load_model(ensure_risk_model(spark, data_dir, train_if_missing))
    query = rs.start_scoring(model, stream_table(spark, data_dir, REQUESTS), out, checkpoint,
                             state_ttl)
    query.awaitTermination()
    answers = read_batches(spark, out, "request_id bigint, error string, prediction int, "
                           "prediction_label string, probability double, risk double, "
                           "response string")
    return answers.select("request_id", "error", "prediction", "prediction_label",
                          "probability", "risk", "response")


def stream_waveform_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode waveform records as archive files arrive."""
    base = work_dir(spark, data_dir, "streams", "waveform_ingest")
    query = ws.start_ingest(stream_table(spark, data_dir, FILES), base, f"{base}/checkpoint")
    query.awaitTermination()
    return ws.read_decoded(spark, base)


def stream_convert_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert waveform records to images as archive files arrive."""
    base = work_dir(spark, data_dir, "streams", "convert_records")
    query = ws.start_convert(stream_table(spark, data_dir, FILES), base, f"{base}/checkpoint",
                             f"{base}/images", ARCHIVE_ROOT)
    query.awaitTermination()
    return ws.read_status(spark, base)
