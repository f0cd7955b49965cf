"""Scoring requests: parse, validate, count outcomes and answer them."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions import requests as rq
from pulsekit.operators.model import score

# The answer texts of the prediction service.
RISK_LABELS = {1: "Risiko CHF Terdeteksi", 0: "Risiko CHF Rendah"}


def parse_request_bodies(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``malformed`` (null, invalid JSON, or not an object) and ``keys``
    (sorted top-level names, each once; null when malformed)."""
    rq.accept_repeated_keys(requests)
    b = F.col(body)
    v = rq.parsed(b)
    good = rq.is_object(b, v)
    return requests.withColumn("malformed", ~good).withColumn(
        "keys", F.when(good, rq.object_keys(b)))


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Add ``status`` and, for accepted requests, the coerced ``age`` (bigint,
    truncated toward zero), ``sex`` (string as written), ``height`` and
    ``weight`` (doubles, NaN kept).

    Checks run in order and the first failure decides: ``malformed_json``
    (null, invalid JSON, not an object), ``missing_field`` (a required key is
    absent; names are exact), ``bad_value`` (a field is null or boolean, sex
    is not a string, or a number field is neither a JSON number nor a numeric
    string; height and weight also accept 'NaN'; an age beyond 64 bits is also
    a bad value).  Of a repeated key the last value counts.  Everything is native
    column expressions; the body is parsed once per row.
    """
    rq.accept_repeated_keys(requests)
    b = F.col(body)
    parsed = requests.withColumn("_v", rq.parsed(b))
    v = F.col("_v")
    good = rq.is_object(b, v)
    values = {name: rq.field(v, name) for name in rq.REQUIRED_FIELDS}
    present = F.lit(True)
    for name in rq.REQUIRED_FIELDS:
        present = present & values[name].isNotNull()
    age = rq.whole_value(values["age"])
    valid = (rq.is_number_like(values["age"], allow_nan=False) & age.isNotNull()
             & rq.is_string(values["sex"])
             & rq.is_number_like(values["height"], allow_nan=True)
             & rq.is_number_like(values["weight"], allow_nan=True))
    status = (F.when(~good, F.lit(rq.MALFORMED))
              .when(~present, F.lit(rq.MISSING))
              .when(~valid, F.lit(rq.BAD_VALUE))
              .otherwise(F.lit(rq.OK)))
    accepted = F.col("status") == F.lit(rq.OK)
    return (parsed.withColumn("status", status)
            .withColumn("age", F.when(accepted, age))
            .withColumn("sex", F.when(accepted, rq.field_text(values["sex"])))
            .withColumn("height", F.when(accepted, rq.number_value(values["height"])))
            .withColumn("weight", F.when(accepted, rq.number_value(values["weight"])))
            .drop("_v"))


def outcome_counts(validated: DataFrame, key: str = "request_id") -> DataFrame:
    """Requests per validation outcome (input: one row per request)."""
    return validated.groupBy("status").agg(F.count(F.lit(1)).alias("requests"))


def risk_label(prediction: str = "prediction"):
    """The answer text of a predicted class."""
    return (F.when(F.col(prediction) == 1, F.lit(RISK_LABELS[1]))
            .otherwise(F.lit(RISK_LABELS[0])))


def confidence(risk: str = "risk"):
    """The probability of the predicted class of a binary model, from the
    probability of class 1: never below 0.5."""
    return F.greatest(F.col(risk), F.lit(1.0) - F.col(risk))


def response_json(error: str = "error"):
    """The answer as JSON text: prediction, label and confidence, or the
    rejection reason alone."""
    return (F.when(F.col(error).isNull(),
                   F.to_json(F.struct("prediction", "prediction_label", "probability")))
            .otherwise(F.to_json(F.struct(error))))


def answer_requests(model: PipelineModel, requests: DataFrame, key: str = "request_id",
                    body: str = "body") -> DataFrame:
    """Answer each request with a prediction or the reason it was rejected.

    Stateless and row-wise, so the same function serves a table or a
    micro-batch of a stream.  Rejected rows still pass through the model
    (with null inputs) in the same pass, and their outputs are masked: one
    scan, no union.  ``probability`` is the predicted class's probability,
    ``risk`` the probability of class 1.
    """
    checked = validate_requests(requests.select(key, body), body)
    inputs = checked.select(
        key,
        F.when(F.col("status") != F.lit(rq.OK), F.col("status")).alias("error"),
        F.col("age").cast("double").alias("age"),
        F.col("sex").alias("sex_name"),
        "height", "weight", "status",
    )
    scored = score(model, inputs, keep=(key, "error"))
    ok = F.col("error").isNull()
    out = scored.select(
        key, "error",
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, risk_label()).alias("prediction_label"),
        F.when(ok, confidence()).alias("probability"),
        F.when(ok, F.col("risk")).alias("risk"),
    )
    return out.withColumn("response", response_json())


INPUTS = {"age": "age", "sex": "sex_name", "height": "height", "weight": "weight"}


def explain_risks(model: PipelineModel, accepted: DataFrame, key: str = "request_id") -> DataFrame:
    """``key, risk, base_risk`` and a share for each input of accepted requests: how much
    it raises or lowers the predicted risk (its Shapley value).

    The model scores each request with every subset of its inputs, the others missing.  An
    input's share is the change when it is added, averaged over all orders of adding them.
    A request's 16 rows stay in one task until they are one row again."""
    names = list(INPUTS)
    subsets = range(2 ** len(names))
    known = accepted.select(key, F.col("age").cast("double").alias("age"), F.col("sex").alias("sex_name"), "height", "weight")
    varied = known.withColumn("subset", F.explode(F.array(*map(F.lit, subsets))))
    for place, name in enumerate(INPUTS.values()):
        varied = varied.withColumn(name, F.when(F.col("subset").bitwiseAND(1 << place) > 0, F.col(name)))
    risks = (score(model, varied, keep=(key, "subset")).groupBy(key)
             .agg(*[F.max(F.when(F.col("subset") == s, F.col("risk"))).alias(f"with_{s}") for s in subsets]))

    def share(place: int):
        total = F.lit(0.0)
        for s in subsets:
            if not s >> place & 1:
                before = s.bit_count()
                orders = math.factorial(before) * math.factorial(len(names) - 1 - before) / math.factorial(len(names))
                total = total + orders * (F.col(f"with_{s | 1 << place}") - F.col(f"with_{s}"))
        return total
    return risks.select(key, F.col(f"with_{subsets[-1]}").alias("risk"), F.col("with_0").alias("base_risk"),
                        *[share(place).alias(f"{name}_share") for place, name in enumerate(names)])


def delivery_report(requests: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per client: distinct requests, redelivered copies, requests that
    arrived more than ``late_after_seconds`` after they were sent, requests
    without a send time, and the longest delay in seconds.

    The first aggregate is keyed by (client, request), so a client sending
    most requests is spread over many tasks; the second is partial on the
    map side."""
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1_000_000.0)
    per_request = (requests.groupBy("client", "request_id")
                   .agg(F.count(F.lit(1)).alias("rows"), F.max(delay).alias("delay"),
                        F.max(F.col("sent_at").isNull().cast("int")).alias("no_sent")))
    return per_request.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("copies"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_requests"),
        F.count_if(F.col("no_sent") == 1).alias("missing_sent_at"),
        F.max("delay").alias("max_delay_seconds"),
    )
