"""Request jobs: parsing, validation, outcome counts and batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.values import SEX_NAMES
from pulsekit.operators import requests as ops
from pulsekit.operators import evaluation
from pulsekit.operators.dedupe import distinct_records
from pulsekit.operators.model import load_model
from pulsekit.plans.common import DISTINCT_RECORDS_SQL, distinct, records
from pulsekit.plans.training import ensure_risk_model
from pulsekit.sources.tables import REQUESTS, read_table


def distinct_requests(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per request id; redelivered rows are identical copies."""
    return distinct_records(read_table(spark, data_dir, REQUESTS), *cols, key="request_id")


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each body is a JSON object, and its sorted key names."""
    return ops.parse_request_bodies(distinct_requests(spark, data_dir, "body")).select(
        "request_id", "malformed", "keys")


# The DuckDB statements parse only valid bodies: ``j`` is the body when it is
# valid JSON, else null.  Of a repeated key only the last value is left in it.
_DISTINCT_REQUESTS_SQL = (
    "(SELECT request_id, CASE WHEN json_type(v) = 'OBJECT' AND len(json_keys(v)) > len(list_distinct(json_keys(v))) THEN "
    "(SELECT json_group_object(coalesce(key, ''), value) FROM (SELECT key, last(value ORDER BY id) AS value FROM json_each(v) GROUP BY key)) "
    "ELSE v END AS j FROM (SELECT DISTINCT ON (request_id) request_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS v "
    "FROM predict_requests))")
_OBJECT_SQL = "(j IS NOT NULL AND json_type(j) = 'OBJECT')"
PARSE_REQUEST_BODIES_SQL = (
    f"SELECT request_id, NOT coalesce({_OBJECT_SQL}, false) AS malformed, "
    f"CASE WHEN coalesce({_OBJECT_SQL}, false) THEN list_sort(json_keys(j)) END AS keys "
    f"FROM {_DISTINCT_REQUESTS_SQL}")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's validation outcome and coerced fields."""
    return ops.validate_requests(distinct_requests(spark, data_dir, "body")).select(
        "request_id", "status", "age", "sex", "height", "weight")


def _number_ok_sql(name: str, allow_nan: bool) -> str:
    t = f"json_type(j, '$.{name}')"
    text = f"(j ->> '$.{name}')"
    numeric = (f"({t} = 'VARCHAR' AND (regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
               + (f" OR {text} = 'NaN'" if allow_nan else "") + "))")
    return f"({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR {numeric})"


_AGE_SQL = "TRY_CAST(trunc(TRY_CAST(j ->> '$.age' AS DECIMAL(38,18))) AS BIGINT)"
_STATUS_SQL = (
    f"CASE WHEN NOT coalesce({_OBJECT_SQL}, false) THEN 'malformed_json' "
    "WHEN NOT (json_exists(j, '$.age') AND json_exists(j, '$.sex') AND json_exists(j, '$.height') "
    "AND json_exists(j, '$.weight')) THEN 'missing_field' "
    f"WHEN NOT ({_number_ok_sql('age', False)} AND {_AGE_SQL} IS NOT NULL AND json_type(j, '$.sex') = 'VARCHAR' "
    f"AND {_number_ok_sql('height', True)} AND {_number_ok_sql('weight', True)}) THEN 'bad_value' "
    "ELSE 'ok' END")
VALIDATE_REQUESTS_SQL = (
    "SELECT request_id, status, "
    "CASE WHEN status = 'ok' THEN " + _AGE_SQL + " END AS age, "
    "CASE WHEN status = 'ok' THEN j ->> '$.sex' END AS sex, "
    "CASE WHEN status = 'ok' THEN CAST(j ->> '$.height' AS DOUBLE) END AS height, "
    "CASE WHEN status = 'ok' THEN CAST(j ->> '$.weight' AS DOUBLE) END AS weight "
    f"FROM (SELECT *, {_STATUS_SQL} AS status FROM {_DISTINCT_REQUESTS_SQL})")


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per validation outcome."""
    return ops.outcome_counts(ops.validate_requests(distinct_requests(spark, data_dir, "body")))


REQUEST_OUTCOME_COUNTS_SQL = (f"SELECT status, count(*) AS requests FROM (SELECT {_STATUS_SQL} AS status "
                              f"FROM {_DISTINCT_REQUESTS_SQL}) GROUP BY status")


def unseen_request_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests per exact sex string, and whether the model's
    categories (the sex names present in the recordings) include it."""
    accepted = (ops.validate_requests(distinct_requests(spark, data_dir, "body"))
                .where(F.col("status") == "ok"))
    codes = [c for c in SEX_NAMES]
    known = (records(spark, data_dir).select("sex").where(F.col("sex").isin(codes)).distinct()
             .select(F.create_map(*[x for code, name in SEX_NAMES.items()
                                    for x in (F.lit(code), F.lit(name))])[F.col("sex")].alias("sex"))
             .withColumn("known", F.lit(True)))
    counts = accepted.groupBy("sex").agg(F.count(F.lit(1)).alias("requests"))
    return (counts.join(F.broadcast(known), "sex", "left")
            .select("sex", "requests", F.coalesce(F.col("known"), F.lit(False)).alias("known")))


UNSEEN_REQUEST_CATEGORIES_SQL = (
    f"SELECT sex, count(*) AS requests, sex IN (SELECT DISTINCT CASE sex WHEN 0 THEN 'Male' ELSE 'Female' END "
    f"FROM ecg_records WHERE sex IN (0, 1)) AS known FROM ({VALIDATE_REQUESTS_SQL}) WHERE status = 'ok' GROUP BY sex")


def score_request_batch(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        train_if_missing: bool = False) -> DataFrame:
    """Answer every stored request with the saved risk model, or with its
    rejection reason.  The model is loaded once; without a saved model the
    job fails, unless told to train one."""
    path = model_path or ensure_risk_model(spark, data_dir, train_if_missing)
    model = load_model(path)
    return ops.answer_requests(model, distinct_requests(spark, data_dir, "body"))


def explain_request_risks(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          train_if_missing: bool = False) -> DataFrame:
    """How much age, sex, height and weight each raise or lower the risk of every accepted
    request.  Fails without a saved model, unless told to train one."""
    model = load_model(model_path or ensure_risk_model(spark, data_dir, train_if_missing))
    return ops.explain_risks(model, ops.validate_requests(distinct_requests(spark, data_dir, "body")).where("status = 'ok'"))


def request_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calling workstation: distinct requests, redelivered copies, late
    arrivals (over an hour after sending), requests without a send time and
    the longest delay, for monitoring the scoring service's inputs."""
    return ops.delivery_report(read_table(spark, data_dir, REQUESTS))


REQUEST_DELIVERY_REPORT_SQL = (
    "WITH r AS (SELECT client, request_id, count(*) AS n, "
    "max(epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS delay, "
    "max(CASE WHEN sent_at IS NULL THEN 1 ELSE 0 END) AS no_sent "
    "FROM predict_requests GROUP BY client, request_id) "
    "SELECT client, count(*) AS requests, CAST(sum(n) - count(*) AS BIGINT) AS copies, "
    "CAST(count_if(delay > 3600) AS BIGINT) AS late_requests, "
    "CAST(count_if(no_sent = 1) AS BIGINT) AS missing_sent_at, "
    "CAST(max(delay) AS DOUBLE) AS max_delay_seconds FROM r GROUP BY client")


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the accepted requests' ages, heights and weights have moved from the
    recordings that the risk model learned from."""
    features = ("age", "height", "weight")
    accepted = ops.validate_requests(distinct_requests(spark, data_dir, "body")).where("status = 'ok'")
    return (evaluation.distribution_distance(distinct(spark, data_dir, *features), accepted, features)
            .toDF("feature", "records", "requests", "record_mean", "request_mean", "distance"))


REQUEST_DRIFT_REPORT_SQL = (
    f"WITH r AS (SELECT * FROM ({VALIDATE_REQUESTS_SQL}) WHERE status = 'ok'), "
    f"d AS {DISTINCT_RECORDS_SQL}, v AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, {side} AS old FROM {table}"
                         for f in ("age", "height", "weight") for table, side in (("d", 1), ("r", 0)))
    + "), u AS (SELECT feature, value, sum(old) AS o, sum(1 - old) AS n FROM v "
    "WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2), "
    "c AS (SELECT *, sum(o) OVER w / sum(o) OVER (PARTITION BY feature) - sum(n) OVER w / sum(n) OVER (PARTITION BY feature) "
    "AS gap FROM u WINDOW w AS (PARTITION BY feature ORDER BY value)) "
    "SELECT feature, CAST(sum(o) AS BIGINT) AS records, CAST(sum(n) AS BIGINT) AS requests, sum(value * o) / sum(o) AS record_mean, "
    "sum(value * n) / sum(n) AS request_mean, max(abs(gap)) AS distance FROM c GROUP BY feature")
