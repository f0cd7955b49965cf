from pyspark.sql import functions as F

from pulsekit.operators.requests import parse_request_bodies, validate_requests

# Made-up request bodies covering each outcome.
BODIES = [
    ('{"age":65,"sex":"Male","height":170,"weight":85}', "ok", 65, "Male", 170.0, 85.0),
    ('{"age":65,', "malformed_json", None, None, None, None),
    ("5", "malformed_json", None, None, None, None),
    ("null", "malformed_json", None, None, None, None),
    ("[1]", "malformed_json", None, None, None, None),
    ("{'age': 60}", "malformed_json", None, None, None, None),
    ("not json", "malformed_json", None, None, None, None),
    (None, "malformed_json", None, None, None, None),
    ("{}", "missing_field", None, None, None, None),
    ('{"age":65,"sex":"Male","height":170}', "missing_field", None, None, None, None),
    ('{"Age":65,"sex":"Male","height":170,"weight":85}', "missing_field", None, None, None, None),
    ('{"age":null,"sex":"Male","height":170,"weight":85}', "bad_value", None, None, None, None),
    ('{"age":65,"sex":"Male","height":"tall","weight":85}', "bad_value", None, None, None, None),
    ('{"age":true,"sex":"Male","height":170,"weight":85}', "bad_value", None, None, None, None),
    ('{"age":65,"sex":5,"height":170,"weight":85}', "bad_value", None, None, None, None),
    ('{"age":"NaN","sex":"Male","height":170,"weight":85}', "bad_value", None, None, None, None),
    ('{"age":65,"sex":"Male","height":"","weight":85}', "bad_value", None, None, None, None),
    ('{"age":65.7,"sex":" Female ","height":"170.5","weight":85,"extra":1}', "ok", 65, " Female ", 170.5, 85.0),
    ('{"age":"65.7","sex":"M\\u00e4nnlich","height":170,"weight":"NaN"}', "ok", 65, "Männlich", 170.0, float("nan")),
    ('{"age":-5.5,"sex":"Other","height":1.7e2,"weight":-1}', "ok", -5, "Other", 170.0, -1.0),
    ('{"weight":85,"height":170,"sex":"Female","age":"65"}', "ok", 65, "Female", 170.0, 85.0),
    ('{"age":65,"sex":"Male","height":170,"weight":85}\n', "ok", 65, "Male", 170.0, 85.0),
    ('\t{"age":65,"sex":"Male","height":170,"weight":85} \r\n', "ok", 65, "Male", 170.0, 85.0),
    ('{"age":1,"sex":"Male","height":170,"weight":85,"age":"65"}', "ok", 65, "Male", 170.0, 85.0),
    ('{"age":65,"sex":"Male","height":170,"weight":85,"age":null}', "bad_value", None, None, None, None),
    ('{"age":65,"sex":"Male","height":170,"weight":85,"x":{"a":1,"a":2}}', "ok", 65, "Male", 170.0, 85.0),
    ('{"age":3000000000,"sex":"Male","height":170,"weight":85}', "ok", 3_000_000_000, "Male", 170.0, 85.0),
    ('{"age":9007199254740993,"sex":"Male","height":170,"weight":85}', "ok", 9007199254740993, "Male", 170.0, 85.0),
    ('{"age":"-9007199254740993.9","sex":"Male","height":170,"weight":85}', "ok", -9007199254740993, "Male", 170.0, 85.0),
    ('{"age":"9223372036854775807","sex":"Male","height":170,"weight":85}', "ok", 2 ** 63 - 1, "Male", 170.0, 85.0),
    ('{"age":9223372036854775808,"sex":"Male","height":170,"weight":85}', "bad_value", None, None, None, None),
    ('{"age":"1e30","sex":"Male","height":170,"weight":85}', "bad_value", None, None, None, None),
    ('{"age":6.5e1,"sex":"Male","height":170,"weight":85}', "ok", 65, "Male", 170.0, 85.0),
    ('{"age":65,"sex":"Male","height":170,"weight":85} x', "malformed_json", None, None, None, None),
]


def _frame(spark):
    return spark.createDataFrame([(i, b[0]) for i, b in enumerate(BODIES)], "request_id bigint, body string")


def test_validation_outcomes_and_coercion(spark):
    got = {r.request_id: r for r in validate_requests(_frame(spark)).collect()}
    for i, (_body, status, age, sex, height, weight) in enumerate(BODIES):
        row = got[i]
        assert row.status == status, BODIES[i][0]
        assert row.age == age and row.sex == sex
        if height is not None:
            assert row.height == height
            assert (row.weight == weight) or (weight != weight and row.weight != row.weight)
        else:
            assert row.height is None and row.weight is None


def test_parsed_keys_are_sorted_and_null_when_malformed(spark):
    df = spark.createDataFrame([(1, '{"b":1,"a":2,"É":3,"b":4}'), (2, "[1]"), (3, "{}")],
                               "request_id bigint, body string")
    got = {r.request_id: (r.malformed, r["keys"]) for r in parse_request_bodies(df).collect()}
    assert got == {1: (False, ["a", "b", "É"]), 2: (True, None), 3: (False, [])}


def test_batch_and_stream_answer_unusual_requests_alike(spark, small, scratch):
    from pulsekit.operators.model import load_model
    from pulsekit.operators.requests import answer_requests
    from pulsekit.plans.training import ensure_risk_model
    from pulsekit.sources.tables import REQUESTS, REQUEST_SCHEMA, stream_folder
    from pulsekit.streaming.requests import start_outcome_counts, start_scoring
    model = load_model(ensure_risk_model(spark, small, True))
    frame = _frame(spark).selectExpr("request_id", "'host' AS client", "timestamp '2024-01-01' AS sent_at",
                                     "timestamp '2024-01-01' AS received_at", "body").to(REQUEST_SCHEMA)
    frame.write.parquet(scratch + "/in")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    start_scoring(model, stream_folder(spark, scratch + "/in", REQUESTS), scratch + "/out", scratch + "/log").awaitTermination()
    start_outcome_counts(stream_folder(spark, scratch + "/in", REQUESTS), scratch + "/counts", scratch + "/log2").awaitTermination()
    stream = {r.request_id: r for r in spark.read.parquet(scratch + "/out").drop("batch").collect()}
    batch = {r.request_id: r for r in answer_requests(model, frame).collect()}
    errors = {i: None if b[1] == "ok" else b[1] for i, b in enumerate(BODIES)}
    assert {i: r.error for i, r in batch.items()} == {i: r.error for i, r in stream.items()} == errors
    assert {i: r.response for i, r in batch.items()} == {i: r.response for i, r in stream.items()}
    counts = {r.status: r.requests for r in spark.read.parquet(scratch + "/counts").collect()}
    assert counts["ok"] == sum(e is None for e in errors.values())


def test_sql_statements_read_unusual_requests_alike(spark, scratch):
    import duckdb
    from duck_sql import rows
    from pulsekit.plans.requests import PARSE_REQUEST_BODIES_SQL, VALIDATE_REQUESTS_SQL
    con = duckdb.connect()
    con.execute("CREATE TABLE predict_requests (request_id BIGINT, body VARCHAR)")
    con.executemany("INSERT INTO predict_requests VALUES (?, ?)", [(i, b[0]) for i, b in enumerate(BODIES)])
    got = validate_requests(_frame(spark)).select("request_id", "status", "age", "sex", "height", "weight")
    assert rows(got.collect()) == rows(con.execute(VALIDATE_REQUESTS_SQL).fetchall())
    parsed = parse_request_bodies(_frame(spark)).select("request_id", "malformed", "keys")
    assert rows(parsed.collect()) == rows(con.execute(PARSE_REQUEST_BODIES_SQL).fetchall())


def test_every_request_gets_exactly_one_answer(spark, medium):
    from pulsekit.plans.requests import score_request_batch
    out = score_request_batch(spark, medium, train_if_missing=True)
    assert out.count() == out.select("request_id").distinct().count()
    ok = out.where(F.col("error").isNull())
    assert ok.where((F.col("probability") < 0.5) | F.col("prediction").isNull()).count() == 0
    labels = {r[0] for r in ok.select("prediction_label").distinct().collect()}
    assert labels <= {"Risiko CHF Terdeteksi", "Risiko CHF Rendah"}
    bad = out.where(F.col("error").isNotNull())
    assert bad.where(F.col("prediction").isNotNull() | ~F.col("response").startswith('{"error":')).count() == 0


def _python_status(body):
    """The validation rules read with Python's strict JSON parser."""
    import json
    import math
    import re
    numeric = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")

    def reject(_constant):
        raise ValueError("not JSON")

    if body is None:
        return ("malformed_json", None)
    try:
        obj = json.loads(body, parse_constant=reject)
    except ValueError:
        return ("malformed_json", None)
    if not isinstance(obj, dict):
        return ("malformed_json", None)
    if any(k not in obj for k in ("age", "sex", "height", "weight")):
        return ("missing_field", None)

    def number(v, allow_nan):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str) and (numeric.fullmatch(v) or (allow_nan and v == "NaN")):
            return float(v)
        return None

    age = number(obj["age"], False)
    height, weight = number(obj["height"], True), number(obj["weight"], True)
    if age is None or height is None or weight is None or not isinstance(obj["sex"], str) \
            or not math.isfinite(age) or abs(age) >= 2 ** 63:
        return ("bad_value", None)
    return ("ok", (int(age), obj["sex"], height, weight))


def test_validation_matches_plain_python_on_real_requests(spark, odd):
    from pulsekit.plans.requests import distinct_requests
    frame = distinct_requests(spark, odd, "body")
    bodies = dict(frame.collect())
    got = {r.request_id: r for r in validate_requests(frame).collect()}
    for rid, body in bodies.items():
        status, values = _python_status(body)
        row = got[rid]
        assert row.status == status, body
        if values:
            age, sex, height, weight = values
            assert (row.age, row.sex) == (age, sex)
            assert row.height == height or (height != height and row.height != row.height)
            assert row.weight == weight or (weight != weight and row.weight != row.weight)
