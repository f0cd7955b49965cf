"""Generated request bodies: Spark validation agrees with the plain-Python
reading of the rules (see test_requests)."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsekit.operators.requests import validate_requests

from test_requests import _python_status

NUMBER_TEXT = st.from_regex(r"\A[+-]?[0-9]{1,3}(\.[0-9]{1,2})?([eE][+-]?[0-9])?\Z")
VALUES = st.one_of(
    st.none(), st.booleans(), st.integers(-200, 400),
    st.floats(-200, 400, allow_nan=False, allow_infinity=False),
    NUMBER_TEXT, st.sampled_from(["NaN", "tall", "", " 65", "Male", "Female", " Female ", "Männlich"]),
    st.lists(st.integers(0, 3), max_size=2),
)
KEYS = st.sampled_from(["age", "sex", "height", "weight", "Age", "note", "extra"])


@st.composite
def bodies(draw):
    kind = draw(st.integers(0, 9))
    if kind == 0:
        return draw(st.sampled_from([None, "", "null", "5", "[1]", '"x"', "{'age': 1}", '{"age":65,']))
    obj = draw(st.dictionaries(KEYS, VALUES, max_size=6))
    if kind > 2:
        for key in ("age", "sex", "height", "weight"):
            obj.setdefault(key, draw(VALUES))
    spaced = draw(st.booleans())
    text = json.dumps(obj, separators=(", ", ": ") if spaced else (",", ":"), ensure_ascii=draw(st.booleans()))
    return draw(st.sampled_from(["", " ", "\n", "\t "])) + text + draw(st.sampled_from(["", " ", "\n", "\r\n"]))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bodies(), min_size=50, max_size=120))
def test_generated_bodies(spark, generated):
    frame = spark.createDataFrame(list(enumerate(generated)), "request_id bigint, body string")
    got = {r.request_id: r for r in validate_requests(frame).collect()}
    for rid, body in enumerate(generated):
        status, values = _python_status(body)
        row = got[rid]
        assert row.status == status, body
        if values:
            age, sex, height, weight = values
            assert (row.age, row.sex) == (age, sex), body
            assert row.height == height or (height != height and row.height != row.height)
            assert row.weight == weight or (weight != weight and row.weight != row.weight)
