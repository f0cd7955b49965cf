"""Connected components of small random graphs."""

import random

from pyspark.sql import functions as F

from pulsekit.llm import components


def test_small_graphs_are_not_shuffled(spark):
    draw = random.Random(3)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)]
    root = list(range(300))
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(edges, "a bigint, b bigint")
    expected = {x: root[x] for a, b in edges if a != b for x in (a, b)}
    assert {r["node"]: r["component"] for r in components.connected_components(frame).collect()} == expected
    linked = frame.where("a <> b").checkpoint().coalesce(1)
    plan = components._relink(linked, F.lit(True), keep_own=True, small=True)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
