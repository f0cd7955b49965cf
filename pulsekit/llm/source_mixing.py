"""Choose how often each document enters a training mix, so that every source
reaches its target number of words.

A source's target divided by its size is the expected number of copies of each of
its documents.  The whole part is taken as it is; the rest is an inclusion
probability, and the cube method turns these probabilities into yes or no.  It
moves three documents' probabilities at a time in a direction that changes neither
the expected number of words nor that of documents, until one of them reaches 0 or
1.  Groups of documents are settled in parallel.  Each leaves a few undecided, which
form groups again until a source has only one.  Its last few documents land on the
choice that comes closest to the target.
"""

from __future__ import annotations

import random
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.runtime import ship_package

WEIGHTS = (3.0, 1.0, 2.0)
GROUP_DOCS = 2_000
LANDING_DOCS = 15      # undecided documents of a group; a source's last ones are tried in all combinations


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float = 1.5, max_copies: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, source_docs, target`` from documents' sizes.

    Sources in code-point order, null last, get the weights in turn and share
    ``total_share`` of all words.  No target exceeds ``max_copies`` times its
    source; what is cut goes to the others by weight.  That sets every target to
    ``min(limit, level * weight)`` with one level for all, found by adding up the
    sources in the order in which they reach their limits."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    # Windows over the aggregated table: one row per source.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy("fills_at", F.col("source").asc_nulls_last())
    until_here = filling.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.row_number().over(order) - 1
    return (by_source
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
            .withColumn("limit", max_copies * F.col("source_size"))
            .withColumn("fills_at", F.col("limit") / F.col("weight"))
            .withColumn("left", total_share * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("limit").over(until_here), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(until_here), F.lit(0.0)))
            # It rises with every source that fills up and falls with every other.
            .withColumn("level", F.max(F.col("left") / F.col("weight_left")).over(everything))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
            .select("source", "source_size", "source_docs", "target"))


def settle(sizes: list[int], chances: list[float], draw: random.Random, last: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1 while their sum and their sum weighted by
    size stay the same; at most ``LANDING_DOCS`` remain between.  With ``last`` these
    become the choice with the nearest number of words, and of such the one with the
    nearest number of documents."""
    out = list(chances)
    open_: list[int] = []
    for i, chance in enumerate(chances):
        if not 0.0 < chance < 1.0:
            continue
        open_.append(i)
        while len(open_) > LANDING_DOCS:
            moved = open_[-3:]
            a, b, c = (sizes[k] for k in moved)
            way = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
            up = min((1 - out[k]) / w if w > 0 else out[k] / -w for k, w in zip(moved, way, strict=True) if w)
            down = min(out[k] / w if w > 0 else (1 - out[k]) / -w for k, w in zip(moved, way, strict=True) if w)
            step = up if draw.random() * (up + down) < down else -down
            for k, w in zip(moved, way, strict=True):
                out[k] += step * w
                if out[k] < 1e-9 or out[k] > 1 - 1e-9:
                    out[k] = float(round(out[k]))
            open_ = [k for k in open_ if 0.0 < out[k] < 1.0]
    if last and open_:
        size, chance = np.array([sizes[k] for k in open_]), np.array([out[k] for k in open_])
        choices = np.arange(1 << len(open_))[:, None] >> np.arange(len(open_)) & 1
        words_off = np.round(np.abs(choices @ size - size @ chance), 6)
        best = np.lexsort((np.abs(choices.sum(axis=1) - chance.sum()), words_off))[0]
        for k, x in zip(open_, choices[best].tolist(), strict=True):
            out[k] = float(x)
        # A document may outweigh the others left; then some that were settled give way.
        sizes_, free = np.array(sizes), np.array([0.0 < chance < 1.0 for chance in chances])
        taken, missing = np.array(out), float(size @ chance - size @ choices[best])
        while True:
            left = np.where(free, np.abs(missing - np.where(taken > 0, -sizes_, sizes_)), np.inf)
            i = int(np.argmin(left))
            if left[i] > abs(missing) - 0.5:
                return taken.tolist()
            missing -= sizes_[i] if taken[i] == 0 else -sizes_[i]
            taken[i] = 1 - taken[i]
    return out


def _settle_groups(rows: DataFrame, keys: list[str], seed: int, last: bool) -> DataFrame:
    def group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("size", "ascending")])
        # Groups differ in their documents, so their first one tells their draws apart.
        draw = random.Random(f"{seed} {table['doc_id'][0].as_py()} {table.num_rows}")
        chances = settle(table["size"].to_pylist(), table["chance"].to_pylist(), draw, last)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))
    return rows.groupBy(*keys).applyInArrow(group, rows.schema)


def mix_sources(docs: DataFrame, *, total_share: float = 1.5, max_copies: int = 2,
                weights: tuple[float, ...] = WEIGHTS, seed: int = 0, group_docs: int = GROUP_DOCS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix
    takes each document.

    Needs the columns ``doc_id``, ``text`` and ``source`` and ignores others; null
    is a source of its own.  Documents without words are never taken.  Repeated
    rows count and are drawn each.  The same input gives the same result, however
    it is partitioned, except that rows equal in id and size may swap places."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    # Counted once: the targets and the draws both need the sizes, not the texts.
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sizes, total_share, float(max_copies), weights)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    near_whole = F.abs(expected - F.round(expected)) < 1e-9
    rows = (sizes.withColumnRenamed("source", "own_source")
            .join(targets, F.col("own_source").eqNullSafe(F.col("source"))).drop("own_source")
            .withColumn("whole", F.when(near_whole, F.round(expected)).otherwise(F.floor(expected)).cast("long"))
            .withColumn("chance", F.when(near_whole | (F.col("size") == 0), F.lit(0.0)).otherwise(expected - F.floor(expected)))
            .withColumn("part", F.lit(0).cast("bigint")))
    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    open_, settled, level = rows, [], 0
    while True:
        # Each level leaves LANDING_DOCS of group_docs documents, so a few are enough for any source.
        sizes_left = open_.where(undecided).groupBy("source").agg(F.ceil(F.count("*") / group_docs).alias("parts")).checkpoint()
        last = sizes_left.where("parts > 1").isEmpty()
        grouped = (open_.where(undecided).join(F.broadcast(sizes_left.withColumnRenamed("source", "own_source")), F.col("source").eqNullSafe(F.col("own_source")))
                   .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(level)), "parts")).select(rows.columns))
        settled.append(open_.where(~undecided))
        open_ = _settle_groups(grouped, ["source", "part"], seed + level, last).checkpoint()
        level += 1
        if last:
            break
    return reduce(DataFrame.unionByName, settled, open_).select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.col("whole") + F.col("chance").cast("long")).otherwise(0).cast("long").alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents themselves, each as often as the mix takes it.  Rows that are
    equal in id, source and size are taken equally often."""
    copies = (mix_sources(docs).groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies"))
              .where("copies > 0").toDF("mix_id", "mix_source", "mix_size", "copies"))
    same = (F.col("document.doc_id").eqNullSafe(F.col("mix_id")) & F.col("document.source").eqNullSafe(F.col("mix_source"))
            & (F.col("size") == F.col("mix_size")))
    return (docs.select(F.struct(*docs.columns).alias("document"), word_count(F.col("text")).alias("size"))
            .join(copies, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its words, its source's words and target, and the words that
    the mix takes from it, copies counted."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
