"""Render logged conversations as training texts, each conversation once.

Chat services often log a conversation again after every turn, so most logged
conversations are the beginning of a longer one.  Each turn gets a rolling hash of
everything up to it.  A conversation whose last hash occurs as an earlier turn's
hash elsewhere is a snapshot of a longer one and is left out; of equal
conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _turn_hash(salt: int) -> Column:
    # xxhash64 skips nulls; the flags keep a missing role apart from a missing text.
    return F.xxhash64(F.lit(salt), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies`` of the conversations that no longer one begins
    with; ``copies`` counts the equal ones.

    Turns go by ``turn``, those without a number last; turns with equal numbers
    go by content.  A turn that is logged twice in a conversation counts once.
    Turns without ``conv_id`` form one conversation."""
    narrow = turns.select("conv_id", "turn", _turn_hash(1).alias("a"), _turn_hash(2).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = (narrow.withColumn("n_turns", F.row_number().over(order))
          .withColumn("is_last", F.lead(F.lit(True)).over(order).isNull())
          # Each hash holds its position, so the running XOR depends on the order.
          .withColumn("prefix_a", F.bit_xor(F.xxhash64("n_turns", "a")).over(rolling))
          .withColumn("prefix_b", F.bit_xor(F.xxhash64("n_turns", "b")).over(rolling)))
    key = ["n_turns", "prefix_a", "prefix_b"]
    whole = at.where("is_last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    snapshots = at.where(~F.col("is_last")).select(*key).distinct()
    return whole.join(snapshots, key, "left_anti").select("conv_id", "n_turns", "copies")


def format_chats(turns: DataFrame, turn_start: str = "<|", role_end: str = "|>\n", turn_end: str = "\n") -> DataFrame:
    """``conv_id, n_turns, copies, text``: one training text for each maximal
    conversation, every turn as ``<|role|>``, a line break and its text.

    A missing role reads ``unknown`` and a missing text is empty.  ``<|`` inside a
    text or role becomes ``< |``, so that no text can pose as a turn.  Other columns
    are ignored.  A conversation becomes one string, so it must fit into a task."""
    safe = lambda c, missing: F.replace(F.coalesce(c, F.lit(missing)), F.lit(turn_start), F.lit(" ".join(turn_start)))
    ordered = F.array_sort(F.collect_set(F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", _turn_hash(1).alias("a"), _turn_hash(2).alias("b"), "role", "text")))
    render = lambda t: F.concat(F.lit(turn_start), safe(t.role, "unknown"), F.lit(role_end), safe(t.text, ""), F.lit(turn_end))
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    return (turns.select("conv_id", "turn", "role", "text")
            .join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
            .groupBy("conv_id", "n_turns", "copies")
            .agg(F.array_join(F.transform(ordered, render), "").alias("text")))
