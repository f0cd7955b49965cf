"""Group spelling variants: rare words that are one edit from a much more frequent one.

Two words that differ by one inserted, deleted or replaced letter share their first half
or their last half.  Words are therefore dealt into lists by length and half, and each
list is kept sorted by the remaining letters.

In a sorted list, neighbours share prefixes.  The edit matrix of a searched word has one
row for each letter of a prefix, and only three cells of a row can hold less than two
edits.  A search goes down the prefixes, computes each shared row once and skips the
whole range of words whose prefix already needs two edits.  All words of a list are
searched together, row by row, with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.llm.words import LOWER, blocks, string_buffers
from pulsekit.runtime import ship_package

WIDE = 0xC3             # first byte of the letters from U+00C0 to U+00FF
TASK_WORDS = 500_000    # counts that a task holds before it adds them up
LIST_WORDS = 50_000     # words searched at once in a list
BLOCK_WORDS = 200_000   # words of lists that a task handles together


def latin_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z in lower case and where each text begins in them, then
    the first byte and the end of every unbroken run of Latin letters up to U+00FF."""
    raw, offsets = string_buffers(texts)
    data = LOWER[raw]
    # All letters from U+00C0 to U+00FF have two bytes, of which the first is WIDE.
    inside = (data >= 97) & (data <= 122) | (data == WIDE)
    inside[1:] |= data[:-1] == WIDE
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return data, offsets, np.flatnonzero(begins), np.flatnonzero(stops) + 1


def run_texts(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The runs as an Arrow column."""
    # What stands between two runs is a text of its own, and left out.
    edges = np.stack([start, end], axis=1).astype(np.int32).ravel()
    pieces = pa.StringArray.from_buffers(max(0, len(edges) - 1), pa.py_buffer(edges), pa.py_buffer(data))
    return pieces.take(pa.array(np.arange(0, len(edges), 2)))


def count_words(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """``word, n``: how often each word of at least ``least_length`` letters occurs in
    the column ``text``.  Words are unbroken runs of Latin letters up to U+00FF, with A-Z
    in lower case.  Null texts have none."""
    ship_package(docs.sparkSession)

    def count(batches):
        held, rows = [], 0
        for block in blocks(batches):
            data, _, start, end = latin_runs(block.column("text"))
            wide = np.zeros(len(data) + 1, np.int32)
            np.cumsum(data == WIDE, out=wide[1:])
            long = end - start - (wide[end] - wide[start]) >= least_length
            found = run_texts(data, start[long], end[long]).value_counts()
            held.append(pa.table({"word": found.field(0), "n": found.field(1)}))
            rows += len(found)
            if rows >= TASK_WORDS:
                held = [_added_up(held)]
                rows = held[0].num_rows
                if rows >= TASK_WORDS // 2:
                    yield from held[0].to_batches()
                    held, rows = [], 0
        if held:
            yield from _added_up(held).to_batches()

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _added_up(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])


def _cell(edits: np.ndarray, codes: np.ndarray, letter: np.ndarray, place: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Edits after matching ``letter`` with the searched word's letter at ``place``."""
    inside = (place >= 0) & (place < size)
    same = codes[np.where(inside, start + place, 0)] == letter
    return np.where(inside, edits + ~same, 2)


def search_lists(words: pa.Array, begin: np.ndarray, end: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words that are one edit apart, as places in ``words``.

    Word ``asks[i]`` is searched in its list, the places from ``begin[i]`` to ``end[i]``,
    which are distinct and sorted by code point."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le") + b"\0\0\0\0", np.uint32)
    size = pc.utf8_length(words).to_numpy().astype(np.int64)
    first = np.cumsum(size) - size
    # Letters that each word shares with the one before it.
    shared, open_ = np.zeros(len(words), np.int64), np.arange(1, len(words))
    depth = 0
    while len(open_):
        open_ = open_[(size[open_] > depth) & (size[open_ - 1] > depth)]
        open_ = open_[codes[first[open_] + depth] == codes[first[open_ - 1] + depth]]
        depth += 1
        shared[open_] = depth
    by_shared = np.argsort(shared, kind="stable")
    level = np.searchsorted(shared[by_shared], np.arange(depth + 2))

    # Ranges of words with a common prefix, and the three cells around the diagonal.
    who, low, high = asks, begin, end
    before, on, after = (np.full(len(asks), x) for x in (2, 0, 1))
    found, depth = [], 0
    while len(who):
        # The shortest word of a range is its prefix itself.
        whole = size[low] == depth
        off = size[who] - depth
        edits = np.select([off == -1, off == 0, off == 1], [before, on, after], 2)
        hit = whole & (edits == 1)
        found.append((who[hit], low[hit]))
        low = low + whole
        some = low < high
        who, low, high, before, on, after = (x[some] for x in (who, low, high, before, on, after))
        # Each further letter begins where a word shares no more than the prefix.
        turns = by_shared[level[depth]:level[depth + 1]] if depth + 1 < len(level) else by_shared[:0]
        left, right = np.searchsorted(turns, low, side="right"), np.searchsorted(turns, high)
        parts = right - left + 1
        row = np.repeat(np.arange(len(who)), parts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        padded = np.append(turns, 0)
        starts = np.where(step == 0, low[row], padded[np.maximum(left[row] + step - 1, 0)])
        ends = np.where(step == parts[row] - 1, high[row], padded[np.minimum(left[row] + step, len(turns))])
        who, low, high = who[row], starts, ends
        letter, place, length = codes[first[low] + depth], first[who], size[who]
        x, y, z = before[row], on[row], after[row]
        before = np.minimum(y + 1, _cell(x, codes, letter, depth - 1, place, length))
        on = np.minimum(np.minimum(z, before) + 1, _cell(y, codes, letter, depth, place, length))
        after = np.minimum(on + 1, _cell(z, codes, letter, depth + 1, place, length))
        after[depth + 2 > length] = 2
        on[depth + 1 > length] = 2
        alive = np.minimum(np.minimum(before, on), after) < 2
        who, low, high, before, on, after = (v[alive] for v in (who, low, high, before, on, after))
        depth += 1
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of words of ``word, n`` that differ by exactly
    one inserted, deleted or replaced letter, in both directions.  Words are distinct and
    have two letters at least."""
    ship_package(vocabulary.sparkSession)
    size = F.length("word")
    # A pair is found where `short` is the length of its shorter word.
    dealt = vocabulary.withColumn("short", F.explode(F.array(size, size - 1))).withColumn("half", F.expr("short div 2"))
    tail = F.col("short") - F.col("half")
    keys = ["short", "side", "common"]
    lists = dealt.select("word", "n", "short", (size > F.col("short")).alias("long"), F.xxhash64(F.substring("word", F.lit(1), F.col("half"))).alias("head"),
                         F.explode(F.array(
                             F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), F.col("half")).alias("common"),
                                      F.substring("word", F.col("half") + 1, size).alias("rest")),
                             F.struct(F.lit(1).alias("side"), F.substring("word", size - tail + 1, tail).alias("common"),
                                      F.substring("word", F.lit(1), size - tail).alias("rest")))).alias("of")).select("*", "of.*").drop("of")
    # Few lists are long.  Each task searches a part of their words in the whole list.
    long_lists = (lists.groupBy(*keys).count().where(F.col("count") > LIST_WORDS)
                  .select(*keys, F.ceil(F.col("count") / LIST_WORDS).alias("parts")))
    lists = (lists.join(F.broadcast(long_lists), keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
             .withColumn("asks", F.pmod(F.xxhash64("word"), "parts") == F.col("part")))

    def search(batches):
        held: pa.Table | None = None
        for batch in batches:
            held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
            if held.num_rows >= BLOCK_WORDS:
                starts = _list_starts(held)
                if starts[-1]:
                    yield from found(held.slice(0, starts[-1]), starts[:-1])
                    held = held.slice(starts[-1])
        if held:
            yield from found(held, _list_starts(held))

    def found(table: pa.Table, starts: np.ndarray):
        table = table.combine_chunks()
        ends = np.append(starts[1:], table.num_rows)
        several = np.repeat(ends - starts > 1, ends - starts)
        asks = np.flatnonzero(table["asks"].to_numpy() & several)
        own = np.searchsorted(starts, asks, side="right") - 1
        words, rest = table["word"].combine_chunks(), table["rest"].combine_chunks()
        long, head, side, n = (table[c].to_numpy() for c in ("long", "head", "side", "n"))
        for at in range(0, len(asks), LIST_WORDS):
            some = slice(at, at + LIST_WORDS)
            a, b = search_lists(rest, starts[own[some]], ends[own[some]], asks[some])
            # Longer pairs belong to another list; pairs with equal heads to the other side.
            keep = ~(long[a] & long[b]) & ((side[a] == 0) | (head[a] != head[b]))
            a, b = pa.array(a[keep]), b[keep]
            yield pa.RecordBatch.from_arrays([words.take(a), words.take(pa.array(b)), pa.array(n[b])], ["word", "near", "near_n"])

    return (lists.select(*keys, "part", "rest", "word", "n", "long", "head", "asks")
            .repartition(*keys, "part").sortWithinPartitions(*keys, "part", "rest")
            .mapInArrow(search, "word string, near string, near_n bigint"))


def _list_starts(table: pa.Table) -> np.ndarray:
    """Where the rows of a new list begin, in rows sorted by list."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for name in ("short", "side", "common", "part"):
        column = table[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def group_spellings(docs: DataFrame, *, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the column ``text`` with
    at least ``least_length`` letters and ``least_count`` occurrences ``n``.

    ``n_near`` counts the words one edit away.  The most frequent of them (of equals the
    first by code point) is the word's ``form`` if it is at least ``ratio`` times as
    frequent, else that is null.  ``root`` follows forms to the last one; it is the word
    itself where it has no form.  Null and empty texts add nothing, repeated rows count
    each, and other columns are ignored."""
    ensure_checkpoint_dir(docs.sparkSession)
    vocabulary = count_words(docs, least_length).where(F.col("n") >= least_count).checkpoint()
    nearest = (near_words(vocabulary).groupBy("word")
               .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")))
    most = -F.col("best.n")
    has_form = most >= ratio * F.col("n")
    table = vocabulary.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, most).alias("form_n")).checkpoint()
    # Frequencies grow along the forms, so there are no cycles; each turn doubles the steps.
    roots = table.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return table.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
