"""Link texts whose sets of word shingles are nearly equal, without missing any.

Two sets of similar size with Jaccard similarity ``t`` differ in a limited number
``h`` of elements.  All possible shingles are dealt into segments by their hash, so
the elements in which two linked sets differ lie in at most ``h`` segments and the
sets agree in all others.  Each set is indexed by the signatures of ``h + 1`` of its
segments, and linked sets share at least one of them, as long as both choose by an
order that depends on the signatures alone.  Which order that is is a matter of cost:
signatures that many sets have, such as those of a notice below thousands of texts, are
counted first and come last, and large segments come before small ones.  Sets so small
that they may differ in one element only use a single segment and its one-deletion
neighbourhood instead.

Sets that share a signature are candidates.  Each set also has a bitmap in which every
element flips one bit.  Bitmaps of two sets differ in no more bits than the sets differ in
elements, which rules out most candidates; the sets of the others are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.llm.components import connected_components
from pulsekit.llm.words import U64, blocks, list_array, mix, split_words
from pulsekit.operators.joins import bounded_broadcast
from pulsekit.runtime import ship_package

BAND_WIDTH = 1.6       # largest size in a band, by its smallest
SPARE_SEGMENTS = 2.5   # segments, by those that are indexed
COUNTED = 4_000_000    # signatures that a task counts at once
FREQUENT = 8           # sets from which on a task reports a signature
MOST_FREQUENT = 1_000_000   # signatures whose frequency is known when segments are chosen
GROUP_SETS = 10_000    # sets of a large group that a task compares with the whole group
SHINGLE_CODES = mix(np.arange(1, 65, dtype=np.uint64)) | U64(1)
LEADER_TURNS = 2       # times that large groups are compared with further leaders
LED_SETS = 16          # sets with a signature from which on that is worth it


class SizeBands:
    """Segment numbers by set size.  Band ``i`` is for pairs whose larger set has
    ``low[i]`` to ``low[i + 1] - 1`` elements; they differ in ``differ[i]`` at most."""

    def __init__(self, percent: int):
        low = [1]
        while low[-1] < 2 ** 31:
            low.append(max(low[-1] + 1, int(low[-1] * BAND_WIDTH)))
        self.low = np.array(low)
        self.smallest = -(-self.low * percent // 100)
        self.differ = 2 * (self.low[1:] - 1) * (100 - percent) // (100 + percent)
        self.segments = np.ceil((self.differ + 1) * SPARE_SEGMENTS).astype(np.int64)


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every text's distinct shingles, sorted.  A text with fewer
    words is one shingle; one without words has none."""
    words = split_words(texts)
    hashes, counts = words.hashes, np.diff(words.first)
    codes = SHINGLE_CODES[:words_each]
    long = np.flatnonzero(np.repeat(counts - words_each, counts) >= 0)
    long = long[long - words.first[words.rows[long]] <= counts[words.rows[long]] - words_each]
    whole = sum(hashes[long + k] * codes[k] for k in range(words_each)) if len(long) else np.zeros(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < words_each))
    part = np.array([np.sum(np.append(hashes[words.first[r]:words.first[r + 1]], U64(1)) * codes[:counts[r] + 1])
                     for r in short.tolist()], np.uint64)
    rows = np.concatenate([words.rows[long], short])
    found = mix(np.concatenate([whole, part]).astype(np.uint64))
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
    return rows[new], found[new]


def _bitmaps(rows: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """For each row's set 1,024 bits, in 16 numbers, of which every element flips one.
    Shingles are sorted, so those of one number are neighbours."""
    number = rows * 16 + (shingles >> U64(60)).astype(np.int64)
    first = np.flatnonzero(np.diff(number, prepend=-1))
    out = np.zeros(n * 16, np.uint64)
    if len(first):
        out[number[first]] = np.bitwise_xor.reduceat(U64(1) << (shingles >> U64(54) & U64(63)), first)
    return out.view(np.int64)


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2 ... values, modulo 2 ** 64."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=out[1:])
    return out


def _digests(rows: np.ndarray, shingles: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each row's set and a 64-bit digest of its elements."""
    first = np.searchsorted(rows, np.arange(n + 1))
    sums = _running(mix(shingles + U64(7)))
    sizes = np.diff(first)
    return sizes, mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def _segments(rows: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, bands: SizeBands):
    """For each band in which a set can have partners: the band of every row, which rows
    have a single segment there, and row, signature and size of all other segments."""
    own, step = np.searchsorted(bands.low, sizes, side="right") - 1, 0
    while True:
        band = np.minimum(own + step, len(bands.differ) - 1)
        member = (sizes > 0) & (sizes >= bands.smallest[band]) & (own + step == band)
        if not member.any():
            return
        single, several = member & (bands.differ[band] == 1), member & (bands.differ[band] > 1)
        used = several[rows]
        r, s = rows[used], shingles[used]
        # All segments of all rows in one numbering.
        offset = np.concatenate([[0], np.cumsum(np.where(several, bands.segments[band], 0))])
        place = offset[r] + (s % bands.segments[band[r]].astype(np.uint64)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        ends = np.searchsorted(place[order], np.arange(offset[-1] + 1))
        sums = _running(mix(s[order] + U64(11)))
        row = np.repeat(np.arange(len(sizes)), np.diff(offset))
        number = np.arange(offset[-1]) - offset[row]
        value = mix(sums[ends[1:]] - sums[ends[:-1]] + mix((number * 4096 + band[row]).astype(np.uint64)))
        yield band, single, row, value, np.diff(ends)
        step += 1


def signatures(rows: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, bands: SizeBands,
               frequent: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.int64))) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of the signatures of every set, for each band in which it can have
    partners.  ``frequent`` holds sorted signatures to avoid, and how frequent they are."""
    out_rows, out_values = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    known, counts = np.append(frequent[0], U64(0)), np.append(frequent[1], 0)
    for band, single, row, value, content in _segments(rows, shingles, sizes, bands):
        at = np.searchsorted(frequent[0], value)
        often = np.where(known[at] == value, counts[at], 0)
        # Rare ones first, then the largest; equal ones in an order that only depends on the signature.
        rank = np.lexsort((value, -content, often, row))
        place = np.arange(len(rank)) - np.searchsorted(row, row)
        keep = rank[place <= bands.differ[band[row]]]
        out_rows.append(row[keep])
        out_values.append(value[keep])
        # One-deletion neighbourhood: the whole set, and the set without each element.
        used = single[rows]
        r, s = rows[used], mix(shingles[used] + U64(13))
        total = np.zeros(len(sizes), np.uint64)
        np.add.at(total, r, s)
        alone = np.flatnonzero(single)
        out_rows += [alone, r]
        out_values += [mix(total[alone] + band[alone].astype(np.uint64)), mix(total[r] - s + band[r].astype(np.uint64))]
    return np.concatenate(out_rows), np.concatenate(out_values)


def _shared(batches):
    """Keep the rows of signatures that several sets have.  Rows come sorted by
    signature and node; the first node of a signature leads it.  Only the leader is
    carried from batch to batch, so a signature may have any number of rows."""
    sig, leader, last, told = None, None, None, False
    for batch in batches:
        s, n = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(s):
            continue
        new = np.ones(len(s), bool)
        new[1:] = s[1:] != s[:-1]
        new[0] = s[0] != sig
        start = np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))
        lead = n[start]
        if not new[0]:
            lead[:np.argmax(new) if new.any() else len(s)] = leader
        fresh = np.ones(len(s), bool)
        fresh[1:] = n[1:] != n[:-1]
        fresh[0] = n[0] != last or new[0]
        member = (n != lead) & (fresh | new)
        heads = np.unique(start[member])
        if told and not new[0]:
            heads = heads[heads > 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([s[member], s[heads]])), pa.array(np.concatenate([n[member], lead[heads]])),
             pa.array(np.concatenate([lead[member], lead[heads]]))], ["signature", "node", "leader"])
        tail = start == start[-1]
        told = bool(member[tail].any()) or (told and not new[start[-1]])
        sig, leader, last = s[-1], lead[-1], n[-1]


def frequent_signatures(texts: DataFrame, bands: SizeBands, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted signatures that many sets of the column ``text`` have, and how many.  Tasks
    count all signatures and report those of at least ``FREQUENT`` sets; of these, at most
    ``MOST_FREQUENT`` are returned.  This only makes the join cheaper: with any other
    choice it finds the same links."""
    def count(batches):
        def passed_on():
            values, sets = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            often = sets >= FREQUENT
            return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(sets[often])], ["signature", "sets"])
        held, total, seen = [], 0, set()
        for block in blocks(batches):
            rows, shingles, sizes, _ = _new_sets(block, words_each, seen)
            for _, _, _, value, _ in _segments(rows, shingles, sizes, bands):
                held.append(value)
                total += len(value)
            if total >= COUNTED:
                yield passed_on()
                held, total = [], 0
        yield passed_on()

    found = (texts.select("text").mapInArrow(count, "signature bigint, sets bigint").groupBy("signature").agg(F.sum("sets").alias("sets"))
             .withColumn("level", F.floor(F.log2("sets"))).checkpoint())
    least, total = 64, 0
    for level, signatures_there in found.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += signatures_there
        if total > MOST_FREQUENT:
            break
        least = level
    table = found.where(F.col("level") >= least).select("signature", "sets").toArrow()
    values, sets = table["signature"].to_numpy().view(np.uint64), table["sets"].to_numpy()
    order = np.argsort(values)
    return values[order], sets[order]


def _new_sets(block: pa.RecordBatch, words_each: int, seen: set[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, shingles, set sizes and nodes of a block.  Sets that the task has ``seen``
    have size 0."""
    rows, shingles = shingle_sets(block.column("text"), words_each)
    sizes, nodes = _digests(rows, shingles, block.num_rows)
    new = np.array([not (x in seen or seen.add(x)) for x in nodes.tolist()], bool)
    return rows, shingles, np.where(new, sizes, 0), nodes


def link_similar_texts(docs: DataFrame, *, percent: int = 85, words_each: int = 4,
                       broadcast_rows: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """Classes of equal sets, and links between the classes.

    Returns ``doc_id, text_hash, n_shingles, node``, where documents with equal sets share
    a ``node`` (null for a text without words), and ``node, component``: for linked
    nodes the smallest node that links reach.  Two sets link when they have at least
    ``percent`` of their union in common.

    First every set is compared with the leader of each signature that it shares.
    Where many sets share a signature and some are still apart, they are compared with
    other leaders, a different one for each signature.  These links join large groups of
    near copies; only sets that share a signature and are apart even then are compared
    with each other."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    bands = SizeBands(percent)
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def digest(batches):
        for block in blocks(batches):
            rows, shingles = shingle_sets(block.column("text"), words_each)
            sizes, nodes = _digests(rows, shingles, block.num_rows)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, mask=sizes == 0),
                 list_array(_bitmaps(rows, shingles, block.num_rows), np.full(block.num_rows, 16), pa.int64())],
                ["doc_id", "text_hash", "n_shingles", "node", "bitmap"])

    def index(batches):
        seen: set[int] = set()      # equal texts are indexed once in each task
        for block in blocks(batches):
            rows, shingles, sizes, nodes = _new_sets(block, words_each, seen)
            rows, values = signatures(rows, shingles, sizes, bands, frequent.value)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(nodes[rows])], ["signature", "node"])

    def sets_of(batches):
        for block in blocks(batches):
            rows, shingles = shingle_sets(block.column("text"), words_each)
            sizes, nodes = _digests(rows, shingles, block.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), list_array(shingles.view(np.int64), sizes, pa.int64())],
                                             ["node", "shingles"])

    classes = (texts.withColumn("text_hash", text_hash())
               .mapInArrow(digest, f"doc_id {id_type}, text_hash bigint, n_shingles bigint, node bigint, bitmap array<bigint>").checkpoint())
    frequent = spark.sparkContext.broadcast(frequent_signatures(texts, bands, words_each))
    shared = (texts.mapInArrow(index, "signature bigint, node bigint")
              .repartition("signature").sortWithinPartitions("signature", "node")
              .mapInArrow(_shared, "signature bigint, node bigint, leader bigint").checkpoint())

    candidates = shared.select("node").distinct()
    known = (classes.join(candidates, "node", "left_semi").groupBy("node", F.col("n_shingles").alias("size"), "bitmap")
             .agg(F.min("doc_id").alias("doc_id")).checkpoint())
    apart_bits = sum((F.bit_count(F.col("bitmap_a")[i].bitwiseXOR(F.col("bitmap_b")[i])) for i in range(16)), F.lit(0))
    likely_similar = (100 + percent) * apart_bits <= (100 - percent) * (F.col("size_a") + F.col("size_b"))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` whose sets are similar enough."""
        likely = (pairs.join(known.toDF("a", "size_a", "bitmap_a", "id_a"), "a").join(known.toDF("b", "size_b", "bitmap_b", "id_b"), "b")
                  .where(likely_similar).select("a", "b", "id_a", "id_b").checkpoint())
        ends = likely.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("id_a").alias("doc_id")),
                                               F.struct(F.col("b").alias("node"), F.col("id_b").alias("doc_id")))).alias("end")).select("end.*").distinct()
        # No join finds texts without an id, so all of these are read.
        chosen = (texts.join(bounded_broadcast(ends.select("doc_id").distinct(), broadcast_rows), "doc_id", "left_semi")
                  .unionByName(texts.where("doc_id IS NULL")))
        sets = (chosen.select("text").mapInArrow(sets_of, "node bigint, shingles array<bigint>")
                .join(bounded_broadcast(ends.select("node"), broadcast_rows), "node", "left_semi").dropDuplicates(["node"]).checkpoint())
        common = F.size(F.array_intersect("set_a", "set_b"))
        return (likely.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
                .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common))
                .select("a", "b").checkpoint())

    fits = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    links = linked(shared.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct())
    components = connected_components(links).checkpoint()

    def still_apart() -> tuple[DataFrame, DataFrame]:
        """``signature, node, component``, and the signatures whose sets aren't all linked yet."""
        member = shared.select("signature", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = (member.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n"))
                 .where("x <> y").select("signature", "n"))
        return member, apart

    for turn in range(LEADER_TURNS):
        member, apart = still_apart()
        large = member.join(apart.where(F.col("n") > LED_SETS), "signature").checkpoint()
        leaders = (large.groupBy("signature").agg(F.min(F.struct(F.xxhash64("signature", "node", F.lit(turn)).alias("place"), "node", "component")).alias("first"))
                   .select("signature", F.col("first.node").alias("leader"), F.col("first.component").alias("led")))
        more = linked(large.join(leaders, "signature").where("component <> led")
                      .select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct())
        if more.isEmpty():
            break
        links = links.unionByName(more)
        components = connected_components(links).checkpoint()

    member, apart = still_apart()
    apart = apart.select("signature", F.ceil(F.col("n") / GROUP_SETS).alias("parts"))
    member = (member.join(apart, "signature").join(known, "node")
              .select("signature", "parts", "node", "component", "size", "bitmap").checkpoint())
    # The join itself drops unlikely pairs, and deals the sets of a large group out to several tasks.
    one = member.withColumn("parts", F.pmod(F.xxhash64("node"), "parts"))
    other = member.withColumn("parts", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    pairs = (one.toDF("signature", "part", "a", "component_a", "size_a", "bitmap_a")
             .join(other.toDF("signature", "part", "b", "component_b", "size_b", "bitmap_b"), ["signature", "part"])
             .where((F.col("component_a") < F.col("component_b")) & fits & likely_similar)
             .select("a", "b").distinct())
    more = linked(pairs)
    if not more.isEmpty():
        components = connected_components(links.unionByName(more)).checkpoint()
    return classes.drop("bitmap"), components


def text_hash() -> Column:
    """A hash of the column ``text`` that tells rows with the same id apart."""
    return F.xxhash64("text")


def _first_of_each(classes: DataFrame, components: DataFrame) -> DataFrame:
    """``node, component, first``: each node's component and its smallest document, a
    struct of ``unknown`` (whether it has no id), ``doc_id`` and ``text_hash``."""
    return (classes.where("node IS NOT NULL").groupBy("node")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")).alias("first"))
            .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))


def similarity_report(docs: DataFrame, percent: int = 85, words_each: int = 4, salts: int = 16) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the number of distinct shingles of every
    document and the smallest id that links reach from it.

    A text with fewer words than a shingle is one shingle.  Null and empty texts have
    none, link with nothing and keep their own id.  Repeated rows link with each
    other; other columns are ignored."""
    classes, components = link_similar_texts(docs, percent=percent, words_each=words_each)
    nodes = _first_of_each(classes, components)
    first = nodes.groupBy("component").agg(F.min("first").alias("of_all"))
    # One text may belong to many documents, so these are dealt out by a salt as well.
    placed = (nodes.join(first, "component").select("node", F.col("of_all.doc_id").alias("first_id"))
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    return (classes.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")).join(placed, ["node", "salt"], "left")
            .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id")))


def drop_similar_texts(docs: DataFrame, percent: int = 85, words_each: int = 4) -> DataFrame:
    """The documents without near copies: of every group of linked texts the one with
    the smallest id stays, once.  Texts without words all stay.

    Which rows go is found out by their ids and a hash of their texts, so whole texts are
    only shuffled where the rows to drop are too many to broadcast."""
    classes, components = link_similar_texts(docs, percent=percent, words_each=words_each)
    kept = _first_of_each(classes, components).groupBy("component").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_hash")
    rows = classes.where("node IS NOT NULL").groupBy("doc_id", "text_hash").count()

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])
    dropped = rows.join(kept, same(rows, kept), "left_anti").select("doc_id", "text_hash").checkpoint()
    repeated = rows.where("count > 1").join(kept, same(rows, kept), "left_semi").select("doc_id", "text_hash").checkpoint()

    named = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", text_hash().alias("text_hash"))
    left = named.join(bounded_broadcast(dropped), same(named, dropped), "left_anti")
    if not repeated.isEmpty():
        again = left.join(bounded_broadcast(repeated), same(left, repeated), "left_semi").dropDuplicates(["doc_id", "text_hash"])
        left = left.join(bounded_broadcast(repeated), same(left, repeated), "left_anti").unionByName(again)
    return left.select("document.*")
