"""Hard negatives for training embeddings: vectors of another label that score almost
as high as an anchor's own kind.

Vectors are dealt into buckets of nearly equal length.  A bucket keeps, for each
coordinate, a list of its vectors sorted by that coordinate of their directions.  For
two directions to enclose at most a given angle, each coordinate of one must lie in a
range around that of the other.  An anchor therefore looks up its strongest
coordinates' ranges, and only vectors that lie in all of them are scored exactly.

Anchors stream past the buckets, so a task holds one bucket and one batch of anchors,
however many anchors there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.runtime import ship_package

LENGTH_STEP = 1.1           # longest vector of a length class, by its shortest
BUCKET_NUMBERS = 2_000_000  # components in a bucket
FOCUS = 3                   # coordinates that an anchor looks up
PRODUCT_ANCHORS = 32        # anchors scored by one matrix product
ROW = "vec_id bigint, label bigint, vector array<bigint>"
EXACT = 2.0 ** 53


class Bucket:
    """Vectors of similar length, with a sorted list for each coordinate in use."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.whole = ids, labels, vectors
        self.vectors = vectors.astype(np.float64)
        lengths = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.longest = lengths.max(initial=0.0)
        self.directions = self.vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._by_label: dict[int, Bucket] = {}

    def of_label(self, label: int) -> Bucket:
        if label not in self._by_label:
            own = self.labels == label
            self._by_label[label] = Bucket(self.ids[own], self.labels[own], self.whole[own])
        return self._by_label[label]

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows by their direction's coordinate, and its values in that order."""
        if coordinate not in self._lists:
            values = self.directions[:, coordinate]
            order = np.argsort(values, kind="stable")
            self._lists[coordinate] = order, values[order]
        return self._lists[coordinate]

    def scores(self, rows: np.ndarray | slice, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; sums of doubles are exact while they stay below 2 ** 53."""
        if self.longest * np.sqrt((anchor.astype(np.float64) ** 2).sum()) < EXACT:
            return (self.vectors[rows] @ anchor.astype(np.float64)).astype(np.int64)
        return self.whole[rows] @ anchor

    def likely(self, anchor: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` rows that point furthest along the anchor's strongest coordinate."""
        strongest = int(np.argmax(np.abs(anchor)))
        order, _ = self.sorted_list(strongest)
        return order[-n:] if anchor[strongest] > 0 else order[:n]

    def feasible(self, anchor: np.ndarray, least: int) -> np.ndarray | None:
        """Rows whose score can reach ``least``; None stands for all rows, where the
        ranges leave much of the bucket."""
        length = np.sqrt((anchor.astype(np.float64) ** 2).sum())
        if least <= 0 or not length or not self.longest:
            return None
        cosine = least / (length * self.longest)
        if cosine > 1 + 1e-9:
            return np.zeros(0, np.int64)
        angle, direction = np.arccos(min(1.0, cosine)), anchor / length
        ranges = []
        for coordinate in np.argsort(-np.abs(direction))[:FOCUS].tolist():
            own = np.arccos(np.clip(direction[coordinate], -1, 1))
            low, high = np.cos(min(np.pi, own + angle)) - 1e-9, np.cos(max(0.0, own - angle)) + 1e-9
            order, values = self.sorted_list(coordinate)
            start, end = np.searchsorted(values, low), np.searchsorted(values, high, side="right")
            ranges.append((end - start, start, end, coordinate, low, high))
        ranges.sort()
        size, start, end, coordinate, _, _ = ranges[0]
        if 4 * size > len(self.ids):
            return None
        rows = self.sorted_list(coordinate)[0][start:end]
        for _, _, _, coordinate, low, high in ranges[1:]:
            values = self.directions[rows, coordinate]
            rows = rows[(values >= low) & (values <= high)]
        return rows


def _scored(bucket: Bucket, anchors: np.ndarray, least: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each anchor the rows that can reach its least score, with their scores.
    Anchors that leave most rows of the bucket are scored together."""
    everything = np.arange(len(bucket.ids))
    for at in range(0, len(anchors), PRODUCT_ANCHORS):
        block = anchors[at:at + PRODUCT_ANCHORS]
        rows = [bucket.feasible(a, x) for a, x in zip(block, least[at:at + PRODUCT_ANCHORS], strict=True)]
        wide = [i for i, r in enumerate(rows) if r is None]
        products = dict(zip(wide, bucket.scores(slice(None), block[wide].T).T, strict=True)) if wide else {}
        for i, found in enumerate(rows):
            yield (everything, products[i]) if found is None else (found, bucket.scores(found, block[i]))


def _best(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, highest first, ties by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > n:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - n)[len(scores) - n])
    return places[np.lexsort((ids[places], -scores[places]))][:n]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _visits(batches) -> Iterator[tuple[Bucket, pa.RecordBatch]]:
    """Every batch of anchors with the bucket that it visits.  Rows come sorted by
    bucket, its vectors before its anchors."""
    current, parts, bucket = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        numbers, asks = batch.column("bucket").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        turns = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *turns.tolist()], [*turns.tolist(), len(numbers)], strict=True):
            part = batch.slice(start, end - start)
            if numbers[start] != current:
                current, parts, bucket = numbers[start], [], None
            if not asks[start]:
                parts.append(part)
            elif parts or bucket:
                if bucket is None:
                    held = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                    bucket = Bucket(held.column("vec_id").to_numpy(), held.column("label").to_numpy(), _matrix(held.column("vector")))
                    parts = []
                yield bucket, part


def _pass(index: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Bring anchors to the buckets that they name and run ``search`` on each pair of a
    bucket and a batch of its anchors."""
    members = index.withColumn("asks", F.lit(False))
    return (members.unionByName(anchors.withColumn("asks", F.lit(True)), allowMissingColumns=True)
            .repartition("bucket").sortWithinPartitions("bucket", "asks")
            .mapInArrow(lambda batches: (found for visit in _visits(batches) for found in search(*visit)), schema))


def usable(vectors: DataFrame, steps: int) -> DataFrame:
    """``vec_id, label, vector``: components in whole steps of ``1 / steps``, rounded
    down, of every sound row.  Of rows that share an id the smallest one counts."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
            .select("vec_id", F.struct(F.col("label").cast("bigint").alias("label"), F.transform(
                "embedding", lambda x: F.floor(F.lit(float(steps)) * x.cast("double"))).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def mine_hard_negatives(vectors: DataFrame, is_anchor, *, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, steps: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor is a row of ``vec_id, label, embedding`` that meets the condition
    ``is_anchor``.  Its positives are the ``positives`` other rows of its label with the
    highest inner product.  For each of them the ``negatives`` best rows of other labels
    follow whose score lies between ``least_percent`` and ``most_percent`` of the
    positive's, so none that may well be of the same kind.  Ties go to the smaller id.

    Scores are whole numbers, since components count in steps of ``1 / steps``; they must
    fit 64 bits.  Rows without a label or vector, with a null or non-finite component, or
    with another number of components than most rows take no part.  A positive below
    zero has no negatives.  Other columns are ignored."""
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = usable(vectors, steps).checkpoint()
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 0
    rows = rows.where(F.size("vector") == width)

    # A few thousand length classes at most, whatever the number of rows.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = rows.withColumn("class", F.when(length > 0, F.floor(F.log(length) / float(np.log(LENGTH_STEP)))).otherwise(-1))
    first, classes = 0, []
    for found in rows.groupBy("class").count().orderBy("class").collect():
        parts = -(-found["count"] * max(1, width) // BUCKET_NUMBERS)
        classes.append((found["class"], first, parts))
        first += parts
    placed = spark.createDataFrame(classes, "class bigint, first bigint, parts bigint")
    index = (rows.join(F.broadcast(placed), "class")
             .select("vec_id", "label", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("bucket")))
    # The longest vector that each bucket can hold.
    reach = np.array([0.0 if c < 0 else LENGTH_STEP ** (c + 1) * (1 + 1e-9) for c, _, n in classes for _ in range(n)])

    def route(batches):
        """Send every anchor to the buckets where a vector can reach its least score."""
        for batch in batches:
            if batch.num_rows:
                lengths = np.sqrt((_matrix(batch.column("vector")).astype(np.float64) ** 2).sum(axis=1))
                who, where = np.nonzero(lengths[:, None] * reach >= batch.column("least").to_numpy()[:, None])
                sent = batch.take(pa.array(who))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(where)], [*sent.schema.names, "bucket"])

    def same_label(bucket: Bucket, asked: pa.RecordBatch):
        labels, ids, anchors = asked.column("label").to_numpy(), asked.column("vec_id").to_numpy(), _matrix(asked.column("vector"))
        for label in np.unique(labels).tolist():
            own = bucket.of_label(label)
            some = np.flatnonzero(labels == label)
            if not len(own.ids):
                continue
            least = []
            for i in some.tolist():
                near = own.likely(anchors[i], 8 * positives)
                near = near[own.ids[near] != ids[i]]
                known = np.sort(own.scores(near, anchors[i]))
                least.append(int(known[-positives]) if len(known) >= positives else 0)
            for i, (candidates, scores) in zip(some.tolist(), _scored(own, anchors[some], least), strict=True):
                others = own.ids[candidates] != ids[i]
                candidates, scores = candidates[others], scores[others]
                best = _best(own.ids[candidates], scores, positives)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), ids[i])), pa.array(own.ids[candidates[best]]),
                                                  pa.array(scores[best])], ["anchor_id", "positive_id", "positive_score"])

    def other_labels(bucket: Bucket, asked: pa.RecordBatch):
        labels, ids, anchors = asked.column("label").to_numpy(), asked.column("vec_id").to_numpy(), _matrix(asked.column("vector"))
        wanted = [[(p["positive_id"], p["positive_score"], -(-p["positive_score"] * least_percent // 100),
                    p["positive_score"] * most_percent // 100) for p in found] for found in asked.column("positives").to_pylist()]
        least = []
        for i, windows in enumerate(wanted):
            near = bucket.likely(anchors[i], 32 * negatives)
            known = np.sort(bucket.scores(near[bucket.labels[near] != labels[i]], anchors[i]))[::-1]
            # With enough scores known in a window, only better ones matter.
            inside = [known[(known <= high) & (known >= low)][:negatives] for _, _, low, high in windows]
            least.append(min(int(k[-1]) if len(k) == negatives else low for k, (_, _, low, _) in zip(inside, windows, strict=True)))
        for i, (candidates, scores) in enumerate(_scored(bucket, anchors, least)):
            fits = (bucket.labels[candidates] != labels[i]) & (scores >= least[i])
            candidates, scores = candidates[fits], scores[fits]
            for positive, score, low, high in wanted[i]:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                best = inside[_best(bucket.ids[candidates[inside]], scores[inside], negatives)]
                n = len(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, x, np.int64)) for x in (ids[i], positive, score)]
                    + [pa.array(bucket.ids[candidates[best]]), pa.array(scores[best])],
                    ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    anchors = rows.where(is_anchor).select("vec_id", "label", "vector")
    sent = anchors.withColumn("least", F.lit(0.0)).mapInArrow(route, f"{ROW}, least double, bucket bigint").drop("least")
    found = _pass(index, sent, same_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = (found.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= positives) & (F.col("positive_score") >= 0))
            .groupBy(F.col("anchor_id").alias("vec_id"))
            .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"),
                 (F.min("positive_score") * least_percent / 100.0).alias("least")))
    pairs = "array<struct<positive_id:bigint,positive_score:bigint>>"
    sent = anchors.join(best, "vec_id").mapInArrow(
        route, f"vec_id bigint, label bigint, vector array<bigint>, positives {pairs}, least double, bucket bigint").drop("least")
    found = _pass(index, sent, other_labels, "anchor_id bigint, positive_id bigint, positive_score bigint, "
                                             "negative_id bigint, negative_score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
