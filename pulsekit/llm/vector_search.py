"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves and each half is quantised with its own centroids, so
``k`` centroids a side make ``k * k`` cells.  A query visits cells in the order of the
summed distances of its halves, which a heap yields one by one, until the visited
cells hold enough vectors.  All vectors of these cells are compared exactly.  Cells
are cut into slices of bounded size, so a very common vector fills many tasks
instead of one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.config import ensure_checkpoint_dir
from pulsekit.runtime import ship_package

SLICE_ROWS = 5_000


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without vectors that are null, empty, zero or hold a
    component that is null or not finite, and without rows lacking an id."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)))


def fit_centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm, started from spread-out rows."""
    centroids = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.argmin(_square_distances(points, centroids), axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def nearest_cells(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their distances, nearest first."""
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap = [(left[by_left[0]] + right[by_right[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(by_left[i]), int(by_right[j])
        if j + 1 < len(by_right):
            heapq.heappush(heap, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_left):
            heapq.heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, *, k: int = 10, share: float = 0.65,
                    least_candidates: int = 2_000, centroids: int = 16, sample_rows: int = 10_000,
                    queries_each: int = 50_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each
    query by Euclidean distance, ties to the smaller id.

    Both tables hold ``vec_id`` and ``embedding``.  A query doesn't find its own id.
    Vectors that ``usable`` leaves out, or whose length isn't the usual one, take no
    part.  Centroids come from about ``sample_rows`` vectors; every vector is
    indexed.  Cells are visited until they hold ``least_candidates`` vectors and
    ``share`` of all.  The default finds nine of ten neighbours even among random
    vectors, whose neighbours lie in many cells; clustered ones need far less.  Queries
    are dealt into blocks of about ``queries_each``, which bounds what one task compares;
    the index is shuffled once for each block."""
    spark = vectors.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    vectors, queries = usable(vectors), usable(queries)
    total = vectors.count()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= int(min(1.0, sample_rows / max(1, total)) * (1 << 30))
    sizes = vectors.where(chosen).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, vec_id bigint, score double"
    if not sizes:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    fits = F.size("embedding") == sizes["n"]
    vectors, queries = vectors.where(fits), queries.where(fits)
    sample = _matrix(vectors.where(chosen).orderBy("vec_id").select("embedding").toArrow()["embedding"])
    half, n_cells = max(1, sizes["n"] // 2), min(centroids, len(sample))
    books = fit_centroids(sample[:, :half], n_cells), fit_centroids(sample[:, half:], n_cells)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("embedding"))
                i, j = (np.argmin(_square_distances(part, book), axis=1)
                        for part, book in zip((x[:, :half], x[:, half:]), books, strict=True))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i * n_cells + j)], ["vec_id", "embedding", "cell"])

    cells = vectors.mapInArrow(assign, "vec_id bigint, embedding array<double>, cell bigint").checkpoint()
    # At most centroids ** 2 rows.
    counts = {r["cell"]: r["count"] for r in cells.groupBy("cell").count().collect()}
    wanted = max(least_candidates, share * total)

    def visit(batches):
        for batch in batches:
            rows, visited, parts = [], [], []
            x = _matrix(batch.column("embedding")) if batch.num_rows else np.zeros((0, 2 * half))
            for row in range(batch.num_rows):
                held = 0
                for i, j in nearest_cells(_square_distances(x[row:row + 1, :half], books[0])[0],
                                          _square_distances(x[row:row + 1, half:], books[1])[0]):
                    size = counts.get(i * n_cells + j, 0)
                    slices = -(-size // SLICE_ROWS)
                    rows += [row] * slices
                    visited += [i * n_cells + j] * slices
                    parts += range(slices)
                    held += size
                    if held > wanted:
                        break
            some = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(visited, pa.int64()), pa.array(parts, pa.int64())],
                                             ["query_id", "query", "cell", "part"])

    def compare(table: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if table.num_rows and asked.num_rows:
            ids, points = table["vec_id"].to_numpy(), _matrix(table["embedding"])
            squares = (points * points).sum(axis=1)
            for query, vector in zip(asked["query_id"].to_pylist(), _matrix(asked["query"]), strict=True):
                others = np.flatnonzero(ids != query)
                rough = (squares - 2 * (points @ vector))[others]
                if len(others) > k:
                    # Rounding may disturb this form of the distance, hence the margin.
                    margin = 1e-9 * (1 + squares.max() + vector @ vector)
                    others = others[rough <= np.partition(rough, k - 1)[k - 1] + margin]
                distance = np.sqrt(((points[others] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[others], distance))[:k]
                found.append((np.full(len(best), query), ids[others][best], distance[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    # The number of slices comes from the same counts that the queries use.
    per_cell = spark.createDataFrame([(c, -(-n // SLICE_ROWS)) for c, n in counts.items()], "cell bigint, slices bigint")
    n_blocks = max(1, -(-queries.count() // queries_each))
    index = (cells.join(F.broadcast(per_cell), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "slices"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    asked = (queries.mapInArrow(visit, "query_id bigint, query array<double>, cell bigint, part bigint")
             .withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int")))
    key = ["block", "cell", "part"]
    found = index.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(compare, result)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbour_report(vectors: DataFrame) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
