"""Exact top-k text search by BM25 with block-max WAND, over all words of a query text.

Document counts and lengths are counted over the whole corpus first, so scores don't
depend on where a document lies.  Each task then indexes its documents, one shard after
the other: postings, and the highest weight of each frequent word in every block of
documents.  The sum of a query's highest weights bounds the score of each document of a
block; documents whose bound doesn't reach the query's k-th best score are skipped, and
the others are scored exactly.

Query texts may have hundreds of words, so the usual walk along posting lists, one
document at a time, would stop at almost every document.  Instead the bounds of many
queries are added up at once as a matrix product, blocks are short and hold documents of
similar length, and for rare words each document is a block of its own.

The queries' words lie in the shared work folder, in blocks of bounded size that tasks
read one at a time, so documents are read once and no query passes through the driver.
The tasks' results are merged into the exact answer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.config import checkpoint_root, ensure_checkpoint_dir
from pulsekit.llm.web_archive import locate
from pulsekit.llm.words import ALNUM, blocks, split_words
from pulsekit.runtime import ship_package

K1, B = 1.2, 0.75
SHARD_POSTINGS = 2_000_000
BLOCK_DOCUMENTS = 4
FREQUENT = 0.05            # share of a shard's documents from which a word has blocks of several documents
BOUNDS_AT_ONCE = 4_000_000
FIRST_READ = 64            # documents that a query reads to learn what the others must reach
HELD_RESULTS = 4_000_000   # results that a task merges before it passes them on
FILES_EACH = 8             # files of a block of queries


def word_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word hash and count of each distinct word of a row, and the rows' lengths."""
    words = split_words(texts, ALNUM)
    hashes, rows = words.hashes, words.rows
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return rows[first], hashes[first].view(np.int64), np.diff(np.append(first, len(rows))), np.diff(words.first)


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` numbers from ``first[i]`` on, for all ``i`` in a row."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _sums(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the values of each of ``n`` groups; ``bincount`` counts in integers if there are none."""
    return np.bincount(groups, values, n).astype(np.float64, copy=False)


@dataclass
class Queries:
    """A block of queries: each one's id and its words' hashes with their inverse
    document frequencies."""

    ids: np.ndarray
    first: np.ndarray     # index of each query's first word, then the number of words
    words: np.ndarray
    idf: np.ndarray

    @classmethod
    def read(cls, path: str) -> Queries | None:
        """The queries of a folder; none if it doesn't exist."""
        storage, path = locate(path)
        if storage.get_file_info(path).type == pafs.FileType.NotFound:
            return None
        table = pq.read_table(path, filesystem=storage, partitioning=None)
        query, word, idf = (table[name].to_numpy() for name in ("query_id", "word", "idf"))
        order = np.lexsort((word, query))
        ids, first = np.unique(query[order], return_index=True)
        return cls(ids, np.append(first, len(order)), word[order], idf[order])


class Shard:
    """An index of some documents: their words, and the highest weight of each word in
    every block of documents.  For rare words each document is a block."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, words: np.ndarray, weights: np.ndarray):
        """``ids`` of the documents; row, word hash and weight of each posting, sorted by
        row and word."""
        n = len(ids)
        sizes = np.bincount(rows, minlength=n)
        by_length = np.argsort(sizes, kind="stable")
        order = _ranges((np.cumsum(sizes) - sizes)[by_length], sizes[by_length])
        self.ids, sizes, words, self.weights = ids[by_length], sizes[by_length], words[order], weights[order]
        self.first = np.append(0, np.cumsum(sizes))

        order = np.argsort(words, kind="stable")
        new = np.diff(words[order], prepend=words[order[0]] - 1) != 0
        self.vocabulary = words[order][new]
        word = np.cumsum(new) - 1
        self.words = np.empty(len(words), np.int32)
        self.words[order] = word
        self.docs, self.scores = np.repeat(np.arange(n), sizes)[order], self.weights[order].astype(np.float32)
        self.list_first = np.flatnonzero(new)
        self.list_size = np.diff(self.list_first, append=len(words))

        frequent = self.list_size > FREQUENT * n
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        some = frequent[word]
        self.n_blocks = -(-n // BLOCK_DOCUMENTS)
        self.frequent = np.zeros((self.n_blocks * BLOCK_DOCUMENTS, frequent.sum()), np.float32)
        self.frequent[self.docs[some], self.column[word[some]]] = self.scores[some]
        self.highest = self.frequent.reshape(self.n_blocks, BLOCK_DOCUMENTS, frequent.sum()).max(1)

    def search(self, queries: Queries, least: np.ndarray, k: int) -> pa.RecordBatch:
        """The best ``k`` documents of each query that score at least ``least``, which
        rises to the query's k-th best score."""
        at = np.searchsorted(self.vocabulary, queries.words)
        at[at == len(self.vocabulary)] = 0
        known = self.vocabulary[at] == queries.words
        first = np.append(0, np.cumsum(known))[queries.first]
        words, idf = at[known], queries.idf[known]
        by_id = np.argsort(self.ids, kind="stable")
        same = [np.searchsorted(self.ids[by_id], queries.ids, side) for side in ("left", "right")]
        asked = np.zeros(len(self.vocabulary))
        found = []
        step = max(1, BOUNDS_AT_ONCE // self.n_blocks)
        for start in range(0, len(queries.ids), step):
            stop = min(start + step, len(queries.ids))
            column = self.column[words[first[start]:first[stop]]]
            query = np.repeat(np.arange(stop - start), np.diff(first[start:stop + 1]))
            wanted = np.zeros((stop - start, self.frequent.shape[1]), np.float32)
            wanted[query[column >= 0], column[column >= 0]] = idf[first[start]:first[stop]][column >= 0]
            for q, bounds in enumerate(wanted @ self.highest.T, start):
                own = slice(first[q], first[q + 1])
                rare = self._rare_scores(words[own], idf[own])
                rare[by_id[same[0][q]:same[1][q]]] = -np.inf      # a query doesn't find itself
                # Rounding may change a sum of so many terms by this share at most.
                error = (own.stop - own.start + 4) * 2.0 ** -22
                docs = self._candidates(bounds, rare, wanted[q - start], least[q], k, error)
                asked[words[own]] = idf[own]
                scores = self._exact_scores(docs, asked)
                asked[words[own]] = 0
                order = np.lexsort((self.ids[docs], -scores))[:k]
                order = order[scores[order] >= least[q]]
                if len(order) == k:
                    least[q] = scores[order[-1]]
                found.append((np.full(len(order), queries.ids[q]), self.ids[docs[order]], scores[order]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                          ["query_id", "doc_id", "score"])

    def _rare_scores(self, words: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """What rare words add to the score of each document."""
        rare = self.column[words] < 0
        sizes = self.list_size[words[rare]]
        some = _ranges(self.list_first[words[rare]], sizes)
        return _sums(self.docs[some], self.scores[some] * np.repeat(idf[rare], sizes), len(self.ids))

    def _candidates(self, block_bounds: np.ndarray, rare: np.ndarray, wanted: np.ndarray, least: float, k: int,
                    error: float) -> np.ndarray:
        """All documents that can be among the best ``k`` and score ``least``.  Only
        documents whose block has a sufficient bound are read."""
        bounds = np.repeat(block_bounds, BLOCK_DOCUMENTS)[:len(rare)] + rare
        for count in (FIRST_READ, len(rare)):
            # The first documents show what the others must reach.
            ahead = np.argpartition(-bounds, count)[:count] if count < len(rare) else np.arange(len(rare))
            ahead = ahead[(bounds[ahead] > 0) & (bounds[ahead] * (1 + error) >= least)]
            scores = self.frequent[ahead] @ wanted + rare[ahead]
            if len(ahead) >= k:
                least = max(least, np.partition(scores, -k)[-k] * (1 - error))
        return ahead[(scores > 0) & (scores * (1 + error) >= least)]

    def _exact_scores(self, docs: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Scores in double precision, with the weights of the query's words."""
        sizes = self.first[docs + 1] - self.first[docs]
        some = _ranges(self.first[docs], sizes)
        return _sums(np.repeat(np.arange(len(docs)), sizes), self.weights[some] * asked[self.words[some]], len(docs))


def corpus_statistics(docs: DataFrame) -> tuple[DataFrame, int, float]:
    """``word, documents`` for every word's hash, the number of texts with words and
    their average length."""
    def count(batches):
        for block in blocks(batches, max_bytes=4 << 20):
            _, words, _, lengths = word_frequencies(block.column("text"))
            found, n = np.unique(words, return_counts=True)
            # One more row adds up the texts and their lengths.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, 0), mask=np.append(np.zeros(len(found), bool), True)),
                 pa.array(np.append(n, (lengths > 0).sum())), pa.array(np.append(np.zeros_like(n), lengths.sum()))],
                ["word", "documents", "length"])
    ship_package(docs.sparkSession)
    table = (docs.select("text").mapInArrow(count, "word bigint, documents bigint, length bigint")
             .groupBy("word").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).checkpoint())
    total = table.where("word IS NULL").first()
    texts = total["documents"] if total else 0
    return table.where("word IS NOT NULL").select("word", "documents"), texts, (total["length"] / texts if texts else 1.0)


def query_words(queries: DataFrame, frequencies: DataFrame, texts: int) -> DataFrame:
    """``query_id, word, idf``: the distinct words of every query text with their inverse
    document frequency.  Words that no document has find nothing and are left out."""
    def split(batches):
        for block in blocks(batches):
            rows, words, _, _ = word_frequencies(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(rows)), pa.array(words)], ["query_id", "word"])
    idf = F.log(1 + (texts - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    return (queries.select("doc_id", "text").mapInArrow(split, "query_id bigint, word bigint").distinct()
            .join(frequencies, "word").select("query_id", "word", idf.alias("idf")))


def search_texts(docs: DataFrame, queries: DataFrame, *, k: int = 10, queries_each: int = 20_000,
                 words_each: int = 2_000_000, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` documents with the highest BM25
    score for each query text, ties to the smaller id.

    Both tables hold ``doc_id`` and ``text``.  A query asks for every distinct word of
    its text and doesn't find its own id.  Texts that share no word with a query aren't
    found; null and empty texts find nothing.  Rows without an id take no part.
    Repeated rows are found each.  A task holds a shard of about ``shard_postings``
    postings and a block of about ``queries_each`` queries or ``words_each`` words,
    whichever is less.  The blocks stay in the shared work folder, since the result
    reads them whenever it is computed."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs, queries = docs.where("doc_id IS NOT NULL"), queries.where("doc_id IS NOT NULL")
    frequencies, texts, average = corpus_statistics(docs)
    asked = query_words(queries, frequencies, texts).checkpoint()
    size = asked.agg(F.countDistinct("query_id").alias("queries"), F.count("*").alias("words")).first()
    n_blocks = max(1, -(-size["queries"] // queries_each), -(-size["words"] // words_each))
    folder = f"{checkpoint_root(spark)}/text-search/{uuid.uuid4().hex}"
    (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)))
     .repartition("block", F.pmod(F.hash("query_id"), F.lit(FILES_EACH))).write.partitionBy("block").parquet(folder))
    found = docs.select("doc_id", "text").mapInArrow(
        _shard_search([f"{folder}/block={number}" for number in range(n_blocks)], average, k, shard_postings),
        "query_id bigint, doc_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def _shards(batches, average: float, shard_postings: int):
    """Indexes of the documents of a task, one after the other."""
    held, texts, n = [], 0, 0
    for block in blocks(batches):
        rows, words, counts, lengths = word_frequencies(block.column("text"))
        weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[rows] / average))
        held.append((block.column("doc_id").to_numpy(), rows + texts, words, weights))
        texts, n = texts + block.num_rows, n + len(rows)
        if n > shard_postings:
            yield Shard(*map(np.concatenate, zip(*held, strict=True)))
            held, texts, n = [], 0, 0
    if n:
        yield Shard(*map(np.concatenate, zip(*held, strict=True)))


def _shard_search(paths: list[str], average: float, k: int, shard_postings: int):
    """A task that searches its documents for all blocks of queries."""
    def search(batches):
        least: dict[str, np.ndarray] = {}     # a score that k documents of this task reach, for each query
        best: dict[str, pa.RecordBatch] = {}
        for shard in _shards(batches, average, shard_postings):
            for path in paths:
                queries = Queries.read(path)
                if queries:
                    reached = least.setdefault(path, np.zeros(len(queries.ids)))
                    found = shard.search(queries, reached, k)
                    best[path] = _best_of_each(pa.concat_batches([best[path], found]), queries.ids, reached, k) if path in best else found
                if sum(found.num_rows for found in best.values()) > HELD_RESULTS:
                    yield from best.values()
                    best = {}
        yield from best.values()
    return search


def _best_of_each(found: pa.RecordBatch, query_ids: np.ndarray, least: np.ndarray, k: int) -> pa.RecordBatch:
    """The best ``k`` documents of each query; ``least`` rises to the score of the last one."""
    query, doc, score = (column.to_numpy() for column in found.columns)
    order = np.lexsort((doc, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    least[np.searchsorted(query_ids, query[place == k - 1])] = score[order[place == k - 1]]
    return found.take(pa.array(order[place < k]))


def related_documents(docs: DataFrame) -> DataFrame:
    """For every hundredth document the ten others that match its words best."""
    return search_texts(docs, docs.where(F.col("doc_id") % 100 == 0))
