"""Predict the language of texts from pieces of their words.

Each language is a unigram model over the pieces of a fixed public vocabulary.  A
word can be cut into pieces in many ways; a forward pass adds up the probabilities
of all of them, so no single segmentation has to be right.  The piece
probabilities are learned by expectation maximisation on labelled texts: the same
forward pass and its mirror image give every piece's expected count.

All words of a block of texts are scored at once: step ``t`` extends every word
that is at least ``t`` bytes long.  A step only needs those before it that the longest
piece reaches, so words may have any length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.llm.words import LETTERS, U64, SpanHasher, blocks, hash_word, split_words
from pulsekit.runtime import ship_package

LEARNED_PART = 40  # longer words are learned from in parts of so many bytes
RESCALED = 16      # steps after which probabilities are scaled up again
HELD = 4_000_000   # probabilities held at once
UNKNOWN = "und"
FLOOR = 1e-7       # probability of a byte that no known piece covers


def vocabulary(path: str | None = None) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model, without word markers."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = spm.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


@dataclass
class LanguageModel:
    """``chances[i, k]``: probability of piece ``i`` in language ``k``; the last
    row stands for bytes that no piece covers."""

    languages: list[str]
    pieces: np.ndarray      # sorted hashes
    chances: np.ndarray
    lengths: list[int]      # sizes of the pieces in bytes, ascending

    def __post_init__(self):
        self.known = np.zeros(1 << 20, bool)
        self.known[self.pieces >> U64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their numbers."""
        maybe = np.flatnonzero(self.known[hashes >> U64(44)])
        at = np.searchsorted(self.pieces, hashes[maybe])
        at[at == len(self.pieces)] = 0
        same = self.pieces[at] == hashes[maybe]
        return maybe[same], at[same]


def forward(model: LanguageModel, hasher: SpanHasher, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Probability of every beginning of every word: ``[bytes, word, language]``.
    Words must come longest first."""
    longest = int(size[0]) if len(size) else 0
    sums = np.zeros((longest + 1, len(start), len(model.languages)))
    sums[0] = 1.0
    for t in range(1, longest + 1):
        active = int(np.searchsorted(-size, -t, side="right"))
        at = start[:active] + t
        sums[t, :active] = sums[t - 1, :active] * FLOOR
        for length in (n for n in model.lengths if n <= t):
            rows, pieces = model.find(hasher(at - length, at))
            sums[t, rows] += sums[t - length, rows] * model.chances[pieces]
    return sums


def expected_counts(model: LanguageModel, hasher: SpanHasher, start: np.ndarray, size: np.ndarray,
                    weight: np.ndarray) -> np.ndarray:
    """How often each language's pieces are expected in words that occur
    ``weight[word, language]`` times."""
    sums = forward(model, hasher, start, size)
    order = np.arange(len(start))
    rest = np.zeros_like(sums)
    rest[size, order] = weight / np.maximum(sums[size, order], 1e-300)
    counts = np.zeros_like(model.chances)
    for t in range(len(sums) - 1, 0, -1):
        active = int(np.searchsorted(-size, -t, side="right"))
        at = start[:active] + t
        rest[t - 1, :active] += rest[t, :active] * FLOOR
        for length in (n for n in model.lengths if n <= t):
            rows, pieces = model.find(hasher(at - length, at))
            moved = rest[t, rows] * model.chances[pieces]
            for k in range(counts.shape[1]):
                counts[:, k] += np.bincount(pieces, moved[:, k] * sums[t - length, rows, k], len(counts))
            rest[t - length, rows] += moved
    return counts


def _parts(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into parts of at most LEARNED_PART bytes, longest first: start, size
    and the word of each part."""
    parts = -(-(end - start) // LEARNED_PART)
    word = np.repeat(np.arange(len(start)), parts)
    number = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = start[word] + number * LEARNED_PART
    size = np.minimum(end[word] - begin, LEARNED_PART)
    order = np.argsort(-size, kind="stable")
    return begin[order], size[order], word[order]


def score_words(model: LanguageModel, hasher: SpanHasher, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all its segmentations."""
    out = np.zeros((len(start), len(model.languages)))
    size = end - start
    longest_first = np.argsort(-size, kind="stable")
    steps = max([1, *model.lengths]) + 1
    each = max(1, HELD // (steps * max(1, len(model.languages))))
    for first in range(0, len(start), each):
        words = longest_first[first:first + each]
        begin, left = start[words], size[words]
        # The last few steps, and the logs of what they were scaled by.
        sums = np.zeros((steps, len(words), len(model.languages)))
        sums[0] = 1.0
        scale = np.zeros(sums.shape[1:])
        active = len(words)
        for t in range(1, int(left[0]) + 1):
            at = begin[:active] + t
            now = sums[(t - 1) % steps, :active] * FLOOR
            for length in (n for n in model.lengths if n <= t):
                rows, pieces = model.find(hasher(at - length, at))
                now[rows] += sums[(t - length) % steps, rows] * model.chances[pieces]
            sums[t % steps, :active] = now
            going = int(np.searchsorted(-left, -t, side="left"))
            out[words[going:active]] = np.log(now[going:]) + scale[going:active]
            active = going
            if t % RESCALED == 0:
                most = sums[:, :active].max(axis=0)
                sums[:, :active] /= most
                scale[:active] += np.log(most)
    return out


def is_training_row(id_col: Column) -> Column:
    """Two thirds of the ids, by checksum; the others are held out."""
    return F.crc32(id_col.cast("string")) % 3 != 1


def class_sizes(rows: DataFrame, class_col: str) -> dict:
    return {r[class_col]: r["count"] for r in rows.groupBy(class_col).count().collect()}


def equal_shares(sizes: dict[str, int], max_rows: int) -> dict[str, float]:
    """Share of each class to take for ``max_rows`` rows in all: small classes whole, and
    equally many rows of the others."""
    left, shares = max_rows, {}
    for number, name in enumerate(sorted(sizes, key=lambda c: (sizes[c], c))):
        wanted = min(sizes[name], left / (len(sizes) - number))
        shares[name] = wanted / sizes[name]
        left -= wanted
    return shares


def class_sample(rows: DataFrame, class_col: str, shares: dict) -> DataFrame:
    """About the given share of each class, chosen by a hash of ``doc_id``; classes with a
    share of 1 are whole."""
    schema = T.StructType([rows.schema[class_col], T.StructField("limit", T.LongType())])
    limits = rows.sparkSession.createDataFrame([(name, int(share * (1 << 30))) for name, share in shares.items()], schema)
    return (rows.join(F.broadcast(limits), class_col)
            .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("limit")).drop("limit"))


def fit_languages(docs: DataFrame, vocabulary_file: str | None = None, *, max_docs: int = 6_000,
                  rounds: int = 3) -> LanguageModel:
    """Learn one model for each value of ``lang`` from about ``max_docs`` texts with
    a label.

    The texts are chosen by a hash of ``doc_id``, so reruns agree, and each language has
    its own share, so rare ones are learned from a table of any size.  Only the table of
    distinct words reaches the driver, which ``max_docs`` bounds."""
    ship_package(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sample = class_sample(labelled, "lang", equal_shares(class_sizes(labelled, "lang"), max_docs))

    def count(batches):
        for block in blocks(batches):
            words = split_words(block.column("text"), LETTERS)
            langs = block.column("lang").dictionary_encode()
            code = langs.indices.to_numpy(zero_copy_only=False)[words.rows].astype(np.uint64)
            _, first, n = np.unique(words.hashes * U64(31) + code, return_index=True, return_counts=True)
            data = words.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)], pa.binary()),
                 langs.dictionary.take(pa.array(code[first].astype(np.int64))), pa.array(n, pa.int64())], ["word", "lang", "n"])

    table = (sample.select("text", "lang").mapInArrow(count, "word binary, lang string, n bigint")
             .groupBy("word", "lang").agg(F.sum("n").alias("n")).toArrow())
    pieces = vocabulary(vocabulary_file)
    hashes = np.array([hash_word(p) for p in pieces], np.uint64)
    languages = sorted(set(table["lang"].to_pylist()))
    chances = np.full((len(pieces) + 1, max(1, len(languages))), 1.0 / (len(pieces) + 1))
    model = LanguageModel(languages, np.sort(hashes), chances[:, :len(languages)], sorted({len(p.encode()) for p in pieces}))
    if not languages:
        return model
    words = table["word"].to_pylist()
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    begin, size, word = _parts(np.concatenate([[0], ends[:-1]]), ends)
    weight = np.zeros((len(words), len(languages)))
    weight[np.arange(len(words)), np.searchsorted(languages, table["lang"].to_pylist())] = table["n"].to_numpy()
    hasher = SpanHasher(data)
    for _ in range(rounds):
        counts = np.full_like(model.chances, 0.1)
        each = max(1, 4 * HELD // (LEARNED_PART * len(languages)))
        for at in range(0, len(begin), each):
            some = slice(at, at + each)
            counts += expected_counts(model, hasher, begin[some], size[some], weight[word[some]])
        model.chances = counts / counts.sum(axis=0)
    return model


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                     text_col: str = "text", *, carry: bool = False) -> DataFrame:
    """``id, lang_pred, score, share``: the likeliest language, its probability when
    all languages are equally likely beforehand, and the share of the text's words
    that this language explains best.

    Texts that are null or have no letter get ``und`` and 0.  Whole texts are read,
    digits and punctuation aside.  Repeated rows are scored each; other columns are
    ignored, unless ``carry`` adds the whole input row as the struct ``document``.  Only
    texts pass through Python."""
    ship_package(docs.sparkSession)

    def predict(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNKNOWN], object)
        for block in blocks(pa.RecordBatch.from_arrays([*c], ["text", "has_letter"]) for c in columns):
            words = split_words(block.column("text"), LETTERS)
            _, first, back = np.unique(words.hashes, return_index=True, return_inverse=True)
            logs = score_words(model, words.hasher, words.start[first], words.end[first])
            total = _sums(logs[back], words.first)
            found = block.column("has_letter").to_numpy(zero_copy_only=False) & (np.diff(words.first) > 0) & bool(model.languages)
            best = np.where(found, np.argmax(total, axis=1) if model.languages else 0, len(model.languages))
            own = np.argmax(logs, axis=1)[back] == best[words.rows] if len(back) and model.languages else np.zeros(len(back))
            share = _sums(own.astype(float)[:, None], words.first)[:, 0] / np.maximum(1, np.diff(words.first))
            chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1) if model.languages else 0.0
            yield pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), pa.array(np.where(found, chance, 0.0), pa.float64()),
                 pa.array(np.where(found, share, 0.0), pa.float64())], ["lang_pred", "score", "share"])

    # Marked as not deterministic, Spark runs it once for all its fields and filters.
    predicted = F.arrow_udf(predict, "lang_pred string, score double, share double").asNondeterministic()
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    document = [F.struct(*docs.columns).alias("document")] if carry else []
    return (docs.select(F.col(id_col), predicted(F.col(text_col), has_letter).alias("found"), *document)
            .select(id_col, "found.*", *(["document"] if carry else [])))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's words."""
    until = np.zeros((len(values) + 1, values.shape[1]))
    np.cumsum(values, axis=0, out=until[1:])
    return until[first[1:]] - until[first[:-1]]


def language_report(docs: DataFrame) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not
    held out, so that the held-out ones show how good the prediction is."""
    model = fit_languages(docs.where(is_training_row(F.col("doc_id"))))
    return predict_language(docs, model).select(
        "doc_id", F.coalesce(~is_training_row(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "lang_pred", "score", "share")
