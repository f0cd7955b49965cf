"""Score texts for toxicity, seeing through disguised spelling.

Writers hide abusive words as ``1d1ot``, ``i d i o t`` or ``idiooot``.  Such places
become a lattice of characters they may stand for, and the Viterbi path under a
character language model restores the likeliest spelling.  The language model
counts character triples over the whole corpus.

The restored text is scored by a list of telling words and word beginnings.  The
list is learned from labelled texts.  Near copies of a toxic text are set aside
first, since harmless words that they share would look telling.  Whatever then marks
many toxic texts and hardly any other is taken; rarer word beginnings are added
greedily, as long as they explain toxic texts that nothing else explains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.language_id import class_sample, class_sizes, is_training_row
from pulsekit.llm.words import LETTERS, LOWER, U64, blocks, mix, split_words, string_buffers
from pulsekit.runtime import ship_package

# What a character may stand for besides itself.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
LETTER = "a-zß-öø-ÿ"
MARK = r"0-9@$!|+"
DISGUISED = re.compile(
    rf"(?<![{LETTER}{MARK}])(?:[{MARK}]{{0,3}}[{LETTER}]+(?:[{MARK}]+[{LETTER}]+)+|[{MARK}]{{1,3}}[{LETTER}]+)"  # l0ser
    rf"(?:[{MARK}]{{1,3}}(?![{LETTER}{MARK}]))?"                                          # l0s3r5
    rf"|(?<![{LETTER}{MARK}])[{LETTER}]+[{MARK}]{{1,3}}(?![{LETTER}{MARK}])"              # lose7
    rf"|(?<![{LETTER}])[{LETTER}]*?([{LETTER}])\1\1[{LETTER}]*"                            # losssser
    r"|(?<![^\W_])[a-z](?:[ .*_-][a-z]){2,}(?![^\W_])")                                 # l o s e r
REMEMBERED = 80    # longer runs hardly return, so their spelling isn't kept
# Last signs stand for themselves all or none.  "idiot!" ends a sentence, so its sign costs less.
LAST_SIGN, LAST_MARKS = 4.0, 1.0

MARKS = np.isin(np.arange(256), [*b"0123456789@$!|+"])

SYMBOLS = 28       # 0: no letter, 1 to 26: a to z, 27: part of another letter
SYMBOL = np.zeros(256, np.int64)
SYMBOL[97:123] = np.arange(1, 27)
SYMBOL[128:] = 27
PREFIX_BYTES = (4, 5, 6, 7, 8)
SCORED_BYTES = 1 << 19     # text scored at once; the hashes of a block take many times its size
SURE = 0.95        # precision from which a feature needs no text of its own to explain


def count_triples(docs: DataFrame) -> np.ndarray:
    """Occurrences of each three neighbouring symbols in all texts: a table of
    fixed size, added up in the tasks first."""
    def count(batches):
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for block in blocks(batches):
            s = SYMBOL[LOWER[string_buffers(block.column("text"))[0]]]
            total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "n"])
    ship_package(docs.sparkSession)
    found = (docs.select("text").mapInArrow(count, "triple bigint, n bigint")
             .groupBy("triple").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(SYMBOLS ** 3)
    out[found["triple"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Replaces disguised words by their likeliest spelling."""

    def __init__(self, triples: np.ndarray):
        smooth = triples + 0.1
        self.log = np.log(smooth / smooth.sum(axis=2, keepdims=True)).tolist()
        self.seen: dict[str, str] = {}

    def __call__(self, text: str) -> str:
        return DISGUISED.sub(self._replace, text)

    def _replace(self, match: re.Match) -> str:
        word = match[0]
        if len(word) > REMEMBERED:
            return self.decode(word)
        if word not in self.seen:
            if len(self.seen) > 200_000:
                self.seen.clear()
            self.seen[word] = self.decode(word)
        return self.seen[word]

    def lattice(self, word: str) -> list[list[tuple[str, float]]]:
        """For each place the characters that may stand there, with their cost."""
        spaced = len(word) > 4 and not any(c.isalnum() for c in word[1::2])
        places: list[list[tuple[str, float]]] = []
        body = word.rstrip("".join(LEET))
        last = word[len(body):]
        for run in re.finditer(r"(.)\1*", body, re.S):
            c, n = run[1], len(run[0])
            if c in LEET:
                places += [[(x, 0.5) for x in LEET[c]] + [(c, 6.0)]] * n
            elif spaced and not c.isalnum():
                places.append([("", 0.0), (" ", 0.0)])
            elif n > 2:
                places.append([(c, 0.5), (c + c, 0.5)])
            else:
                places += [[(c, 0.0)]] * n
        if last:
            places.append([("".join(x), 0.5 * len(last)) for x in product(*(LEET[c] for c in last))]
                          + [(last, LAST_SIGN * len(last) if last.strip("!|+") else LAST_MARKS)])
        return places

    def decode(self, word: str) -> str:
        """Viterbi path through the word's lattice."""
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for place in [*self.lattice(word), [(" ", 0.0)]]:
            grown: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, path) in paths.items():
                for text, cost in place:
                    x, y, new = a, b, score - cost
                    for byte in text.encode():
                        z = int(SYMBOL[byte])
                        new += self.log[x][y][z]
                        x, y = y, z
                    if (x, y) not in grown or new > grown[x, y][0]:
                        grown[x, y] = new, (path, text)
            paths = grown
        _, path = max(paths.values(), key=lambda p: p[0])
        out = []
        while path:
            path, text = path
            out.append(text)
        return "".join(reversed(out[1:]))


def _suspicious(texts: pa.Array) -> np.ndarray:
    """Rows where DISGUISED may match: a mark beside a letter, three equal letters,
    or single letters in a row."""
    data, offsets = string_buffers(texts)
    if len(data) < 5:
        return np.ones(len(texts), bool)
    letter, mark = LETTERS[data], MARKS[data]
    hit = np.zeros(len(data) + 1, np.int64)
    hit[1:-1] |= (mark[:-1] & letter[1:]) | (letter[:-1] & mark[1:])
    hit[1:-2] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
    hit[1:-4] |= letter[:-4] & ~letter[1:-3] & letter[2:-2] & ~letter[3:-1] & letter[4:]
    until = np.cumsum(hit)
    return until[offsets[1:]] > until[offsets[:-1]]


def _restored(block: pa.RecordBatch, restorer: Restorer) -> pa.Array:
    lowered = pc.utf8_lower(pc.fill_null(block.column("text"), ""))
    rows = _suspicious(lowered)
    if not rows.any():
        return lowered
    changed = pa.array([restorer(t) for t in lowered.filter(pa.array(rows)).to_pylist()], pa.string())
    return pc.replace_with_mask(lowered.cast(pa.string()), pa.array(rows), changed)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word and of each longer word's first bytes."""
    words = split_words(texts, LETTERS)
    rows, size = words.rows, words.end - words.start
    found = [(rows, words.hashes)]
    for n in PREFIX_BYTES:
        some = np.flatnonzero(size > n)
        # A word and an equal word beginning are different features.
        found.append((rows[some], words.hasher(words.start[some], words.start[some] + n) + U64(n)))
    return np.concatenate([r for r, _ in found]), np.concatenate([h for _, h in found])


@dataclass
class ToxicityModel:
    """Telling features with the share of toxic texts among those that hold them,
    and that share among texts with none of them."""

    triples: np.ndarray
    features: np.ndarray
    precision: np.ndarray
    rest: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 12_000,
                 least_share: float = 0.01, least_precision: float = 0.8) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks as toxic 1 or 0.

    About ``max_labelled`` labelled texts are used, chosen by a hash of their id.  A
    sixth of these are toxic, or all toxic texts if there are fewer; harmless texts count
    as many times as they are rarer in the sample.
    That bounds the broadcast labels and what reaches the driver: the toxic texts'
    features, and the others' counts of the same features.  Texts labelled both ways
    count as toxic.  A feature must occur in more toxic texts than any would by
    chance; one below ``SURE`` must also explain ``least_share`` of them that no other
    feature explains."""
    triples = count_triples(docs)
    restorer_args = triples
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    most, sizes = {1: max_labelled // 6, 0: max_labelled - max_labelled // 6}, class_sizes(known, "toxic")
    shares = {label: min(1.0, most[label] / n) for label, n in sizes.items()}
    known = class_sample(known, "toxic", shares)
    weight = shares.get(1, 1.0) / shares.get(0, 1.0)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def positives(batches):
        restorer = Restorer(restorer_args)
        for block in blocks(batches):
            rows, hashes = _features(_restored(block, restorer))
            each = [np.unique(hashes[rows == i]).view(np.int64) for i in range(block.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array(each, pa.list_(pa.int64()))], ["features"])

    toxic = (sample.where("toxic = 1").select("text").mapInArrow(positives, "features array<bigint>")
             .distinct().toArrow()["features"].combine_chunks())
    wanted = np.unique(toxic.flatten().to_numpy().view(np.uint64))

    def negatives(batches):
        restorer = Restorer(restorer_args)
        counts, texts = np.zeros(len(wanted), np.int64), 0
        for block in blocks(batches):
            rows, hashes = _features(_restored(block, restorer))
            at = np.searchsorted(wanted, hashes)
            at[at == len(wanted)] = 0
            hit = wanted[at] == hashes
            pairs = np.unique(rows[hit] * len(wanted) + at[hit])
            counts += np.bincount(pairs % len(wanted), minlength=len(wanted))
            texts += block.num_rows
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], texts))], ["feature", "n"])

    others = np.zeros(len(wanted) + 1)
    if len(wanted):
        found = (sample.where("toxic = 0").select("text").mapInArrow(negatives, "feature bigint, n bigint")
                 .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())
        others[found["feature"].to_numpy()] = found["n"].to_numpy()
    return ToxicityModel(triples, *_telling(toxic, wanted, others, weight, least_share, least_precision))


def _without_near_copies(texts: list[np.ndarray], least_common: float = 0.5) -> np.ndarray:
    """Texts, given as feature sets, that don't share half their features with an
    earlier one.  Smallest hashes find candidates, which are then compared."""
    salts = mix(np.arange(1, 9, dtype=np.uint64))
    kept: list[int] = []
    found: dict[tuple[int, int], list[int]] = {}
    for i, features in enumerate(texts):
        keys = [(k, int(mix(features ^ salt).min())) for k, salt in enumerate(salts)] if len(features) else []
        near = {j for key in keys for j in found.get(key, ())}
        if any(len(np.intersect1d(features, texts[j], assume_unique=True)) >= least_common * max(len(features), len(texts[j]))
               for j in near):
            continue
        kept.append(i)
        for key in keys:
            found.setdefault(key, []).append(i)
    return np.array(kept, int)


def _telling(toxic: pa.Array, wanted: np.ndarray, others: np.ndarray, weight: float, least_share: float,
             least_precision: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Choose features.  ``others[i]`` counts the harmless texts with feature ``i``,
    the last entry all of them; each stands for ``weight`` texts."""
    texts = [np.array(t, np.int64).view(np.uint64) for t in toxic.to_pylist()]
    texts = [texts[i] for i in _without_near_copies(texts)]
    n = len(texts)
    rows = np.repeat(np.arange(n), [len(t) for t in texts])
    features = np.searchsorted(wanted, np.concatenate([*texts, np.zeros(0, np.uint64)]))
    total = np.bincount(features, minlength=len(wanted)).astype(float)
    sampled = n / max(1.0, n + others[-1])
    others = others * weight
    prior = n / max(1.0, n + others[-1])
    precision = (total + prior) / (total + others[:-1] + 1)
    # With so many features, some occur in a few toxic texts only by chance.
    support = np.log(100 * (len(wanted) + 1)) / -np.log(min(0.5, sampled + 1e-9))
    able = (precision >= least_precision) & (total >= support)
    chosen = np.flatnonzero(able & (precision >= SURE) & (total >= 2 * support)).tolist()
    left = np.ones(n, bool)
    left[rows[np.isin(features, chosen)]] = False
    while left.any():
        gain = np.bincount(features[left[rows]], minlength=len(wanted)) * able - others[:-1]
        best = int(np.argmax(gain))
        if gain[best] < max(2, least_share * n):
            break
        chosen.append(best)
        left[rows[features == best]] = False
    picked = np.sort(np.array(chosen, int))
    return wanted[picked], precision[picked], (left.sum() + prior) / (left.sum() + others[-1] + 1)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text", *, carry: bool = False) -> DataFrame:
    """``id, restored, score``: the text in lower case with disguised words restored,
    and the chance that at least one of its telling features is right.

    Null and empty texts have no feature and get the score of all texts without
    one.  Repeated rows are scored each; other columns are ignored,
    unless ``carry`` adds the whole input row as the struct ``document``.  Only texts pass
    through Python."""
    ship_package(docs.sparkSession)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(model.triples)
        for block in blocks((pa.RecordBatch.from_arrays([t], ["text"]) for t in texts), max_bytes=SCORED_BYTES):
            restored = _restored(block, restorer)
            wrong = np.full(block.num_rows, 1.0 - model.rest)
            if len(model.features):
                rows, hashes = _features(restored)
                at = np.searchsorted(model.features, hashes)
                at[at == len(model.features)] = 0
                hit = model.features[at] == hashes
                pairs = np.unique(rows[hit] * len(model.features) + at[hit])
                np.multiply.at(wrong, pairs // len(model.features), 1 - model.precision[pairs % len(model.features)])
            yield pa.StructArray.from_arrays([restored, pa.array(1.0 - wrong)], ["restored", "score"])

    # Marked as not deterministic, Spark runs it once for all its fields and filters.
    scored = F.arrow_udf(score, "restored string, score double").asNondeterministic()
    document = [F.struct(*docs.columns).alias("document")] if carry else []
    return (docs.select(F.col(id_col), scored(F.col(text_col)).alias("found"), *document)
            .select(id_col, "found.*", *(["document"] if carry else [])))


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Every document's toxicity, learned from the labels of the documents that are
    not held out."""
    model = fit_toxicity(docs, labels.where(is_training_row(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(~is_training_row(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
