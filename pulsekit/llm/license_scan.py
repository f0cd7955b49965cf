"""Find licence texts in documents, even when they are cut or edited.

All licence texts form one generalised suffix automaton over words.  A document
streams through it and yields matching statistics: at each word, the longest run
ending there that occurs in some licence.  Long runs that follow each other in
the same licence are chained into spans, and a span that covers enough of its
licence labels the document.  Where licences overlap, the best covered one wins.  Fixed
phrases and notices of one sentence are states of the same automaton; they count only as
a whole, since a single word may make a notice that of another licence.

Only places where two neighbouring words are neighbours in some licence can
belong to a match of two words or more, so NumPy finds those places first and
the automaton reads nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.license_texts import PHRASES, TEMPLATES
from pulsekit.llm.words import ALNUM, U64, blocks, hash_word, mix, split_words
from pulsekit.runtime import ship_package

SHORT_NOTICE = 20      # words of the longest notice that counts only as a whole
SPAN = "struct<label:string,phrase:boolean,start:bigint,words:bigint,coverage:double>"


def text_words(text: str) -> list[str]:
    """Lower-cased words of a licence text, split as documents are."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


class LicenseAutomaton:
    """Generalised suffix automaton of word sequences.

    ``places[state]`` maps each text that contains the state's words to the
    index after their first occurrence there."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        for number, words in enumerate(texts):
            last = 0
            for word in words:
                last = self._extend(last, word)
        for number, words in enumerate(texts):
            state = 0
            for at, word in enumerate(words, 1):
                state = up = self.next[state][word]
                while up > 0:
                    self.places[up].setdefault(number, at)
                    up = self.link[up]

    def _add(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the longest words of ``state`` and ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        self.link[new] = 0 if last < 0 else self._split(last, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest match ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenseScanner:
    """Licence spans of word-hash sequences."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]],
                 min_words: int, max_gap: int, min_coverage: float):
        texts = [text_words(p) for p in phrases] + [text_words(t) for _, t in templates]
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        self.sizes = [len(t) for t in texts]
        self.n_phrases = len(phrases)
        self.whole = [i < self.n_phrases or n <= SHORT_NOTICE for i, n in enumerate(self.sizes)]
        self.min_words, self.max_gap, self.min_coverage = min_words, max_gap, min_coverage
        hashed = [[hash_word(w) for w in t] for t in texts]
        self.automaton = LicenseAutomaton(hashed)
        self.pairs = np.unique(np.concatenate(
            [pair_hashes(np.array(t, np.uint64)) for t in hashed if len(t) > 1]))
        self.phrases_at = [self._phrases(s) for s in range(len(self.automaton.next))]

    def _phrases(self, state: int) -> list[int]:
        """Phrases and short notices that end where this state's words end."""
        found = []
        while state > 0:
            found += [p for p, at in self.automaton.places[state].items()
                      if self.whole[p] and at == self.sizes[p]
                      and self.automaton.length[self.automaton.link[state]] < self.sizes[p]
                      <= self.automaton.length[state]]
            state = self.automaton.link[state]
        return found

    def spans(self, runs: list[tuple[int, list[int]]]) -> list[dict]:
        """Phrase places and licence spans of one document, given its runs of
        words (start index, hashes) that may belong to a match."""
        found, matches = [], []
        for start, words in runs:
            previous = (0, 0)
            for at, (state, length) in enumerate([*self.automaton.statistics(words), (0, 0)], start):
                if length <= previous[1] and previous[1] >= 2:
                    matches.append((at - previous[1], *previous))
                for p in self.phrases_at[state]:
                    if length >= self.sizes[p]:
                        found.append(self._span(p, at + 1 - self.sizes[p], self.sizes[p], 1.0))
                previous = state, length
        chains = self._chains(matches)
        rivals = chains + [s for s in found if not s["phrase"]]
        return found + [s for s in chains if not any(_replaces(r, s) for r in rivals)]

    def _chains(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Join matches that follow each other in the document and in a licence."""
        open_chains: dict[int, list[int]] = {}
        done = []
        for start, state, length in matches:
            for text, until in self.automaton.places[state].items():
                if self.whole[text] or length < min(self.min_words, self.sizes[text]):
                    continue
                chain = open_chains.get(text)
                if chain and start - chain[1] <= self.max_gap and until > chain[2]:
                    new = min(length, until - chain[2], start + length - chain[1])
                    open_chains[text] = [chain[0], start + length, until, chain[3] + new]
                else:
                    done += [(text, chain)] if chain else []
                    open_chains[text] = [start, start + length, until, length]
        done += open_chains.items()
        return [self._span(text, first, end - first, covered / self.sizes[text])
                for text, (first, end, _, covered) in done
                if covered >= self.min_coverage * self.sizes[text]]

    def _span(self, text: int, start: int, words: int, coverage: float) -> dict:
        return {"label": self.labels[text], "phrase": text < self.n_phrases, "start": start,
                "words": words, "coverage": min(1.0, coverage)}


def _replaces(better: dict, span: dict) -> bool:
    """Whether another licence covers most of the span's words, and more of its own text."""
    common = (min(better["start"] + better["words"], span["start"] + span["words"]) - max(better["start"], span["start"]))
    return better["label"] != span["label"] and better["coverage"] > span["coverage"] and 2 * common > span["words"]


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each two neighbouring words."""
    return mix(words[:-1] * U64(3) + words[1:])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None,
                  min_words: int = 5, max_gap: int = 12, min_coverage: float = 0.6) -> DataFrame:
    """Licence spans of every document: ``id, n_words, spans``.

    ``spans`` holds the places of fixed phrases (``phrase`` true) and the covered
    parts of licence texts, with the first word, the number of words and the share
    of the licence that is covered.  A run counts towards a licence from
    ``min_words`` words on, runs up to ``max_gap`` words apart are chained, and a chain
    is reported when it covers ``min_coverage`` of the licence.  Notices of up to
    ``SHORT_NOTICE`` words are reported only where all their words stand.  Null and empty texts have no words and no
    spans; repeated rows are scanned each; other columns are ignored."""
    ship_package(docs.sparkSession)
    args = (PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates,
            min_words, max_gap, min_coverage)
    kind = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()),
                      ("words", pa.int64()), ("coverage", pa.float64())])

    def scan(batches):
        scanner = LicenseScanner(*args)
        for block in blocks(batches):
            words = split_words(block.column("text"), ALNUM)
            hashes = words.hashes
            rows = words.rows
            linked = np.zeros(len(hashes) + 1, bool)
            if len(hashes) > 1:
                linked[1:-1] = (rows[1:] == rows[:-1]) & np.isin(pair_hashes(hashes), scanner.pairs)
            starts = np.flatnonzero(linked[1:] & ~linked[:-1])
            ends = np.flatnonzero(linked[:-1] & ~linked[1:]) + 1
            runs: dict[int, list] = {}
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                row = int(rows[start])
                runs.setdefault(row, []).append((start - int(words.first[row]), hashes[start:end].tolist()))
            spans = [scanner.spans(runs[i]) if i in runs else [] for i in range(block.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(words.first), pa.int64()), pa.array(spans, pa.list_(kind))],
                ["id", "n_words", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(scan, f"id {id_type}, n_words bigint, spans array<{SPAN}>")
            .withColumnRenamed("id", id_col))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of words, how many places hold a fixed
    licence phrase, the first and last of these places (null without any), the
    labels of the phrases, all labels, and the best coverage of a licence text."""
    base = F.filter("spans", lambda s: s.phrase)
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")
    starts = F.transform(base, lambda s: s.start)
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.coverage)), F.lit(0.0)).alias("score"))
