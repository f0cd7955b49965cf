"""Spelling variants against plain Python.  All words are made up for these tests."""

import random
import re
from collections import Counter

import pyarrow as pa

from pulsekit.llm import spelling
from pulsekit.llm.spelling import count_words, group_spellings, latin_runs, near_words, run_texts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def variants(draw, n, letters="abcé"):
    words = {"".join(draw.choices(letters, k=draw.randint(6, 12))) for _ in range(n)}
    for word in sorted(words):
        for _ in range(3):
            i = draw.randrange(len(word))
            words.add(word[:i] + draw.choice(["", draw.choice(letters), word[i] + draw.choice(letters)]) + word[i + 1:])
    return sorted(w for w in words if len(w) >= 6)


def check(spark, words, monkeypatch=None):
    pairs = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")).collect()
    assert Counter((p["word"], p["near"]) for p in pairs) == Counter((a, b) for a in words for b in words if one_edit(a, b))
    assert all(words[p["near_n"]] == p["near"] for p in pairs)


def test_near_words_equal_brute_force(spark, monkeypatch):
    draw = random.Random(9)
    check(spark, variants(draw, 250))
    # Long lists are searched in parts, and tasks cut their rows into blocks.
    monkeypatch.setattr(spelling, "LIST_WORDS", 7)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 50)
    check(spark, sorted({*variants(draw, 120, "ab"), "a" * 5000, "a" * 5001, "a" * 4999 + "b"}))


def test_groups_equal_brute_force(spark):
    draw = random.Random(3)
    said = [w for w in variants(draw, 30, "abcdÿ") for _ in range(draw.choice([1, 8, 60]))]
    said += ["abcdabcd"] * 900 + ["abcdabc"] * 130 + ["abcdbc"] * 20 + ["abcdabce"] * 20
    draw.shuffle(said)
    texts = [draw.choice([" ", ", ", "3", "_", "\n"]).join(said[i:i + 50]) for i in range(0, len(said), 50)]
    texts = [t.upper() if i % 7 == 0 else t for i, t in enumerate(texts)] + [None, "", "中" * 9, texts[0], "short x" * 9]
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]{6,}", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    n = {w: c for w, c in n.items() if c >= 5}
    near = {w: sorted((-n[v], v) for v in n if one_edit(w, v)) for w in n}
    form = {w: v[0][1] if v and -v[0][0] >= 5 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, word string, n int")
    got = {r["word"]: tuple(r)[1:] for r in group_spellings(docs).collect()}
    assert any(form[form[w]] for w in n if form[w])
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert group_spellings(docs.limit(0)).count() == 0 and count_words(docs.where("text IS NULL")).count() == 0


def test_runs_end_with_their_text():
    texts = pa.array(["ABcÀé", "ß中x", None, "", "÷a1b" + "q" * 300])
    data, offsets, start, end = latin_runs(texts)
    assert run_texts(data, start, end).to_pylist() == ["abcÀé", "ß", "x", "÷a", "b" + "q" * 300]
    assert offsets.tolist() == [0, 7, 13, 13, 13, 318]
    assert run_texts(data, start[:0], end[:0]).to_pylist() == []


def test_counts_survive_being_added_up(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 3)
    monkeypatch.setattr(spelling, "blocks", lambda batches: (b.slice(i, 1) for b in batches for i in range(b.num_rows)))
    docs = spark.createDataFrame([("Sieben sieben",), ("sieben achtzig neunzig",), ("hundert neunzig",), ("éàéàéà éàéàé",)], "text string").coalesce(1)
    assert {r["word"]: r["n"] for r in count_words(docs).collect()} == {"sieben": 3, "achtzig": 1, "neunzig": 2, "hundert": 1, "éàéàéà": 1}
