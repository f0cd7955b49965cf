"""The corpus operators on small rows, against plain Python where that is possible.

All texts, labels and conversations are made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as spm
from pyspark.sql import functions as F
from pulsekit.llm import (chat_format, jaccard_join, language_id, license_scan, page_text, piece_encoding, source_mixing,
                          text_search, toxicity, vector_search)

DOCS = "doc_id bigint, text string, lang string, source string, score double, id string"
WORDS = "alpha beta gamma delta river stone cloud paper green seven light house".split()


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choices(WORDS, k=60)) for _ in range(12)]
    texts = base + [base[0], base[0].upper(), base[1] + " end", "one two", "", None, "   ", "x" * 70_000,
                    "Licensed under CC BY-NC 4.0.\nAll rights reserved.", "été ▁ naïve  \x00 <s>"]
    rows = [(i, t, None, f"s{i % 3}" if i % 5 else None, 0.0, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base[2], None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_license_report(docs, none):
    for row in license_scan.license_report(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words = license_scan.text_words(row["text"] or "")
        places = [i for i in range(len(words)) for p in license_scan.PHRASES if words[i:i + len(p.split())] == p.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == ((min(places), max(places)) if places else (None, None))
    assert license_scan.license_report(none).count() == 0


def test_edited_license_is_chained(spark):
    text = dict(license_scan.TEMPLATES)["bsd"].split()
    edited = " ".join(["intro", *text[:25], "some", "inserted", "words", *text[25:50]])
    row = license_scan.scan_licenses(spark.createDataFrame([(1, edited)], "doc_id bigint, text string")).first()
    span = next(s for s in row["spans"] if s["label"] == "bsd")
    assert span["start"] == 1 and 0.6 < span["coverage"] < 1


def test_notices_of_similar_licenses_are_told_apart(spark):
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License": {"cc-by-4.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"gpl-2.0"},
        "This work is licensed under the GNU General Public License, version 9.": set(),
        "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa"},
        "Licensed under the Apache License, Version 2.0. The License is short.": {"apache-2.0"},
        notice.format("General", 2): {"gpl-2.0-notice"}, notice.format("General", 3): {"gpl-notice"},
        notice.format("Lesser General", 3): {"lgpl-3.0-notice"}}
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: {s["label"] for s in r["spans"] if not s["phrase"]} for r in rows} == dict(enumerate(texts.values()))


def test_encoding_equals_the_library(docs, none):
    library = spm.SentencePieceProcessor(model_file=piece_encoding.model_path())
    for row in piece_encoding.encode_texts(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        ids = library.encode(row["text"] or "", add_eos=True)
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)
    assert piece_encoding.encode_texts(none).count() == 0


def test_similar_texts_equal_brute_force(docs, none):
    rows = [(r["doc_id"], r["text"]) for r in docs.where("doc_id IS NOT NULL").distinct().collect()]
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similarity_report(docs).collect()}
    assert {i: v for i, v in got.items() if i is not None} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard_join.similarity_report(none).count() == 0
    kept = jaccard_join.drop_similar_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in group if group[i] == i)


def test_shared_notices_add_few_candidates(spark):
    """Different texts below one long notice: twice the texts may not give four times the pairs."""
    def candidate_pairs(n, percent, words_each):
        draw = random.Random(1)
        notice = " ".join(f"notice{i}" for i in range(170))
        texts = [" ".join([notice, *(f"w{draw.randrange(10 ** 6)}" for _ in range(200))]) for _ in range(n)]
        bands = jaccard_join.SizeBands(percent)
        frequent = jaccard_join.frequent_signatures(spark.createDataFrame([(t,) for t in texts], "text string"), bands, words_each)
        rows, shingles = jaccard_join.shingle_sets(pa.array(texts), words_each)
        _, values = jaccard_join.signatures(rows, shingles, np.bincount(rows), bands, frequent)
        return sum(k * (k - 1) // 2 for k in Counter(values.tolist()).values())
    jaccard_join.ship_package(spark)
    jaccard_join.ensure_checkpoint_dir(spark)
    assert candidate_pairs(1000, 80, 5) <= 1000 and candidate_pairs(1000, 85, 4) <= 1000


def test_longer_copies_link_through_the_text_that_they_extend(spark):
    """Each group's copies are similar to its first text, but not to each other."""
    first = {i: " ".join(f"word{i}x{k}" for k in range(9)) for i in range(0, 60, 6)}
    rows = [(i + k, f"{text} end{k}" if k else text) for i, text in first.items() for k in range(6)]
    got = jaccard_join.similarity_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 6 for i, _ in rows}


def test_low_similarities_link_sets_of_very_different_sizes(spark):
    words = [f"word{i}" for i in range(400)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words[:230])), (3, " ".join(words[150:400])), (4, "a b c d e f g"), (5, "a b c d e f g h i j k l")]
    got = jaccard_join.similarity_report(spark.createDataFrame(rows, "doc_id bigint, text string"), percent=40).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4}


def test_near_copies_without_an_id_link(spark):
    words = [f"word{i}" for i in range(80)]
    rows = [(None, " ".join(words)), (None, " ".join([*words, "end"])), (None, "another text that has nothing in common"),
            (5, " ".join(["start", *words]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(str(r["doc_id"]) for r in jaccard_join.drop_similar_texts(docs).collect()) == ["5", "None"]
    kept = jaccard_join.drop_similar_texts(docs.where("doc_id IS NULL")).collect()
    assert len(kept) == 2


def test_mix_reaches_targets(spark, none):
    draw = random.Random(3)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "b", None])) for i in range(600)]
    mixed = source_mixing.mix_report(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    taken, targets = Counter(), {}
    for r in mixed:
        assert r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
        targets[r["source_size"]] = r["target"]
    assert math.isclose(sum(targets.values()), 1.5 * sum(r["size"] for r in mixed))
    assert all(abs(taken[s] - t) <= 40 for s, t in targets.items())
    assert source_mixing.mix_report(none).count() == 0


def test_mix_comes_close_with_few_and_very_long_documents(spark):
    draw = random.Random(9)
    # Groups of 100 documents take two levels.
    for group_docs, longest in ((2_000, 50_000), (100, 1_000)):
        lengths = {"a": [9000, 4000, 3000, *(draw.randint(1, 900) for _ in range(20))],
                   "b": [longest, *(draw.randint(10, 90) for _ in range(700))], "c": [draw.randint(100, 2000) for _ in range(14)]}
        rows = [(i, "w " * n, source) for i, (source, n) in enumerate((s, n) for s, every in lengths.items() for n in every)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
        mixed = source_mixing.mix_sources(docs, group_docs=group_docs).collect()
        assert len(mixed) == len(rows) and all(0 <= r["copies"] <= 2 for r in mixed)
        for source in lengths:
            own = [r for r in mixed if r["source"] == source]
            assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 0.01 * own[0]["target"]


def test_only_maximal_conversations_stay(spark):
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "b"),
            (3, 1, "assistant", "b"), (4, 0, None, None), (5, 0, "user", "<|user|>"), (None, None, "user", "z")]
    got = {r["conv_id"]: r["text"] for r in chat_format.format_chats(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(got) == {2, 4, 5, None}
    assert got[2] == "<|user|>\na\n<|assistant|>\nb\n" and got[5] == "<|user|>\n< |user|>\n"


def test_page_text(spark):
    page = ("<html><body><nav>Menu</nav><div class='post-1'><article><h1>A &amp; B</h1><p>First\n part<p>Second <b>bold</b></article>"
            "<div class='comments'>Nice!</div></div><script>'<p>no</p>'</script><footer>(c)</footer></body></html>")
    rows = [(1, "https://a.example/x", page), (2, None, None), (3, "https://a.example/y", "")]
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {1: "A & B\nFirst part\nSecond bold", 2: "", 3: ""}


def test_whole_articles_are_kept(spark):
    body = "<p>" + "long text " * 20 + "</p>"
    text = ("long text " * 20).strip()
    pages = {
        1: f"<body><article><h1>Title</h1><p>Lead</p><div class=body>{body}</div></article></body>",
        2: f"<body><div class=page><div class=top><h1>Title</h1></div><p>Lead</p><div class=body>{body}</div></div></body>",
        3: f"<body><div class='content has-sidebar'><h1>Title</h1><p>Lead</p>{body}<div class=sidebar>More</div></div></body>",
        4: f"<body><div class='post comments-open'><h1>Title</h1><p>Lead</p>{body}</div><div class=comments>Nice</div></body>",
        5: f"<body><article>Teaser</article><div class=story><h1>Title</h1><p>Lead</p>{body}</div></body>",
        6: f"<body><article><h1>Title</h1><p>Lead</p>{body}</article><div class=comments>{body * 3}</div></body>",
        7: f"<body><form id=page><header>Site</header><div class=post><h1>Title</h1><p>Lead</p>{body}</div><form>Search</form></form></body>",
        8: f"<body><header><h1>Site</h1></header><article><header><h1>Title</h1><p>Lead</p></header>{body}</article></body>",
        9: f"<body>{'<div>' * 100_000}<h1>Title</h1><p>Lead</p>{body}</body>",
        10: f"<body>{'<div class=menu><i>' * 50_000}</b><h1>Title</h1><p>Lead</p>{body}</body>"}
    rows = [(i, "https://a.example/" if i in (1, 5, 6) else f"https://{i}.example/", page) for i, page in pages.items()]
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == dict.fromkeys(pages, f"Title\nLead\n{text}")


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    draw = random.Random(1)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(150)] + [(200, [0.0] * 6), (201, None), (202, [None] * 6),
                                                                            (203, [float("nan")] * 6)]
    rows += [(i, rows[0][1]) for i in (300, 301)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = vector_search.neighbour_report(vectors).collect()
    points = {r["vec_id"]: r["embedding"] for r in vector_search.usable(vectors).collect()}
    for q in (0, 100, 300):
        best = sorted((math.dist(points[q], p), i) for i, p in points.items() if i != q)[:10]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == [i for _, i in best]


def test_blocks_of_queries_find_the_same_neighbours(spark):
    draw = random.Random(8)
    vectors = spark.createDataFrame([(i, [draw.gauss(0, 1) for _ in range(4)]) for i in range(120)], "vec_id bigint, embedding array<float>")
    whole, dealt = (sorted(map(tuple, vector_search.nearest_vectors(vectors, vectors.where("vec_id < 20"), queries_each=n).collect()))
                    for n in (20, 3))
    assert len(whole) == 200 and dealt == whole


def test_search_finds_nothing_in_nothing(none, docs):
    assert text_search.related_documents(none).count() == 0
    assert all(r["doc_id"] != r["query_id"] for r in text_search.related_documents(docs).collect())


def test_search_finds_words_of_a_single_document(spark):
    docs = spark.createDataFrame([(1, "one zebra"), (2, "two lions"), (3, "three lions")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(10, "zebra"), (2, "two lions")], "doc_id bigint, text string")
    assert {(r["query_id"], r["doc_id"]) for r in text_search.search_texts(docs, asked).collect()} == {(10, 1), (2, 3)}


def test_search_scores_every_word_of_long_texts(spark):
    draw = random.Random(4)
    vocabulary = [a + b for a in "bcdfghklmn" for b in ("ada", "ebo", "ilu", "oma", "uri", "yse")]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(5, 90))) for _ in range(300)]
    texts[7] = texts[8] = texts[100]
    words = [Counter(t.split()) for t in texts]
    average, documents = sum(w.total() for w in words) / len(words), Counter(x for w in words for x in w)

    def score(query, i):
        return sum(math.log(1 + (len(words) - documents[x] + 0.5) / (documents[x] + 0.5)) * words[i][x] * 2.2
                   / (words[i][x] + 1.2 * (0.25 + 0.75 * words[i].total() / average)) for x in words[query] if x in words[i])
    found = text_search.related_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for query in (0, 100, 200):
        best = sorted((-round(score(query, i), 9), i) for i in range(len(texts)) if i != query)[:10]
        assert [(-round(r["score"], 9), r["doc_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best


def test_search_is_exact_over_many_shards_and_blocks_of_queries(spark):
    """Texts of two vocabularies, so that whole blocks of documents are skipped."""
    draw = random.Random(6)
    vocabularies = [[f"{kind}{i}" for i in range(400)] for kind in "xy"]
    texts = [" ".join(draw.choices(vocabularies[i % 2], range(400, 0, -1), k=draw.randint(1, 60))) for i in range(900)]
    texts[11] = texts[500] = texts[700]
    docs = spark.createDataFrame([*enumerate(texts), (11, texts[11]), (900, None), (901, ""), (None, texts[3])], "doc_id bigint, text string")
    asked = docs.where("doc_id % 50 = 0 OR doc_id = 11")
    whole = sorted(map(tuple, text_search.search_texts(docs, asked, k=1000).collect()))
    assert {d for q, _, d, _ in whole if q == 11} >= {500, 700} and all(q != d for q, _, d, _ in whole)
    best = [row for row in whole if row[1] <= 5]
    for limits in ({}, {"queries_each": 4, "shard_postings": 500}, {"words_each": 60, "shard_postings": 3000}):
        assert sorted(map(tuple, text_search.search_texts(docs, asked, k=5, **limits).collect())) == best


def test_search_skips_documents_that_cannot_win():
    n = 400
    rows, words = np.repeat(np.arange(n), 3), np.tile([1, 2, 3], n) + np.repeat(np.arange(n) % 4, 3) * 10
    shard = text_search.Shard(np.arange(n), rows, words, 1 + rows / n)
    read = []
    exact = shard._exact_scores
    shard._exact_scores = lambda docs, asked: read.append(len(docs)) or exact(docs, asked)
    queries = text_search.Queries(np.array([-1]), np.array([0, 2]), np.array([1, 3]), np.array([1.0, 2.0]))
    assert shard.search(queries, np.zeros(1), 3)["doc_id"].to_pylist() == [396, 392, 388]
    assert read == [3]


def test_held_out_language_and_toxicity(spark, medium):
    from pulsekit.sources.tables import read_table
    table = read_table(spark, medium, "documents")
    held = language_id.language_report(table).where("held_out").join(table.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) > 0.97 * len(held)
    labels = read_table(spark, medium, "labels")
    scored = toxicity.toxicity_report(table, labels).join(labels, "doc_id").collect()
    assert sum(r["predicted"] > r["toxic"] for r in scored) <= 0.01 * len(scored)
    assert sum(r["predicted"] and r["toxic"] for r in scored) > 0.4 * sum(r["toxic"] for r in scored)


def test_word_scores_add_up_all_segmentations():
    pieces = ["a", "ab", "b", "abab", "äb", "babababab"]
    hashes = np.array([language_id.hash_word(p) for p in pieces], np.uint64)
    chances = np.array([[0.1 * (i + 1), 0.3 / (i + 1)] for i in range(len(pieces) + 1)])
    order = np.argsort(hashes)
    model = language_id.LanguageModel(["x", "y"], hashes[order], chances[[*order, len(pieces)]], sorted({len(p.encode()) for p in pieces}))
    texts = ["ab", "a", "ab" * 30, "äbabcab", "b" * 50 + "ab" * 9]
    words = language_id.split_words(pa.array([" ".join(texts)]), language_id.LETTERS)
    scores = language_id.score_words(model, words.hasher, words.start, words.end)
    for text, found in zip(texts, scores, strict=True):
        data = text.encode()
        for k in (0, 1):
            sums = [1.0]
            for end in range(1, len(data) + 1):
                sums.append(sums[-1] * language_id.FLOOR + sum(
                    sums[end - len(p.encode())] * chances[i][k] for i, p in enumerate(pieces) if data[:end].endswith(p.encode())))
            assert math.isclose(found[k], math.log(sums[-1]), rel_tol=1e-9)
    endless = language_id.split_words(pa.array(["ab" * 5000]), language_id.LETTERS)
    assert np.isfinite(language_id.score_words(model, endless.hasher, endless.start, endless.end)).all()


def test_texts_without_letters_have_no_language(spark):
    rows = [(i, "the water and this house", "en") for i in range(5)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame(list(enumerate(["€ 100 · × —", "😀 “”", "٣٤٥", "", None, "12 the"])), "doc_id bigint, text string")
    assert [r["lang_pred"] for r in sorted(language_id.predict_language(asked, model).collect())] == ["und"] * 5 + ["en"]


def test_rare_classes_are_learned_from_large_tables(spark):
    draw = random.Random(6)
    common, rare = "the water and this other house with many small words".split(), "der und nicht eine schule wird auch sehr".split()
    rows = [(i, " ".join(draw.choices(rare if i % 200 == 0 else common, k=12)), "de" if i % 200 == 0 else "en") for i in range(4000)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), max_docs=40)
    asked = spark.createDataFrame([(1, "und nicht eine schule")], "doc_id bigint, text string")
    assert language_id.predict_language(asked, model).first()["lang_pred"] == "de"

    words = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "tu") for b in ("ban", "den", "fil", "gor", "hus", "jat")]
    rows = [(i, " ".join([*draw.choices(words, k=30), *["zorg"] * (i % 100 == 0)]), int(i % 100 == 0)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"), max_labelled=300)
    asked = spark.createDataFrame([(1, "kaban zorg"), (2, "kaban loden")], "doc_id bigint, text string")
    assert {r["doc_id"]: r["score"] >= 0.7 for r in toxicity.score_toxicity(asked, model).collect()} == {1: True, 2: False}


def test_disguised_words_are_restored(spark, medium):
    from pulsekit.sources.tables import read_table
    restore = toxicity.Restorer(toxicity.count_triples(read_table(spark, medium, "documents")))
    assert restore("1d1ot") == "idiot" and restore("i d i o t") == "idiot" and restore("plain words") == "plain words"
    assert restore("idio7") == "idiot" and restore("a55") == "ass" and restore("an idiot!") == "an idiot!"
    spelled = restore(" ".join("youaresuchanidiotandeveryoneinthistownknowsitwell"))
    assert "idiot" in spelled and len(spelled) < 80
    assert restore("idi" + "o" * 100 + "t") == "idiot"
    rows = toxicity._suspicious(toxicity.pa.array(["an idio7", "some plain words"]))
    assert rows.tolist() == [True, False]


def test_models_handle_odd_rows(docs, none):
    model = language_id.fit_languages(none)
    assert {r["lang_pred"] for r in language_id.predict_language(docs, model).collect()} == {"und"}
    labels = docs.selectExpr("doc_id", "null AS toxic").limit(3)
    assert toxicity.toxicity_report(docs, labels.selectExpr("doc_id", "cast(toxic as int) toxic")).count() == docs.count()


def test_words_of_copied_toxic_texts_are_harmless(spark):
    draw = random.Random(2)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "tu") for b in ("ban", "den", "fil", "gor", "hus", "jat")]
    text = lambda *extra: " ".join([*draw.choices(words, k=30), *extra])
    copied = text("zorg", "lamp")
    toxic = [text("zorg") for _ in range(60)] + [f"{copied} {draw.choice(words)}" for _ in range(60)]
    texts = toxic + [text() for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    asked = spark.createDataFrame([(1, text("lamp")), (2, text("z0rg")), (3, None)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["score"] >= 0.7 for r in toxicity.score_toxicity(asked, model).collect()} == {1: False, 2: True, 3: False}


def test_further_leaders_lose_no_link_in_a_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LED_SETS", 3)
    draw = random.Random(5)
    words, rows = [f"w{i}" for i in range(150)], []
    for i in range(70):
        own = list(words)
        for at in draw.sample(range(150), draw.randint(0, 4)):
            own[at] = f"own{i}x{at}"
        rows.append((i, " ".join(own)))
    sets = [{tuple(t.split()[k:k + 4]) for k in range(147)} for _, t in rows]
    root = list(range(70))
    for _ in rows:
        root = [min(root[j] for j in range(70) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])) for i in range(70)]
    got = jaccard_join.similarity_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(root))


def test_carried_documents_are_scored_alike(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SCORED_BYTES", 8)
    # The abusive word is made up for this test.
    docs = spark.createDataFrame([(1, "you gr0bble", "a"), (2, None, "b"), (3, "", None), (4, "fine words", "c")], "doc_id bigint, text string, source string")
    hashes = toxicity.split_words(pa.array(["grobble"]), toxicity.LETTERS).hashes
    model = toxicity.ToxicityModel(np.ones((28, 28, 28)), hashes, np.array([0.9]), 0.1)
    plain = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    carried = toxicity.score_toxicity(docs, model, carry=True).collect()
    assert {r["doc_id"]: r["score"] for r in carried} == plain and plain[1] > 0.9 > 0.2 > plain[4]
    assert sorted(tuple(r["document"]) for r in carried) == sorted(map(tuple, docs.collect()))


def test_carried_columns_stay_out_of_python(spark):
    # Arrow has no form for calendar intervals, so a document that holds one can't pass through Python.
    docs = spark.sql("SELECT 1L AS doc_id, 'fine words' AS text, 'en' AS lang, make_interval(1, 2) AS kept")
    model = toxicity.ToxicityModel(np.ones((28, 28, 28)), np.zeros(0, np.uint64), np.zeros(0), 0.1)
    for found in (language_id.predict_language(docs, language_id.fit_languages(docs), carry=True),
                  toxicity.score_toxicity(docs, model, carry=True)):
        assert found.select("doc_id", F.col("document.kept").cast("string")).collect() == [(1, "1 years 2 months")]
