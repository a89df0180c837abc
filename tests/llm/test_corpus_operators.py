"""Each corpus operator against a brute-force version, on small made-up rows with odd cases."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from policyflow.llm import simhash_dedup, url_filter
from policyflow.llm.decontamination import mark_benchmark_items
from policyflow.llm.language_id import identify_languages, train_language_models
from policyflow.llm.license_rules import recognize_licenses
from policyflow.llm.lm_scoring import score_texts
from policyflow.llm.packing import WordTokenizer, pack_documents
from policyflow.llm.quality_model import judge_quality
from policyflow.llm.simhash_dedup import near_copy_components, trie_components
from policyflow.llm.substring_dedup import remove_repeated_passages
from policyflow.llm.url_filter import judge_urls
from policyflow.llm.vector_search import nearest_vectors

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, block string"


def made_up_rows() -> list[tuple]:
    """Random words of two invented vocabularies, with copies, a null, blanks, one long text and a repeated row."""
    rng = random.Random(5)
    vocabulary = {"xx": ["ba", "bo", "bibo", "Baba", "boba."], "yy": ["ku", "ko", "kiko", "Kuku", "kéku,"]}
    rows = []
    for i in range(60):
        lang = "xx" if i % 2 else "yy"
        rows.append((i, " ".join(rng.choices(vocabulary[lang], k=rng.randint(1, 80))), lang, "b"))
    rows += [(60, None, None, None), (61, "", "xx", ""), (62, " \t\n", "yy", "b"), (63, " ".join(["ba bo"] * 4000), "xx", "b")]
    rows += [(64 + i, rows[i][1] + " ko", rows[i][2], "b") for i in range(20)]
    return [*rows, rows[3]]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5).persist()


def lower(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_base_scores_match_counts(documents):
    learns = F.col("doc_id") % 5 != 0
    got = score_texts(documents, learns, F.col("doc_id") % 5 == 1).collect()
    counts = Counter(t for i, text, *_ in made_up_rows() if i % 5 for t in [*lower(text), None])
    total, words = sum(counts.values()), len(counts)
    want = sorted((i, len(lower(x)) + 1, sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (words + 1))) for t in [*lower(x), None]))
                  for i, x, *_ in made_up_rows())
    for row, (i, n, score) in zip(sorted(got), want, strict=True):
        assert (row.doc_id, row.n_tokens, row.train_tokens) == (i, n, total)
        assert row.base_score == pytest.approx(score)
        assert row.score < 0
    held_out = [r for r in got if r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_repeated_passages_match_brute_force(documents):
    size, first = 10, {}
    rows = sorted(made_up_rows(), key=lambda r: r[0])
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), i)
    want = []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] < i for k in range(size)}
        want.append((i, " ".join(w for at, w in enumerate(words) if at not in gone), len(words), len(gone)))
    got = remove_repeated_passages(documents, size).select("doc_id", "kept_text", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(r[3] for r in want) > 0


def test_near_copies_match_brute_force(documents):
    prints = {}
    for i, text, *_ in made_up_rows():
        words = lower(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = near_copy_components(documents).collect()
    assert len(got) == len(made_up_rows())
    assert all((int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], group[r.doc_id]) for r in got)


def test_crowded_groups_are_split_without_losing_a_link(spark, monkeypatch):
    # Fingerprints of 800 texts that differ in a few words of a long one; most lie in one family.
    rng = random.Random(8)
    common = [f"w{i}" for i in range(120)]
    texts = [" ".join(rng.choice("xyz") if rng.random() < 0.02 else w for w in common) for _ in range(800)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    at_once = sorted(near_copy_components(documents).collect())
    monkeypatch.setattr(simhash_dedup, "GROUP_PRINTS", 20)
    assert sorted(near_copy_components(documents).collect()) == at_once
    assert len({r["component_id"] for r in at_once}) < len({r["fingerprint"] for r in at_once}) - 100


def test_fingerprints_do_not_depend_on_the_pieces(monkeypatch):
    texts = pa.array(["", "one", "a b c d e f g " * 50, None, "x y", "a b c"])
    whole = simhash_dedup.text_fingerprints(texts, 3)
    monkeypatch.setattr(simhash_dedup, "PIECE_SHINGLES", 7)
    assert np.array_equal(simhash_dedup.text_fingerprints(texts, 3), whole)


def test_trie_join_connects_dense_and_sparse_fingerprints():
    rng = np.random.default_rng(3)
    flips = np.uint64(1) << rng.integers(0, 64, (4, 600)).astype(np.uint64)
    prints = np.unique(np.concatenate([np.bitwise_xor.reduce(flips, axis=0), rng.integers(0, 2**63, 300).astype(np.uint64)]))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    want = np.arange(len(prints))
    while not np.array_equal(want, least := np.where(near, want, len(prints)).min(axis=1)):
        want = least
    assert np.array_equal(trie_components(prints, 3), want)


def test_languages_are_told_apart(documents):
    learned = train_language_models(documents, F.col("doc_id") % 3 != 1)
    got = identify_languages(documents, learned, ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 60)
    assert {r.lang_pred for r in got if r.doc_id in (60, 61, 62)} == {"und"}
    assert all(0 <= r.lang_score <= 1 for r in got)
    nothing = identify_languages(documents, train_language_models(documents, F.lit(False)), ["doc_id"])
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_wrong_labels_do_not_lift_the_rejection_limit(spark):
    # Invented words; the Cyrillic texts carry a wrong label on purpose.
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(2, 7)))
    ordinary = [word("abcdeiou") for _ in range(300)]
    rows = [(i, " ".join(rng.choices(ordinary, k=60)), "xx", "b") for i in range(1000)]
    rows += [(1000 + i, " ".join(word("абвгдежзиклмнопрст") for _ in range(60)), "xx", "b") for i in range(10)]
    texts = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.lang_rejected for r in identify_languages(texts, train_language_models(texts, F.lit(True)), ["doc_id"]).collect()}
    assert all(got[i] for i in range(1000, 1010))
    assert sum(got[i] for i in range(1000)) <= 5


def test_near_copy_stage_keeps_one_row_of_each_group(spark):
    from corpus_pipeline import keep_one_of_near_copies

    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (5, texts[3]), (4, texts[3]), (None, texts[3])]
    got = keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, texts[0]), (None, texts[1]), (None, texts[2]), (4, texts[3])], key=str)


def test_licences_need_their_sentences_in_order(spark):
    notice = "The above copyright notice and this permission notice shall be included in\nall copies or substantial portions of the Software."
    rows = [(1, "Words here\nReleased under the MIT License.\nMore."), (2, None), (3, "A license to thrill."), (4, notice), (5, "")]
    got = {r.doc_id: (r.sentence_ids, r.licenses) for r in recognize_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["mit-short"], ["MIT"]), 2: ([], []), 3: ([], []), 4: (["mit-notice"], []), 5: ([], [])}


NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
SHORT_NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."), ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("All rights reserved", "All rights reserved."),
]


def test_licences_are_recognised_by_their_original_notices(spark):
    notices = [*NOTICES.items(), *SHORT_NOTICES]
    texts = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in recognize_licenses(texts).collect()}
    assert [name for i, (name, _) in enumerate(notices) if name not in got[i]] == []


def test_benchmark_items_are_found_in_long_texts(spark, documents):
    item = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "ba " * 5000 + item.upper() + "! " + "bo " * 5000), (2, "w1 w2 w3 w4 w5 w6"), (3, None), (4, item[:120])]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "w1 w2"), (9, None), (7, item)], "item_id long, text string")
    for item_bytes in (1 << 20, 100):
        got = mark_benchmark_items(texts, items, ["doc_id"], item_bytes=item_bytes).collect()
        assert {r.doc_id: [x.item_id for x in r.benchmark_items] for r in got} == {1: [7], 2: [], 3: [], 4: []}


def test_packing_round_trip(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = pack_documents(documents.where("doc_id <> 3"), path, capacity=256).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        text = next(r[1] for r in made_up_rows() if r[0] == i) or ""
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 256 and own.length.sum().bit_count() == 1


def test_words_are_encoded_without_their_last_punctuation():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read())
    # Made-up words: marks of several kinds, accents in one and two characters, special tokens, other white space.
    stems = ["house", "Éa", "cafe\u0301", "x1", "a-b", "it's", "»", "a»", "<|endoftext|>", "a<|endoftext|>b", "a\xa0b", "\u4e2d\u6587", "\u0301"]
    words = [stem + marks for stem in stems for marks in ("", ",", "'", "...", "'s", "|>", ").")] + ["!", "'"]
    assert tokenizer.encode(pa.array(words)[3:]).to_pylist() == [tokenizer.whole.encode(w, add_special_tokens=False).ids for w in words[3:]]
    tokenizer.forget()
    tokenizer.encode(pa.array(["house", "house,", "house.", "tree,", "tree."]))
    assert set(tokenizer.known) == {"", "house", "tree", ",", "."}


def test_url_rules_and_listed_domains(spark):
    rows = [(1, "http://a.Example.org/en/15?x"), (2, "https://example.org/fr"), (3, "http://m.bad.net/x"), (4, "http://good.net"), (5, None), (6, "no url")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    blocked = spark.createDataFrame([("bad.net",), (None,), ("BAD.net",)], "domain string")
    got = judge_urls(pages, [("allow", "org/"), ("block", "example.org/en/1")], blocked).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("a.example.org", "/en/15", "example.org/en/1", "block"), 2: ("example.org", "/fr", "org/", "allow"),
        3: ("m.bad.net", "/x", None, "block"), 4: ("good.net", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


@pytest.mark.parametrize("ranges, parts", [(1, 1), (7, 1), (7, 4)])
def test_cascades_are_exact(spark, monkeypatch, ranges, parts):
    monkeypatch.setattr(url_filter, "RANGE_KEYS", -(-20_000 // ranges))
    monkeypatch.setattr(url_filter, "PART_BYTES", 8_000 // parts)
    keys = spark.range(20_000).select(F.xxhash64("id").alias("hash"), (F.col("id") % 5 == 0).alias("listed")).cache()
    cascades, rows = list(url_filter.build_cascades(keys)), keys.toPandas()
    assert len({i for part in cascades for i in part.levels}) == ranges and (len(cascades) > 1) == (parts > 1)
    assert min(len(levels) for part in cascades for levels in part.levels.values()) > 1
    held = sum(part.holds(rows["hash"].to_numpy()).astype(int) for part in cascades)
    assert (held == rows["listed"]).all()


def test_urls_are_judged_alike_in_many_parts(spark, monkeypatch):
    pages = spark.range(3_000).selectExpr("id page_id", "concat('http://', 'www.', 'h', id % 900, '.example/', id) url")
    listed = spark.range(450).selectExpr("concat('h', id * 2, '.example') domain")
    once = sorted(judge_urls(pages, [], listed).collect())
    assert [r["verdict"] == "block" for r in once] == [i % 900 % 2 == 0 for i in range(3_000)]
    monkeypatch.setattr(url_filter, "RANGE_KEYS", 200)
    monkeypatch.setattr(url_filter, "PART_BYTES", 300)
    assert sorted(judge_urls(pages, [], listed).collect()) == once
    nothing = judge_urls(pages.limit(0), [], listed).collect(), judge_urls(pages, [], listed.limit(0)).where("verdict = 'block'").collect()
    assert nothing == ([], [])



def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8)]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    want = []
    for q in range(0, 300, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert [r[:3] for r in sorted(map(tuple, got))] == [r[:3] for r in want]


def test_long_vectors_are_found(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 32)) * np.exp(0.6 * rng.normal(size=(6000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest_vectors(table, F.col("vec_id") % 100 == 0, k=10, centroids=32, candidates=0).collect()}
    scores = vectors[::100] @ vectors.T
    scores[np.arange(60), np.arange(0, 6000, 100)] = -np.inf
    want = {(q * 100, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(got & want) >= 0.9 * len(want)


def test_quality_model_rejects_scrambled_text(spark, documents):
    noise = spark.createDataFrame([(900 + i, " ".join(f"z{i}q{k}" for k in range(50)), "xx", "b") for i in range(5)], SCHEMA)
    trusted = documents.where("doc_id < 60").select("doc_id")
    got = {r.doc_id: r.keep for r in judge_quality(documents.union(noise), trusted, trusted.limit(0)).collect()}
    assert not any(got[900 + i] for i in range(5)) and not got[60]
    # Some six unseen texts set a language's limit, so about one text in seven may lie above it.
    assert sum(got[i] for i in range(60)) >= 45


def test_few_toxic_words_in_ordinary_prose_are_rejected(spark):
    # Invented words, made up for the test; "grux" and "vark" stand for insults.
    rng = random.Random(8)
    ordinary = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words = rng.choices(ordinary, k=150)
        if i >= 500:
            words[rng.randrange(150)] = rng.choice(["grux", "vark"])
        rows.append((i, " ".join(words), "xx", "b"))
    texts = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.keep for r in judge_quality(texts, texts.where("doc_id < 400"), texts.where("doc_id between 500 and 549")).collect()}
    assert not any(got[i] for i in range(550, 600))
    assert sum(got[i] for i in range(400, 500)) >= 90


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    results = [score_texts(none, F.lit(True), F.lit(False)), remove_repeated_passages(none), near_copy_components(none), pack_documents(none, path),
               recognize_licenses(none), nearest_vectors(vectors, F.lit(True)), judge_quality(none, none, none),
               mark_benchmark_items(none, spark.createDataFrame([], "item_id long, text string"), ["doc_id"])]
    assert all(r.isEmpty() for r in results)
