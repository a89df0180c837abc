"""The stages of the corpus pipeline and their chain, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, n_words int, benchmark_items string, _row_key string"
ITEM = " ".join(f"bo{chr(97 + i % 26)}ba{chr(97 + i // 2 % 26)}" for i in range(30))


def made_up_documents() -> tuple[list[tuple], dict[str, int]]:
    """200 clean texts of two invented languages, and one document for each thing that a stage looks for."""
    rng = random.Random(12)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(3, 8)))
    vocabulary = {"xx": [word("abeiklmno") for _ in range(900)], "yy": [word("cdghprstu") for _ in range(900)]}
    prose = lambda lang, n=120: " ".join(rng.choices(vocabulary[lang], k=n))
    texts = [(prose(lang), lang) for lang in ["xx", "yy"] * 100]
    planted = {
        "foreign": (" ".join(word("абвгдежз") for _ in range(100)), None), "empty": ("", "xx"), "null": (None, None),
        "copy": texts[7], "passage": (f"{prose('xx')} {' '.join(texts[8][0].split()[20:90])} {prose('xx')}", "xx"),
        "leak": (f"{prose('xx')} {ITEM} {prose('xx')}", "xx"),
    }
    rows = [(i, text, lang, "s", len(text or ""), "own", i, "b", "k") for i, (text, lang) in enumerate([*texts, *planted.values()])]
    return rows, {name: 200 + i for i, name in enumerate(planted)}


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage returns when given what the one before it kept."""
    folder = str(tmp_path_factory.mktemp("documents"))
    rows, planted = made_up_documents()
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    results = {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.materialize(stage(spark, docs, folder), "stage")
        results[name] = docs
    return folder, rows, planted, results


def ids(docs) -> set[int]:
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_each_stage_drops_what_it_looks_for_and_nothing_else(stages):
    _, rows, planted, results = stages
    left = {r[0] for r in rows}
    for name, gone in [("language identification", ["foreign", "empty", "null"]), ("near copies", ["copy"]), ("repeated passages", []), ("benchmark leaks", ["leak"])]:
        left -= {planted[kind] for kind in gone}
        assert ids(results[name]) == left, name
    assert ids(results["packing"]) == left


def test_kept_rows_keep_their_columns(stages):
    _, rows, planted, results = stages
    given = {r[0]: r for r in rows}
    kept = results["benchmark leaks"]
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    for r in kept.collect():
        if r.doc_id != planted["passage"]:
            assert tuple(r) == given[r.doc_id]
        else:
            words = given[r.doc_id][1].split()
            assert r.text == " ".join(words[:120] + words[190:]) and r.n_chars == len(r.text) and tuple(r)[5:] == given[r.doc_id][5:]


def test_run_chains_all_stages(spark, stages, tmp_path):
    folder, _, _, results = stages
    packed = pipeline.run(spark, folder)
    assert sorted(packed.select("doc_id").distinct().collect()) == sorted(results["packing"].select("doc_id").distinct().collect())
    total = lambda rows: sum(r["length"] for r in rows.select("length").collect())
    assert total(packed) == total(results["packing"]) > 200 * 120
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).isEmpty()
