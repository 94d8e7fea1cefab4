"""The stages from documents to token files, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, times int, label string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose and junk, with copies, a test item inside a document, and odd rows."""
    r = random.Random(3)
    path = str(tmp_path_factory.mktemp("tables"))
    syllables = {"en": ["the", "ing", "ed", "wh", "ou"], "fr": ["le", "eux", "que", "oi", "é"]}
    word = lambda lang: "".join(r.choice(syllables[lang]) for _ in range(r.randint(1, 3)))
    prose = lambda lang, n: " ".join(word(lang) for _ in range(n)) + "."
    junk = lambda n: " ".join(r.choice(["$$$", "||", "CLICK", "!!!", "99"]) for _ in range(n))
    item = prose("en", 40)
    rows = [(k, prose("fr" if k % 5 == 0 else "en", 60), "fr" if k % 5 == 0 else "en") for k in range(200)]
    rows += [(k, junk(60), "en") for k in range(200, 300)]
    rows += [(300, rows[3][1] + " again", "en"), (301, prose("en", 30) + " " + item, "en"), (302, None, None), (None, rows[8][1], "en"), (303, "", "en")]
    table = spark.createDataFrame([(i, t, lang, "web", 1, 2, "x") for i, t, lang in rows], SCHEMA)
    table.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200)) for k in range(300)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept.append([r["doc_id"] for r in docs.collect()])
    good, single, clean, mixed = kept
    assert not {*range(200, 300)} & set(good) and {*range(200), 300, 301} <= set(good)
    assert {3, 301} <= set(single) and 300 not in single
    assert 301 not in clean and set(single) - set(clean) == {301}
    assert set(mixed) == set(clean) and sum(i is not None and i % 5 == 0 for i in mixed) > sum(i is not None and i % 5 == 0 for i in clean)
    tokens = corpus_pipeline.write_tokens(spark, docs, folder)
    assert tokens.count() == len(mixed)


def test_pipeline_without_documents(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
