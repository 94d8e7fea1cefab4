"""Repeated passages against a count of all strings of the least length."""

import random
from collections import Counter

import numpy as np
import pytest

from ridelake.llm import repeated_passages as passages
from tests.conftest import data_root


def expected(texts, least):
    """Removed flags of each text, from a count of every string."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[k:k + least] for t in texts for k in range(len(t) - least + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - least + 1):
            if count[t[k:k + least]] > 1:
                gone[k:k + least] = True
        runs = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        out.append((len(t), int(gone.sum()), runs, np.frombuffer(t, np.uint8)[~gone].tobytes()))
    return out


def made_up(seed):
    """Small texts that share passages, also periodic ones."""
    r = random.Random(seed)
    parts = ["".join(r.choice("abé ") for _ in range(r.randint(5, 60))) for _ in range(12)] + ["a" * 90, "xy" * 40]
    return [None, "", "short", *("".join(r.choice(parts) for _ in range(r.randint(1, 6))) for _ in range(40))]


@pytest.mark.parametrize("seed, block_spans", [(1, 2000), (2, 2000), (3, 2)])
def test_made_up_texts(spark, monkeypatch, seed, block_spans):
    monkeypatch.setattr(passages, "BLOCK_SPANS", block_spans)
    texts = made_up(seed)
    docs = spark.createDataFrame([(k if k else None, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, mark int")
    got = passages.drop_repeated_passages(docs, least=24).collect()
    want = {(k if k else None, *row) for k, row in enumerate(expected(texts, 24))}
    assert {(r[0], r[1], r[2], r[3], bytes(r[4])) for r in got} == want
    assert len(got) == len(texts)


def test_rows_without_an_id_share_passages(spark):
    r = random.Random(7)
    some = lambda n: "".join(r.choice("abcdefgh") for _ in range(n))
    shared = [some(60) for _ in range(6)]
    texts = [some(40) + shared[k % 6] + some(40) for k in range(12)] + [some(30) + shared[0] + some(30)]
    ids = [None] * 6 + list(range(3)) + [None] * 3 + [20]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = [(x[0], x[1], x[2], x[3], bytes(x[4])) for x in passages.drop_repeated_passages(docs, least=24).collect()]
    assert sorted(got, key=repr) == sorted(((k, *row) for k, row in zip(ids, expected(texts, 24))), key=repr)


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    rows = docs.collect()
    want = {(r.doc_id, *x) for r, x in zip(rows, expected([r.text for r in rows], 200))}
    assert {(r[0], r[1], r[2], r[3], bytes(r[4])) for r in passages.drop_repeated_passages(docs).collect()} == want


def test_interval_expansion():
    r = np.random.default_rng(5)
    for n, least in ((2, 1), (300, 3), (2000, 9), (3000, 40)):
        data = r.integers(97, 100, n).astype(np.uint8)
        data[n // 2:n // 2 + n // 5] = data[:n // 5]
        data[-1] = passages.BREAK
        text = data.tobytes()
        count = Counter(text[k:k + least] for k in range(n - least + 1))
        got = passages.repeated_starts(data, least)[:n - least + 1]
        assert got.tolist() == [count[text[k:k + least]] > 1 for k in range(n - least + 1)]


def test_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
