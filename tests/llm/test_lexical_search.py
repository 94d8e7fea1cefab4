"""Ranked search against scores of all pairs, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from ridelake.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, item_id int, score string", "item_id long, text string, doc_id int, term string"


def terms(text):
    kept = re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in kept]


def brute(docs, items, most=10):
    docs = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    total = sum(n for _, _, n in docs)
    holders = Counter(t for _, c, _ in docs for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for i, c, n in docs:
            m = 25 + 75 * n * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score:
                scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:most])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("documents, items", [(8192, 1024), (30, 4)])
def test_ranking_matches_all_pairs(spark, monkeypatch, documents, items):
    monkeypatch.setattr(lexical_search, "DOCUMENTS_PER_PART", documents)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PART", items)
    r = random.Random(2)
    vocabulary = ["".join(r.choice("abcdEÉß9") for _ in range(r.randint(1, 4))) for _ in range(60)]
    text = lambda n: "".join(vocabulary[min(int(r.expovariate(0.1)), 59)] + r.choice([" ", ", ", "\n", " ", "-"]) for _ in range(n))
    docs = [(k, text(r.choice((1, 5, 30, 80)))) for k in range(150)]
    docs += [(k + 200, docs[7][1]) for k in range(40)] + [docs[3], (500, None), (501, ""), (502, " .,! "), (None, docs[0][1]), (503, text(5000))]
    asked = [(k, text(r.choice((1, 4, 25)))) for k in range(15)]
    asked += [asked[0], (None, "ab"), (30, docs[7][1]), (31, None), (32, "-"), (33, "nowhere"), (0, docs[5][1])]
    found = lexical_search.search(spark.createDataFrame([(*d, 1, "x") for d in docs], DOCS),
                                  spark.createDataFrame([(*a, 1, "x") for a in asked], ITEMS))
    assert sorted(map(tuple, found.collect()), key=repr) == brute(docs, asked)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 1, "x")], DOCS), spark.createDataFrame([(1, "a b", 1, "x")], ITEMS)
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
