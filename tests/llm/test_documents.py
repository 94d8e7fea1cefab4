"""Document operators on small texts made up for the tests, with odd rows among them."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import components, decontamination, exact_dedup, line_dedup, mixing, ngram_join, quality, storage, token_files
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, n int, size string, mark int"
ODD = [(None, None, 1, "x", 2), (None, "one two", 1, None, None), (900, "", 1, "x", 2), (901, " \n\t ", 1, "x", 2), (902, "Word", 1, "x", 2)]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdefghé") for _ in range(r.randint(2, 5)))
    bases = [[word() for _ in range(r.choice((30, 60, 90)))] for _ in range(12)]
    out = []
    for k in range(120):
        words = list(r.choice(bases))
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = word()
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*((k, t, 1, "x", 2) for k, t in enumerate(texts)), *ODD], SCHEMA)


def brute_groups(texts, width, percent):
    sets = []
    for t in texts:
        w = t.split()
        sets.append({tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (2, 60)])
def test_near_copies_match_all_pairs(docs, texts, width, percent):
    got = [tuple(r) for r in ngram_join.near_copies(docs, width, percent).collect()]
    assert {r for r in got if r[0] is not None and r[0] < 900} == brute_groups(texts, width, percent)
    assert {(900, 0, 900), (901, 0, 901), (902, 1, 902), (None, 0, None), (None, 1, None)} <= set(got)
    assert len(got) == len(texts) + len(ODD)


def test_near_copies_linked_through_repeated_and_missing_ids(spark):
    r = random.Random(5)
    text = lambda: [str(r.randrange(10**6)) for _ in range(60)]
    changed = lambda words, *at: " ".join("x" if k in at else w for k, w in enumerate(words))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(5, changed(a)), (5, changed(b)), (1, changed(a)), (2, changed(b, 0)),  # 5 has two texts
            (10, changed(c)), (None, changed(c, 0, 1, 2)), (11, changed(c, 0, 1, 2, 57, 58, 59)),  # linked only through the row without an id
            (20, changed(d)), (20, changed(d)), (20, ""), (None, changed(e)), (None, changed(e, 0))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((x["doc_id"], x["component_id"]) for x in ngram_join.near_copies(docs, 4, 85).collect()), key=str)
    assert got == sorted([(5, 1), (5, 1), (1, 1), (2, 1), (10, 10), (None, 10), (11, 10), (20, 20), (20, 20), (20, 20), (None, None), (None, None)], key=str)


def test_whole_sets_are_made_once_for_both_sides_of_the_pairs(spark, docs):
    large = spark.newSession()
    large.conf.set("spark.sql.adaptive.enabled", "false")
    texts = large.createDataFrame(docs.select("doc_id", "text").collect(), "doc_id long, text string")
    sets = ngram_join._profiles(texts, 5, 80).where("n > 1").withColumns({"first": F.col("doc_id"), "node": F.col("doc_id")})
    pairs = sets.alias("x").join(sets.alias("y"), F.expr("x.node < y.node")).selectExpr("x.node as a", "y.node as b")
    plan = ngram_join._verified(pairs, texts, sets, 5, 80)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow whole_sets") == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([*((k, k + 1) for k in range(60)), (5, 5), (100, 90), (None, 3)], "a long, b long")
    got = dict(map(tuple, components.connected_components(links).collect()))
    assert got == {**dict.fromkeys(range(61), 0), 90: 90, 100: 90}


def test_components_of_settled_links_take_no_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, label: written.append(label) or storage.stored(df, label))
    links = spark.createDataFrame([(3, 1), (1, 7), (7, 1), (9, 4)], "a long, b long")
    assert dict(map(tuple, components.connected_components(links).collect())) == {1: 1, 3: 1, 7: 1, 4: 4, 9: 4}
    assert len(written) == 1


def test_token_files_round_trip(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", path, end_id=2, shard_ids=500)
    shards = token_files.read_token_files(spark, f"{scratch}/tokens")
    rows = {r["doc_id"]: r for r in token_files.documents_in(shards).where("doc_id is not null").collect()}
    first = shards.orderBy("shard").first()
    shard = token_files.TokenShard(first["n_ids"], first["zeros"], first["planes"], first["ones"])
    start, tokenizer = min(r["start"] for r in rows.values()), Tokenizer.from_file(path)
    for doc_id, text in [*enumerate(texts), (900, ""), (901, " \n\t "), (902, "Word")]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        row = rows[doc_id]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        if start + len(ids) <= first["n_ids"]:
            assert [shard.access(start + k) for k in range(len(ids))] == ids
        start += len(ids)
    every = [shard.access(k) for k in range(first["n_ids"])]
    for token in {every[0], every[-1], 2, 49999}:
        assert shard.count(token) == every.count(token)
        assert shard.find(token, every.count(token)) == -1
    assert shard.find(2, 1) == [k for k, t in enumerate(every) if t == 2][1]


def test_added_tokens_are_single_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, r = Tokenizer.from_file(path), random.Random(6)
    parts = ["<|endoftext|>", "<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "a", " word", "é", "12", ",", "|", "<"]
    texts = ["a <|endoftext|> b", "", *("".join(r.choice(parts) for _ in range(r.randint(1, 12))) for _ in range(3000))]
    encoded = [t.encode() for t in texts]
    ids, sizes = token_files.Encoder(path).encode(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]))
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert 50256 in want[0]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_text_with_more_stretches_than_the_table_holds(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files.Encoder, "SLOTS", 64)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["start here", " ".join(map(str, range(1000))), "", "1 2 end"]
    ids, sizes = token_files.Encoder(path).encode(np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0, *map(len, texts)]))
    want = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == want


def peak_bytes(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_long_batches_are_hashed_and_encoded_in_little_memory():
    r = random.Random(9)
    words = ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(5000)]
    texts = pa.array([" ".join(r.choices(words, k=300)) for _ in range(2500)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    assert texts.nbytes > 4e6
    assert peak_bytes(lambda: [None for _ in ngram_join._shingle_runs(batch, 5)]) < 4e7
    path, data = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), np.frombuffer(texts[0].as_py().encode(), np.uint8)
    assert peak_bytes(lambda: token_files.Encoder(path).encode(data, np.array([0, len(data)]))) < 6e7


def test_encoder_keeps_its_stretches_when_its_table_grows(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files.Encoder, "FIRST_SLOTS", 4)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = token_files.Encoder(path), Tokenizer.from_file(path)
    for text in ("a first text", " ".join(map(str, range(1000))), "a first text", " ".join(map(str, range(5000)))):
        ids, _ = encoder.encode(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder._used == np.count_nonzero(encoder._keys) <= len(encoder._keys) // 2


def test_leaks_found_when_edited(spark):
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    item = [word() for _ in range(40)]
    edited = [word() if k % 8 == 7 else w for k, w in enumerate(item) if k % 13 != 12]
    around = lambda words: " ".join([word() for _ in range(50)] + words + [word() for _ in range(50)])
    rows = [(1, around(item), 1), (2, around([w.upper() + "," for w in item]), 1), (3, around(edited), 1), (4, around([]), 1),
            (5, around(item[:6]), 1), (6, None, 1), (7, "", 1), (None, around(item), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (None, "x"), (9, " ".join(item))], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]): x["score"] for x in decontamination.contaminated(docs, benchmark).collect()}
    assert set(found) == {(1, 9), (2, 9), (3, 9)}
    assert found[1, 9] == found[2, 9] == pytest.approx(1)
    assert found[3, 9] < 0.95


def test_leaks_found_when_edited_copies_are_common(spark):
    r = random.Random(9)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    item = [word() for _ in range(30)]
    edited = [word() if k % 6 == 5 else w for k, w in enumerate(item)]
    around = lambda words: " ".join([word() for _ in range(20)] + words + [word() for _ in range(20)])
    docs = spark.createDataFrame([(0, around(item)), *((k, around(edited)) for k in range(1, 20)), *((k, " ".join(edited)) for k in range(20, 30))],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    found = {x["doc_id"]: x["score"] for x in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {0: pytest.approx(1), **dict.fromkeys(range(1, 30), pytest.approx((25 - 4 * 0.5) / 30))}


def test_short_items_found_inside_documents(spark):
    docs = spark.createDataFrame([(1, "so the Blue, whale sings at night"), (2, "whale blue"), (3, "blue whale"), (4, "a whale of a time"),
                                  (5, "one two three four five")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "blue whale"), (8, "time"), (9, "two three four")], "item_id long, text string")
    found = {(x["doc_id"], x["item_id"]): x["score"] for x in decontamination.contaminated(docs, benchmark).collect()}
    assert found == dict.fromkeys([(1, 7), (3, 7), (4, 8), (5, 9)], pytest.approx(1))


def test_quality_of_held_out_documents(spark):
    folder = f"{data_root()}/sf0.1"
    rows = quality.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(rows) > 500
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.97


def test_quality_without_labels(spark, docs):
    model = quality.fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert {r["score"] for r in quality.score_quality(docs, model).collect()} == {0.5}
    assert quality.good_documents(docs, model).count() == docs.count()


def test_mix_meets_its_targets(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    labelled = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "lang as domain")
    wish = {"en": 0.4, "de": 0.3, "fr": 0.2, "es": 0.1}
    rates = mixing.mixing_rates(docs, labelled, wish).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (rates.rate >= 0).all()
    tokens = (rates.rate * rates.n_tokens).groupby(rates.lang).sum()
    for lang, share in wish.items():
        assert abs(tokens[lang] / tokens.sum() - share) < 0.05


def test_mix_of_odd_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert {round(r["rate"], 6) for r in mixing.mixing_rates(docs, none).collect()} == {1.0}


def test_odd_rows_and_empty_tables(spark, docs):
    copies = exact_dedup.exact_copies(docs).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in copies if r["text_sha256"].startswith("e3b0c442")} == {(None, 900, 2), (900, 900, 2)}
    assert line_dedup.drop_frequent_lines(docs).count() == docs.count()
    empty = spark.createDataFrame([], SCHEMA)
    labels, items = spark.createDataFrame([], "doc_id long, quality int"), spark.createDataFrame([], "item_id long, text string")
    for result in (exact_dedup.exact_copies(empty), line_dedup.drop_frequent_lines(empty), ngram_join.near_copies(empty),
                   decontamination.contaminated(empty, items), quality.score_quality(empty, quality.fit_quality(empty, labels)),
                   mixing.mixing_rates(empty, labels.selectExpr("doc_id", "'a' as domain"))):
        assert result.count() == 0
