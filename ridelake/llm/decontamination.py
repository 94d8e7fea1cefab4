"""Find training documents that contain test items of a benchmark, also edited copies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import rows_with, stored
from ridelake.llm.text import LOWER, Hasher, pieces, shingles, words
from ridelake.sources.tables import read_table

#: Bits in the filter that documents are first checked with; its size never depends on the data.
FILTER_BITS = 1 << 26

#: Letters in lower case; ASCII punctuation separates words.
PLAIN = LOWER.copy()
PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word hashes and their bounds by text."""
    for first, data, offsets in pieces(column):
        data = PLAIN[data]
        starts, ends, before = words(data, offsets)
        yield first, Hasher(data).spans(starts, ends), before


def _seeds(texts: DataFrame, key: str, widths: list[int], passing: np.ndarray | None = None) -> DataFrame:
    """Every run of as many words as one of ``widths`` of each text and its place, or those that pass a filter."""
    bits = None if passing is None else texts.sparkSession.sparkContext.broadcast(passing)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, before in _words(batch.column(1)):
                for width in widths:
                    seed, text, place = shingles(hashes, before, width)
                    place = place - before[text]
                    if bits is not None:
                        mark = (seed % np.uint64(FILTER_BITS)).astype(np.int64)
                        keep = np.flatnonzero(bits.value[mark >> 3] >> (mark & 7).astype(np.uint8) & 1)
                        seed, text, place = seed[keep], text[keep], place[keep]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + text)), pa.array(seed.view(np.int64)), pa.array(place)],
                        [key, "seed", "place"])

    return texts.mapInArrow(cut, f"{key} long, seed long, place long")


def _filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each value of the seeds modulo the size of the filter."""
    mark = F.expr(f"pmod(pmod(seed, {FILTER_BITS}) + {FILTER_BITS}, {FILTER_BITS})")
    marks = seeds.select(mark.alias("mark")).distinct().toArrow().column("mark").to_numpy().astype(np.int64)
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    np.bitwise_or.at(bits, marks >> 3, np.left_shift(1, marks & 7).astype(np.uint8))
    return bits


def align(items: list[np.ndarray], passages: list[np.ndarray], gap: float = 0.7, other: float = 0.5) -> np.ndarray:
    """Smith-Waterman scores of pairs of word sequences, as a share of the first one's length.

    An equal word gives 1, another word costs ``other`` and a word that only
    one side has costs ``gap``. All pairs go through the table together, a
    word of the items at a time.
    """
    wide, tall = max(map(len, passages), default=0), max(map(len, items), default=0)
    text, item = np.zeros((len(passages), wide), np.uint64), np.zeros((len(items), tall), np.uint64)
    for k, (a, b) in enumerate(zip(items, passages)):
        item[k, :len(a)], text[k, :len(b)] = a, b
    real, slope = text != 0, gap * np.arange(1, wide + 1)
    row, best = np.zeros((len(passages), wide + 1)), np.zeros(len(passages))
    for k in range(tall):
        word = item[:, k:k + 1]
        new = row[:, :-1] + np.where((text == word) & real, 1.0, -other)
        new = np.maximum(np.maximum(new, row[:, 1:] - gap), 0)
        new = np.maximum.accumulate(new + slope, axis=1) - slope
        row[:, 1:] = np.where(word != 0, new, row[:, 1:])
        best = np.maximum(best, row.max(axis=1))
    return best / np.maximum([len(a) for a in items], 1)


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 4, least: float = 0.5,
                 item_col: str = "item_id") -> DataFrame:
    """Documents that contain a test item, word for word or edited.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_col`` and
    ``text``. Case and punctuation do not count. Every run of ``width`` words
    of an item is a seed. Wherever one occurs, however common it is, the
    passage around it is aligned with the item. Returns ``doc_id``,
    ``item_id``, ``score`` and ``start_word`` (about where the item starts)
    for each pair with a score of at least ``least``; the score is 1 for a
    full copy.

    An edited copy is found if ``width`` words in a row are left of the item
    anywhere in it; one with every ``width``-th word changed is not, though it
    may score over ``least``. Items of fewer than ``width`` words are one
    seed, so they are found wherever all of their words stand in a row. Null
    and empty texts, and rows without an id, match nothing. Rows with one id
    count as one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col("text").cast("string").alias("text")) \
        .where("item_id is not null").dropDuplicates(["item_id"])
    sizes = stored(_item_words(items), "item-words")
    short = sizes.select(F.size("words").alias("size")).where(F.col("size").between(1, width - 1)).distinct().collect()
    seeds = stored(_seeds(items, "item_id", [width]), "item-seeds")
    found = _seeds(docs, "doc_id", [width, *(r["size"] for r in short)], _filter(seeds))
    hits = stored(found.join(seeds.select("seed").distinct(), "seed", "left_semi"), "seed-hits")

    near = hits.join(seeds.withColumnRenamed("place", "offset"), "seed").join(sizes.select("item_id", F.size("words").alias("size")), "item_id")
    start = F.col("place") - F.col("offset")
    windows = near.groupBy("doc_id", "item_id", F.floor(start / F.greatest(F.col("size") / 2, F.lit(1))).alias("part")) \
        .agg(F.min(start).alias("low"), F.max(start + F.col("size")).alias("high"), F.first("size").alias("size"))
    windows = stored(windows.join(sizes, "item_id").select(
        "doc_id", F.struct("item_id", (F.col("low") - F.col("size") / 2).cast("long").alias("low"),
                           (F.col("high") + F.col("size") / 2).cast("long").alias("high"), "words").alias("window")), "passages")
    return _aligned(docs, windows, least).where(F.col("score") >= least).groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"), F.max_by("start_word", "score").alias("start_word"))


def _item_words(items: DataFrame) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, before in _words(batch.column(1)):
                own = [hashes[a:b].view(np.int64) for a, b in zip(before[:-1], before[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(own)), pa.array(own, pa.list_(pa.int64()))], ["item_id", "words"])

    return items.mapInArrow(split, "item_id long, words array<long>")


def _aligned(docs: DataFrame, windows: DataFrame, least: float) -> DataFrame:
    """The score of each window of a document against its item, where it can reach ``least``.

    A word of the item adds 1 at most, so a passage that lacks too many of
    them needs no alignment. Equal passages of a run of texts are aligned once.
    """
    per_doc = windows.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, before in _words(batch.column("text")):
                found, pairs = [], {}
                for k in range(len(before) - 1):
                    own = hashes[before[k]:before[k + 1]]
                    for w in batch.column("windows")[first + k].as_py():
                        low, item = max(w["low"], 0), np.array(w["words"], np.int64).view(np.uint64)
                        passage = own[low:max(w["high"], 0)]
                        if np.isin(item, passage).sum() / len(item) >= least:
                            pair = pairs.setdefault((w["item_id"], passage.tobytes()), (len(pairs), item, passage))
                            found.append((batch.column("doc_id")[first + k].as_py(), w["item_id"], low, pair[0]))
                if found:
                    _, items, passages = zip(*pairs.values())
                    scores = np.concatenate([align(items[k:k + 500], passages[k:k + 500]) for k in range(0, len(items), 500)])
                    ids, item_ids, lows, pair = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(item_ids), pa.array(scores[list(pair)]), pa.array(lows)],
                                                     ["doc_id", "item_id", "score", "start_word"])

    return rows_with(docs, per_doc).join(per_doc, "doc_id").mapInArrow(score, "doc_id long, item_id long, score double, start_word long")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark table, with the item and the score."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
