"""Ranked search by words: the documents that match each of many query texts best."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.parts import parts_for, search_in_parts
from ridelake.llm.storage import stored
from ridelake.llm.text import LOWER, Hasher, pieces, words
from ridelake.sources.tables import read_table

#: Letters, digits and all bytes above 127 make terms; everything else separates them.
TERM_BYTES = np.where([chr(b).isalnum() or b > 127 for b in range(256)], LOWER, 32).astype(np.uint8)
#: Expected documents and items of one task.
DOCUMENTS_PER_PART = 8192
ITEMS_PER_PART = 1024
#: Marks that stand for the terms of all items; a broadcast set never has more, whatever the items.
TERM_MARK_BITS = 20


def _terms(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each distinct term with a mark, and the number of all terms of each text."""
    data = TERM_BYTES[data]
    starts, ends, before = words(data, offsets)
    hashes = Hasher(data).spans(starts, ends).view(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    if marks is not None:
        keep = marks[hashes.view(np.uint64) >> np.uint64(64 - TERM_MARK_BITS)]
        text, hashes = text[keep], hashes[keep]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    new = np.flatnonzero(new)
    return text[new], hashes[new], np.diff(new, append=len(text)), np.diff(before)


def count_terms(rows: DataFrame, marks: np.ndarray | None = None) -> DataFrame:
    """Distinct terms of each text with their counts.

    ``rows`` has a long ``id`` and a ``text``. Returns ``id``, ``length`` (terms
    with repeats), ``terms`` (hashes) and ``times``. With ``marks``, only terms
    whose mark is set are listed; the length counts all. A null text has no
    terms.
    """
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text")):
                text, hashes, times, length = _terms(data, offsets, shared.value)
                at = pa.array(np.searchsorted(text, np.arange(len(length) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(length)), pa.array(length), pa.ListArray.from_arrays(at, hashes),
                     pa.ListArray.from_arrays(at, times)], ["id", "length", "terms", "times"])

    return rows.select("id", "text").mapInArrow(count, "id long, length long, terms array<long>, times array<long>")


class PostingLists:
    """For each term the documents that hold it, with the highest impact of any range of them.

    An impact is the part of a term's score that doesn't depend on the query.
    Level k of the range table holds, for each posting, the highest of the
    2**k impacts from there on, so two look-ups answer any range.
    """

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, n_documents: int):
        order = np.argsort(term * n_documents + document)
        #: Postings by term and then document; the key holds both.
        self.key, self.n = (term * n_documents + document)[order], n_documents
        self.impact = impact[order]
        # An impact has at most 20 bits; the posting comes along in the lower ones.
        level = self.impact << 32 | np.arange(len(order))
        self.levels = [level]
        longest = np.bincount(term).max(initial=1)
        while 1 << len(self.levels) <= longest:
            half = 1 << len(self.levels) - 1
            level = level.copy()
            np.maximum(level[:-half], self.levels[-1][half:], out=level[:-half])
            self.levels.append(level)
        self.table = np.stack(self.levels)

    def highest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Impact and posting of the highest impact in each range of postings; 0 for an empty range."""
        size = end - first
        level = np.frexp(np.maximum(size, 1))[1] - 1
        some = size > 0
        first, last = np.where(some, first, 0), np.where(some, end - (1 << level), 0)
        return np.where(some, np.maximum(self.table[level, first], self.table[level, last]), 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the highest weighted sum of impacts, and these sums; equal ones by document.

        Ranges of documents are searched by the highest sum that any document
        in them could reach, the sum of the highest impact of each term. A
        range is split at the document with the highest impact, which is
        scored, until no range left can reach the best documents so far.
        """
        base, weights = (terms * self.n)[:, None], weights[:, None]
        # One row for each term and one column for each range; ranges stay in order, which keeps look-ups close together.
        first, end = np.searchsorted(self.key, base), np.searchsorted(self.key, base + self.n)
        low = np.zeros(1, np.int64)
        top = self.highest(first, end)
        bound = ((top >> 32) * weights).sum(0)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        width = max(1, 8192 // len(terms))
        while len(bound):
            chosen = np.sort(np.argpartition(-bound, width)[:width]) if len(bound) > width else np.arange(len(bound))
            f, e, t = first[:, chosen], end[:, chosen], top[:, chosen]
            peak = t[((t >> 32) * weights).argmax(0), np.arange(len(chosen))] & 0xFFFFFFFF
            document = self.key[peak] % self.n
            key = base + document
            at = np.searchsorted(self.key, key.ravel()).reshape(key.shape)
            there = at < e
            there[there] = self.key[at[there]] == key[there]
            score = np.zeros(key.shape, np.int64)
            score[there] = self.impact[at[there]]
            found, scores = np.concatenate([found, document]), np.concatenate([scores, (score * weights).sum(0)])
            order = np.lexsort((found, -scores))[:most]
            found, scores = found[order], scores[order]
            # The part before the document takes the place of the range, the part after it is inserted behind.
            end[:, chosen] = at
            left = self.highest(f, at)
            top[:, chosen], bound[chosen] = left, ((left >> 32) * weights).sum(0)
            right = self.highest(at + there, e)
            first, end, top = (np.insert(x, chosen + 1, y, axis=1) for x, y in ((first, at + there), (end, e), (top, right)))
            low = np.insert(low, chosen + 1, document + 1)
            bound = np.insert(bound, chosen + 1, ((right >> 32) * weights).sum(0))
            keep = bound > 0
            if len(found) == most:
                keep &= (bound > scores[-1]) | (bound == scores[-1]) & (low < found[-1])
            first, end, top, low, bound = first[:, keep], end[:, keep], top[:, keep], low[keep], bound[keep]
        return found[scores > 0], scores[scores > 0]


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of each element of a column of arrays."""
    lists = lists.combine_chunks()
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy(zero_copy_only=False)


def _search_part(items: pa.Table, documents: pa.Table, most: int, n_texts: int, n_terms: int) -> pa.Table:
    documents = documents.sort_by("id")
    ids, length = (np.asarray(documents.column(c), np.int64) for c in ("id", "length"))
    item, terms = _flat(items.column("terms"))
    weights = _flat(items.column("weights"))[1]
    known, place = np.unique(terms, return_inverse=True)
    document, term = _flat(documents.column("terms"))
    times = _flat(documents.column("times"))[1]
    at = np.minimum(np.searchsorted(known, term), len(known) - 1)
    wanted = known[at] == term
    document, at, times = document[wanted], at[wanted], times[wanted]
    norm = 25 + 75 * length * n_texts // n_terms
    lists = PostingLists(at, document, 1_000_000_000 * times // (1000 * times + 8 * norm[document]), len(ids))
    starts = np.searchsorted(item, np.arange(len(items) + 1))
    found = [lists.search(place[a:b], weights[a:b], most) if len(at) else (at, at) for a, b in zip(starts, starts[1:])]
    each = np.repeat(np.arange(len(items)), [len(f) for f, _ in found])
    return pa.table({"item": items.column("id").take(each), "doc_id": ids[np.concatenate([f for f, _ in found])],
                     "score": np.concatenate([s for _, s in found])})


def search(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """Rank all documents for each item and return its ``most`` best.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A term is a run of letters, digits and non-ASCII characters, with A-Z
    lower-cased. A rare term weighs more, each repeat in a document adds less
    than the one before, and a long document needs more of them. All scores
    are whole numbers, the same in every run.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    go by ascending ``doc_id``, and documents with a score of 0 are left out.
    Documents without an id take no part. Rows of ``docs`` that share an id
    are ranked each for itself; equal rows of ``items`` count once. A null or
    empty text has no terms: it matches nothing, and doesn't count as a text.
    """
    items = stored(items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                   .distinct().withColumn("id", F.xxhash64("item_id", "text")), "items")
    asked = stored(count_terms(items).select("id", F.explode(F.arrays_zip("terms", "times")).alias("t"))
                   .select("id", F.col("t.terms").alias("term"), F.col("t.times").alias("times")), "item-terms")
    marks = np.zeros(1 << TERM_MARK_BITS, bool)
    mark = F.shiftrightunsigned("term", 64 - TERM_MARK_BITS)
    marks[np.asarray(asked.select(mark.alias("mark")).distinct().toArrow().column(0), np.int64)] = True
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    counted = stored(count_terms(texts, marks), "document-terms")
    n_texts, n_terms = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    rarity = F.floor(1000 * F.log((2 * F.lit(float(n_texts)) + 2) / (2 * F.col("holders").cast("double") + 1)))
    weighed = asked.join(holders, "term").groupBy("id").agg(
        F.collect_list(F.struct("term", (F.col("times") * rarity).alias("weight"))).alias("t")).select(
        "id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))

    def search_part(a: pa.Table, b: pa.Table) -> pa.Table:
        return _search_part(a, b, most, n_texts, n_terms)

    found = search_in_parts(weighed, "id", parts_for(items.count(), ITEMS_PER_PART),
                            counted.where("size(terms) > 0"), "id", parts_for(n_texts, DOCUMENTS_PER_PART),
                            search_part, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(items.select(F.col("id").alias("item"), "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
