"""Hard negatives: rows of another label that resemble an anchor almost as much as its positives do."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.parts import parts_for, search_in_parts
from ridelake.llm.storage import stored

#: Expected anchors and rows of one task; each anchor part meets each part of the rows once.
ANCHORS_PER_PART = 2048
ROWS_PER_PART = 16384
#: Rows whose scores are in memory at once.
CHUNK = 1024
#: Whole numbers up to this many bits are exact in a double.
EXACT_BITS = 53
LARGEST = 1 << 62


def exact_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all whole-number vectors of one matrix with all of another.

    Components are biased until none is negative. The components of several
    rows then lie side by side in the bit fields of one number, so that one
    multiplication serves them all, and a field is wide enough for the sum of
    its products. The scores are cut out of the fields, and the share of the
    bias is taken off. Doubles serve as the numbers, as matrix products of
    them are fast and exact below 2**53. Vectors too large for that are
    multiplied as unbounded integers, and a score beyond 2**62 counts as that.
    """
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    lift_a, lift_r = -min(anchors.min(), 0), -min(rows.min(), 0)
    a, r = anchors + lift_a, rows + lift_r
    bits = int(np.ceil(np.log2(np.linalg.norm(a, axis=1).max() * np.linalg.norm(r, axis=1).max() + 2) + 1e-6))
    fields = EXACT_BITS // bits
    if not fields:
        unbounded = np.frompyfunc(int, 1, 1)
        whole = unbounded(anchors) @ unbounded(rows).T
        return np.clip(whole, -LARGEST, LARGEST).astype(np.int64)
    count = -(-len(r) // fields)
    padded = np.zeros((fields * count, r.shape[1]))
    padded[:len(r)] = r
    packed = sum(padded[k * count:(k + 1) * count] * 2.0**(bits * k) for k in range(fields))
    products = (a @ packed.T).astype(np.int64)
    parts = [products >> bits * k & (1 << bits) - 1 for k in range(fields)]
    return np.hstack(parts)[:, :len(r)].astype(np.int64) - (lift_r * a.sum(1)).astype(np.int64)[:, None] \
        - (lift_a * rows.sum(1)).astype(np.int64)[None, :]


class BestRows:
    """The highest scores of each group, equal ones by ascending id."""

    def __init__(self, groups: int, most: int):
        self.most = most
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        #: A score below the bar of its group can't be among the best any more.
        self.bar = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        keep = place < self.most
        self.group, self.score, self.id = group[keep], score[keep], ids[keep]
        last = place[keep] == self.most - 1
        self.bar[self.group[last]] = self.score[last]


def _whole(vectors: pa.ChunkedArray, size: int, scale: int) -> np.ndarray:
    """Scaled and rounded-down components; a shorter vector is filled up with zeros."""
    out = np.zeros((len(vectors), size))
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    there = column < size
    values = np.floor(np.asarray(vectors.flatten(), float) * scale)
    out[row[there], column[there]] = values[there]
    return out


def _load(table: pa.Table, size: int, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, versions, labels and components of rows; repeated rows count once."""
    ids, version = (np.asarray(table.column(c), np.int64) for c in ("vec_id", "version"))
    order = np.lexsort((version, ids))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(version[order]) != 0)
    kept = order[new]
    label = np.asarray(table.column("label"), np.int64)
    return ids[kept], version[kept], label[kept], _whole(table.column("embedding"), size, scale)[kept]


def _size(anchors: pa.Table) -> int:
    return int(np.diff(anchors.column("embedding").combine_chunks().offsets.to_numpy()).max())


def _best_positives(anchors: pa.Table, rows: pa.Table, most: int, scale: int) -> pa.Table:
    size = _size(anchors)
    a_id, a_version, a_label, a = _load(anchors, size, scale)
    r_id, _, r_label, r = _load(rows, size, scale)
    best = BestRows(len(a_id), most)
    for label in np.unique(a_label):
        mine, same = np.flatnonzero(a_label == label), np.flatnonzero(r_label == label)
        for first in range(0, len(same), CHUNK):
            chunk = same[first:first + CHUNK]
            scores = exact_products(a[mine], r[chunk])
            other = a_id[mine][:, None] != r_id[chunk]
            bar = best.bar[mine]
            if len(chunk) > most + 1:
                # The anchor itself may be among the highest scores.
                bar = np.maximum(bar, np.partition(scores, -most - 1, axis=1)[:, -most - 1])
            i, j = np.nonzero((scores >= bar[:, None]) & other)
            best.add(mine[i], scores[i, j], r_id[chunk[j]])
    return pa.table({"anchor_id": a_id[best.group], "version": a_version[best.group], "id": best.id, "score": best.score})


def _best_negatives(anchors: pa.Table, rows: pa.Table, most: int, scale: int) -> pa.Table:
    size = _size(anchors)
    keys = pa.table({"vec_id": anchors.column("vec_id"), "version": anchors.column("version"), "label": anchors.column("label"),
                     "embedding": anchors.column("embedding")})
    a_id, a_version, a_label, a = _load(keys, size, scale)
    r_id, _, r_label, r = _load(rows, size, scale)
    # Each wanted range of scores belongs to one positive of one anchor.
    place = {key: k for k, key in enumerate(zip(a_id.tolist(), a_version.tolist()))}
    ranges = sorted({(place[i, v], p["place"], p["low"], p["high"]) for i, v, some in zip(
        *(anchors.column(c).to_pylist() for c in ("vec_id", "version", "positives"))) for p in some})
    of, number, low, high = np.array(ranges, np.int64).reshape(-1, 4).T
    first_of = np.searchsorted(of, np.arange(len(a_id) + 1))
    best = BestRows(len(of), most)
    for first in range(0, len(r_id), CHUNK):
        chunk = slice(first, first + CHUNK)
        scores = exact_products(a, r[chunk])
        least = np.full(len(a_id), np.iinfo(np.int64).max)
        np.minimum.at(least, of, np.maximum(low, best.bar))
        i, j = np.nonzero(scores >= least[:, None])
        other = a_label[i] != r_label[chunk][j]
        i, j = i[other], j[other]
        each = np.diff(first_of)[i]
        wanted = np.repeat(first_of[i], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        i, j = np.repeat(i, each), np.repeat(j, each)
        fits = (scores[i, j] >= low[wanted]) & (scores[i, j] <= high[wanted])
        best.add(wanted[fits], scores[i, j][fits], r_id[chunk][j[fits]])
    return pa.table({"anchor_id": a_id[of[best.group]], "version": a_version[of[best.group]], "place": number[best.group],
                     "id": best.id, "score": best.score})


def _first(df: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The best rows of each key over all tasks, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the rows of another label that come close to the positive's score.

    ``rows`` has ``vec_id``, ``label`` and the array ``embedding``; rows for
    which ``is_anchor`` is true are anchors. A score is the inner product of
    two rows whose components were multiplied by ``scale`` and rounded down.
    An anchor's positives are its highest-scoring other rows of the same
    label. A negative's score lies between ``least_percent`` and
    ``most_percent`` of the positive's. Equal scores go by ascending id.

    Rows with a null in any of the three columns, or a component that is null
    or not finite, take no part. Repeated rows count once; different rows of
    one id count each. A shorter vector is filled up with zeros. An anchor
    without positives, or a positive without negatives, gives no rows.

    Anchors and rows are dealt into parts of bounded size, and every part of
    the anchors meets every part of the rows in a task of its own.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("is_anchor")) \
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite) \
        .withColumn("version", F.xxhash64("label", "embedding"))
    anchors = stored(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")
    sizes = ("vec_id", parts_for(anchors.count(), ANCHORS_PER_PART), rows, "vec_id", parts_for(rows.count(), ROWS_PER_PART))
    found = stored(_first(search_in_parts(anchors, *sizes, partial(_best_positives, most=positives, scale=scale),
                                          "anchor_id long, version long, id long, score long"),
                          ["anchor_id", "version"], positives), "positives")
    # Bounds of a negative's score as whole numbers; they are exact beyond 64 bits too.
    score = F.col("score").cast("decimal(38,0)")
    low, high = (F.call_function(f, score * percent / F.lit(100).cast("decimal(3,0)")).cast("long").alias(name) for f, percent, name in (
        ("ceil", least_percent, "low"), ("floor", most_percent, "high")))
    wanted = found.groupBy(F.col("anchor_id").alias("vec_id"), "version").agg(
        F.collect_list(F.struct(F.col("rank").cast("long").alias("place"), low, high)).alias("positives"))
    hard = _first(search_in_parts(anchors.join(wanted, ["vec_id", "version"]), *sizes, partial(_best_negatives, most=negatives, scale=scale),
                                  "anchor_id long, version long, place long, id long, score long"),
                  ["anchor_id", "version", "place"], negatives)
    names = found.select("anchor_id", "version", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return hard.join(names, ["anchor_id", "version", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
