"""Remove passages that occur more than once, byte by byte and across all documents.

Every string of the least length is assigned to an anchor, the smallest hash
of the short strings in it, so equal strings have equal anchors wherever they
stand. Strings that follow one another with one anchor form a span. Spans of
one anchor meet in a block, whose suffixes are sorted; intervals of the
Burrows-Wheeler transform are then extended backwards, breadth first, which
yields the common prefixes of neighbours by increasing length and stops at the
least length. What has no length by then is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import rows_with, stored
from ridelake.llm.text import Hasher, pieces
from ridelake.sources.tables import read_table

#: Bytes that a block is filled up to before its suffixes are sorted.
BLOCK_BYTES = 1 << 18
#: Different spans of one anchor that a block may hold, which takes about 300 MB of memory at most; the strings of larger
#: groups are counted as rows.
BLOCK_SPANS = 8000
#: Stands between spans; it is in no UTF-8 text.
BREAK = 0xFF

KEYS = ["doc_id", "mark"]


def repeated_starts(data: np.ndarray, least: int) -> np.ndarray:
    """Whether the ``least`` bytes from each position on also start elsewhere in ``data``."""
    n = len(data)
    if n < 2:
        return np.zeros(n, bool)
    order = _suffix_order(data, least)
    before = data[order - 1]
    source = np.argsort(before, kind="stable").astype(np.int32)  # of each suffix, the place of the one that starts a byte later
    back = np.empty(n, np.int32)
    back[source] = np.arange(n, dtype=np.int32)
    left, right = source[:-1], source[1:]
    same = before[left] == before[right]
    edges = np.flatnonzero(~same) + 1
    # Neighbours whose later suffixes are neighbours too are split by one edge only, which leads to them.
    wide = np.flatnonzero(same & (right - left != 1))
    left, right = left[wide], right[wide]
    for _ in range(1, least):
        if not len(edges):
            break
        if len(wide) * 8 > n:
            edge = np.zeros(n, bool)
            edge[edges] = True
            passed = np.cumsum(edge, dtype=np.int32)
            split = passed[left] != passed[right]
        else:
            edges.sort()
            split = np.searchsorted(edges, left, "right") != np.searchsorted(edges, right, "right")
        alike = edges[before[edges - 1] == before[edges]]
        edges = np.concatenate([back[alike - 1], wide[split]]) + 1
        same[edges - 1] = False
        wide, left, right = wide[~split], left[~split], right[~split]
    place = np.flatnonzero(same)
    repeated = np.zeros(n, bool)
    repeated[order[place]] = repeated[order[place + 1]] = True
    return repeated


def _suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by at least ``depth`` bytes from there on, as if the data were a ring.

    Each round doubles the bytes compared, and sorts only positions that are still equal to others.
    """
    n, width = len(data), 8
    key = data.astype(np.uint64)
    for k in (1, 2, 4):
        key = key << np.uint64(8 * k) | np.roll(key, -k)
    order, rank, equal = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.arange(n)
    places = np.arange(n)
    while True:
        sort = np.argsort(key)
        places, key = places[sort], key[sort]
        order[equal] = places
        new = np.append(True, key[1:] != key[:-1])
        rank[places] = equal[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        more = ~(new & np.append(new[1:], True))
        equal, places = equal[more], places[more]
        if width >= depth or not len(equal):
            return order
        after = places + width
        after[after >= n] %= n
        key = rank[places] << np.uint64(32) | rank[after]
        width *= 2


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, 2**64 - 1, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    head = np.minimum.accumulate(rows, 1).ravel()
    tail = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(tail[:n - width + 1], head[width - 1:n])


#: Few anchors have a hash as large as this; where one has, its span is looked at as if it repeated itself.
RARE_HASH = np.uint64(2**64 // 20)


def _twins(grams: np.ndarray, near: int) -> np.ndarray:
    """Positions of short strings, of those with small hashes, that occur again at most ``near`` bytes before."""
    small = np.flatnonzero(grams < RARE_HASH)
    order = np.argsort(grams[small], kind="stable")
    value, place = grams[small][order], small[order]
    return np.sort(place[1:][(value[1:] == value[:-1]) & (place[1:] - place[:-1] <= near)])


def _spans(docs: DataFrame, least: int) -> DataFrame:
    """The spans of all documents: anchor, digest, and first and last start of a string.

    ``own`` tells that a span may repeat a string within itself.
    """
    gram = max(1, least // 6)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in pieces(batch.column("text")):
                if len(data) < least:
                    continue
                hasher = Hasher(data)
                grams = hasher.every(gram)
                anchor = _least_in_window(grams, least - gram + 1)
                start = np.arange(len(anchor))
                text = np.searchsorted(offsets, start, "right") - 1
                inside = start + least <= offsets[text + 1]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])
                run = np.maximum.accumulate(np.where(new, start, 0))
                new |= (start - run) % (2 * least) == 0
                edges = np.append(np.flatnonzero(new | ~inside), len(anchor))
                low = edges[:-1][inside[edges[:-1]]]
                high = edges[np.searchsorted(edges, low) + 1] - 1
                row, base = pa.array(first + text[low]), offsets[text[low]]
                again = _twins(grams, 2 * least)
                own = np.searchsorted(again, high + least - gram, "right") > np.searchsorted(again, low)
                own |= anchor[low] >= RARE_HASH
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("mark").take(row), pa.array(anchor[low].view(np.int64)),
                     pa.array(hasher.spans(low, high + least).view(np.int64)),
                     pa.array((low - base).astype(np.int32)), pa.array((high - base).astype(np.int32)), pa.array(own)], names)

    names = [*KEYS, "anchor", "digest", "low", "high", "own"]
    return docs.mapInArrow(cut, "doc_id long, mark long, anchor long, digest long, low int, high int, own boolean")


def _with_company(spans: DataFrame) -> DataFrame:
    """The spans that may repeat themselves or whose anchor another one has, and a few at the edges of partitions."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, earlier = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            anchor = table.column("anchor").to_numpy()
            same = anchor[1:] == anchor[:-1]
            stay = np.append(earlier, same) | np.append(same, False)
            keep_own = stay | table.column("own").to_numpy()
            yield from table.slice(0, len(anchor) - 1).filter(pa.array(keep_own[:-1])).to_batches()
            earlier = bool(stay[-1])
            held = table.slice(len(anchor) - 1).to_batches()[0]
        if held is not None:
            yield held

    return spans.repartitionByRange("anchor", "digest", "doc_id", "low").sortWithinPartitions("anchor") \
        .mapInArrow(keep, spans.schema)


def _snippets(docs: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """The bytes of one span of each anchor and digest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column("text").cast(pa.large_binary()), batch.column("spans")
            for k in range(batch.num_rows):
                data, spans = texts[k].as_py(), lists[k].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["anchor"] for s in spans], pa.int64()), pa.array([s["digest"] for s in spans], pa.int64()),
                     pa.array([s["n"] for s in spans], pa.int64()), pa.array([s["kinds"] for s in spans], pa.int64()),
                     pa.array([data[s["low"]:s["high"] + least] for s in spans], pa.binary())],
                    ["anchor", "digest", "n", "kinds", "snippet"])

    per_doc = wanted.groupBy(*KEYS).agg(F.collect_list(F.struct("anchor", "digest", "n", "kinds", "low", "high")).alias("spans"))
    texts = rows_with(docs, per_doc).dropDuplicates(KEYS).join(per_doc, KEYS).select("text", "spans")
    no_id = docs.where("doc_id is null").dropDuplicates(["mark"]).join(per_doc.where("doc_id is null").drop("doc_id"), "mark")
    return texts.union(no_id.select("text", "spans")).mapInArrow(
        cut, "anchor long, digest long, n long, kinds long, snippet binary")


def _repeats_in_blocks(snippets: DataFrame, least: int) -> DataFrame:
    """Per span, the runs of starts of strings that its anchor's spans have more than once."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "n", "snippet"))):
                if size >= BLOCK_BYTES and row[0] != last:
                    yield block(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[3]) + 1, row[0]
        if held:
            yield block(held)

    def block(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(bytes([BREAK]).join(r[3] for r in rows) + bytes([BREAK]), np.uint8)
        repeated, at, out = repeated_starts(data, least), 0, []
        for anchor, digest, n, snippet in rows:
            own = repeated[at:at + len(snippet) - least + 1] | (n > 1)
            at += len(snippet) + 1
            turns = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
            out += [(anchor, digest, a, b - 1) for a, b in zip(turns[::2], turns[1::2])]
        columns = list(zip(*out)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "digest", "first", "last"])

    return snippets.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "digest", "n", "snippet") \
        .mapInArrow(compare, "anchor long, digest long, first int, last int")


def _repeats_in_rows(snippets: DataFrame, least: int) -> DataFrame:
    """The same for anchors with any number of spans: every string is a row, and equal ones are counted."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, n, snippet in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "n", "snippet"))):
                strings = Hasher(np.frombuffer(snippet, np.uint8)).every(least).view(np.int64)
                many = len(strings)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(many, anchor)), pa.array(np.full(many, digest)), pa.array(np.full(many, n)),
                     pa.array(strings), pa.array(np.arange(many, dtype=np.int32))], ["anchor", "digest", "n", "string", "at"])

    strings = stored(snippets.select("anchor", "digest", "n", "snippet").mapInArrow(
        cut, "anchor long, digest long, n long, string long, at int"), "frequent-anchor-strings")
    often = strings.groupBy("anchor", "string").agg(F.sum("n").alias("times")).where("times > 1")
    return strings.join(often, ["anchor", "string"], "left_semi").select(
        "anchor", "digest", F.col("at").alias("first"), F.col("at").alias("last"))


def drop_repeated_passages(docs: DataFrame, least: int = 200) -> DataFrame:
    """Remove every byte of a string of ``least`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``. The other place may be in the same
    document and may overlap; a string never crosses documents. All strings
    are judged on the texts as they come. Returns for every row ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    other bytes one after another.

    A null text counts as empty, and nothing is removed from texts shorter
    than ``least``. Rows with equal id and text are copies of each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    spans = stored(_with_company(stored(_spans(docs, least), "spans")), "shared-spans")
    one = F.struct(F.isnull("doc_id").alias("no_id"), *KEYS, "low", "high")  # of a row with an id where there is one
    kinds = spans.groupBy("anchor", "digest").agg(F.count("*").alias("n"), F.max("own").alias("own"), F.min(one).alias("one"))
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    kinds = stored(kinds.join(anchors, "anchor").where("n > 1 or kinds > 1 or own"), "span-kinds")

    alone = kinds.where("kinds = 1 and n > 1").select(
        "anchor", "digest", F.lit(0).alias("first"), (F.col("one.high") - F.col("one.low")).alias("last"))
    wanted = kinds.where("kinds > 1 or n = 1").select("anchor", "digest", "n", "kinds", "one.*")
    snippets = stored(_snippets(docs, wanted, least), "span-texts")
    repeats = alone.union(_repeats_in_blocks(snippets.where(F.col("kinds") <= BLOCK_SPANS), least)) \
        .union(_repeats_in_rows(snippets.where(F.col("kinds") > BLOCK_SPANS), least))
    runs = spans.join(repeats, ["anchor", "digest"]).groupBy(F.col("doc_id").alias("of"), F.col("mark").alias("of_mark")).agg(
        F.collect_list(F.struct((F.col("low") + F.col("first")).alias("a"), (F.col("low") + F.col("last") + least).alias("b"))).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, data, found in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()).to_pylist(),
                                           batch.column(2)):
                change = np.zeros(len(data) + 1, np.int32)
                if found.is_valid:
                    ends = found.values.flatten()
                    np.add.at(change, ends[0].to_numpy(), 1)
                    np.add.at(change, ends[1].to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                n_runs = int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum())
                out.append((doc_id, len(data), int(gone.sum()), n_runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [
                pa.array([], t) for t in types], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(runs, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("mark") == F.col("of_mark")), "left") \
        .select("doc_id", "text", "runs").mapInArrow(
            remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the bytes in repeated passages of 200 bytes or more, and a digest of the rest."""
    return drop_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

