"""Near copies by the Jaccard similarity of their word shingles, without loss.

A join on the rarest shingles finds candidates: two sets that are similar
enough share one of the first few when both are sorted rare first. Length,
position and parity signatures rule most candidates out before any text is
compared, and each remaining pair is compared once, on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.storage import rows_with, stored
from ridelake.llm.text import LOWER, Hasher, mix, pieces, shingles, words
from ridelake.sources.tables import read_table

#: Occurrences from which a shingle counts as frequent, and the most frequent shingles that are
#: ordered by their number; the latter bounds what is broadcast. Neither changes any result.
FREQUENT, MOST_FREQUENT = 8, 1 << 20
#: Bits of a set's parity signature, as a power of two. Each shingle flips one of them.
PARITY_BITS = 10
#: Texts are hashed in runs of about this many bytes; the numbers in between take fifty times the memory.
RUN_BYTES = 1 << 18
#: Shingles of several runs that are counted together before they travel.
COUNTED_AT_ONCE = 1 << 18
#: What tells sets apart: their size and two sums of hashes.
KEY = ["n", "mark_a", "mark_b"]


def _shingle_runs(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, shingle hashes and their bounds by text, for runs of rows of a batch."""
    for first, data, offsets in pieces(batch.column("text"), RUN_BYTES):
        data = LOWER[data]
        starts, ends, before = words(data, offsets)
        hashes, text, _ = shingles(Hasher(data).spans(starts, ends), before, width)
        yield first, hashes, np.searchsorted(text, np.arange(len(offsets)))


def frequent_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts, sorted, and the logarithm of their number.

    Shingles travel as packed 32-bit marks, dealt out by the other half of
    their hash, so that all of them can be counted at little cost. A few runs
    of texts together send a mark once, and how often it came again.
    """
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for batch in batches:
            for _, hashes, _ in _shingle_runs(batch, width):
                held.append(hashes)
                size += len(hashes)
                if size >= COUNTED_AT_ONCE:
                    yield np.concatenate(held)
                    held, size = [], 0
        if size:
            yield np.concatenate(held)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in gathered(batches):
            part = (hashes >> np.uint64(32)) % np.uint64(parts)
            both, times = np.unique(part << np.uint64(32) | hashes & np.uint64(2**32 - 1), return_counts=True)
            at = np.searchsorted(both, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            marks, often = both.astype("<u4"), np.flatnonzero(times > 1)
            again, of = np.stack([marks[often], times[often] - 1], 1).astype("<u4"), np.searchsorted(often, at)
            there = np.flatnonzero(np.diff(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(there), pa.array([marks[at[k]:at[k + 1]].tobytes() for k in there], pa.binary()),
                 pa.array([again[of[k]:of[k + 1]].tobytes() for k in there], pa.binary())], ["part", "marks", "again"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for k, marks, again in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                held.setdefault(k, []).append((np.frombuffer(marks.as_py(), "<u4"), np.frombuffer(again.as_py(), "<u4").reshape(-1, 2)))
        for k in list(held):
            marks, again = map(np.concatenate, zip(*held.pop(k)))
            marks, times = np.unique(marks, return_counts=True)
            np.add.at(times, np.searchsorted(marks, again[:, 0]), again[:, 1].astype(np.int64))
            often = times >= FREQUENT
            yield pa.RecordBatch.from_arrays(
                [pa.array((k << 32) + marks[often].astype(np.int64)), pa.array(np.log2(times[often]).astype(np.int32))], ["mark", "size"])

    counted = stored(docs.select("text").mapInArrow(pack, "part long, marks binary, again binary").repartition("part")
                     .mapInArrow(count, "mark long, size int"), "frequent-shingles")
    total, least = 0, 63
    for size, n in sorted(((r["size"], r["count"]) for r in counted.groupBy("size").count().collect()), reverse=True):
        total += n
        if total > MOST_FREQUENT:
            break
        least = size
    found = counted.where(F.col("size") >= least).toArrow().sort_by("mark")
    return np.append(found.column("mark").to_numpy(), 2**63 - 1), np.append(found.column("size").to_numpy(), 0).astype(np.uint64)


def _rare_first(hashes: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], parts: int) -> np.ndarray:
    """Values that sort shingles by frequency and then by hash, alike in all documents."""
    mark = ((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | hashes & np.uint64(2**32 - 1)).view(np.int64)
    at = np.searchsorted(frequent[0], mark)
    size = np.where(frequent[0][at] == mark, frequent[1][at], np.uint64(0))
    return size << np.uint64(58) | hashes >> np.uint64(6)


def _marks(own: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two sums of hashes that equal sets have in common."""
    return mix(own).sum(), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum()


def _parity(own: np.ndarray) -> np.ndarray:
    """A bit for each class of hashes: whether the set has an odd number of shingles in it."""
    odd = np.bincount((own >> np.uint64(64 - PARITY_BITS)).astype(np.int64), minlength=1 << PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and signature of its set, its rarest shingles and its parity signature."""
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, width))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, bounds in _shingle_runs(batch, width):
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(own) for own in sets])
                ranks = np.split(_rare_first(np.concatenate(sets), frequent.value, parts), np.cumsum(sizes)[:-1])
                rare = [np.sort(r)[:n - (percent * n + 99) // 100 + 1 if n else 0].view(np.int64) for r, n in zip(ranks, sizes)]
                marks = np.array([_marks(own) for own in sets], np.uint64).view(np.int64)
                parity = [_parity(own) for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                     pa.array(marks[:, 0]), pa.array(marks[:, 1]), pa.array(rare, pa.list_(pa.int64())),
                     pa.array(parity, pa.list_(pa.int64()))], ["doc_id", "n", "mark_a", "mark_b", "rare", "parity"])

    return docs.mapInArrow(
        profile, "doc_id long, n long, mark_a long, mark_b long, rare array<long>, parity array<long>")


def _shared_postings(postings: DataFrame, percent: int) -> DataFrame:
    """The postings whose shingle another set has too, each with a hub of its group.

    Sorted postings are range-partitioned, so a frequent shingle spreads over
    several tasks, each of which names a hub of its own. The hub is the first
    set of about the same size. A lone posting at the edge of a
    partition stays, as its shingle may go on in the next one.
    """
    step = np.log(100 / percent) if percent < 100 else 1e-9
    schema = pa.schema([(c, pa.int64()) for c in ("shingle", "place", "node", "n", "hub")])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, hub, earlier, first = None, None, False, True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            key, n, node = (table.column(c).to_numpy() for c in ("shingle", "n", "node"))
            same = key[1:] == key[:-1]
            size = np.floor(np.log(n) / step)
            new = np.append(True, ~same | (size[1:] != size[:-1]))
            if hub is not None and (hub[0], hub[1]) == (key[0], size[0]):
                at, hubs = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0)), None
                hubs = np.where(at == 0, hub[2], node[at])
            else:
                hubs = node[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            keep = np.append(earlier, same) | np.append(same, False)
            keep[0] |= first
            out = table.append_column("hub", pa.array(hubs)).slice(0, len(key) - 1).filter(pa.array(keep[:-1]))
            yield from out.cast(schema).to_batches()
            hub, earlier = (key[-1], size[-1], hubs[-1]), bool(same[-1]) if len(same) else earlier
            first = first and len(key) == 1
            held = table.slice(len(key) - 1).to_batches()[0]
        if held is not None:
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array([hub[2]])], schema=schema)

    return postings.repartitionByRange("shingle", "n", "node").sortWithinPartitions("shingle", "n", "node") \
        .mapInArrow(share, "shingle long, place long, node long, n long, hub long")


def _same_size(a: str, b: str, percent: int) -> F.Column:
    """Sets of such sizes can be similar enough."""
    return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")


def _enough(overlap: str, a: str, b: str, percent: int) -> F.Column:
    """That many common shingles make sets of such sizes similar enough."""
    return F.expr(f"{100 + percent} * ({overlap}) >= {percent} * ({a} + {b})")


def _alike(a: str, b: str, size_a: str, size_b: str, percent: int) -> F.Column:
    """Sets with such parity signatures can be similar enough.

    A shingle that only one of the sets has flips one bit, so they differ in
    at least as many shingles as their signatures do in bits.
    """
    bits = " + ".join(f"bit_count({a}[{k}] ^ {b}[{k}])" for k in range((1 << PARITY_BITS) // 64))
    return F.expr(f"{100 + percent} * ({bits}) <= {100 - percent} * ({size_a} + {size_b})")


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough, compared once each as a whole.

    The sizes are columns of their own in the stored pairs. Read from the keys
    in the last comparison, they would put a filter on the sets of one side,
    and all whole sets would be made and shuffled again for the other side.
    """

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.struct(*KEY).alias(f"key_{name}"), F.col("first").alias(f"first_{name}"),
                           F.col("parity").alias(f"parity_{name}"))

    pairs = stored(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(_same_size("key_a.n", "key_b.n", percent))
        .where(_alike("parity_a", "parity_b", "key_a.n", "key_b.n", percent))
        .withColumns({"size_a": F.col("key_a.n"), "size_b": F.col("key_b.n")}).drop("parity_a", "parity_b"), "candidates")
    wanted = pairs.select(F.col("first_a").alias("doc_id")).union(pairs.select("first_b")).where("doc_id is not null").distinct()

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, bounds in _shingle_runs(batch, width):
                own = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                marks = np.array([_marks(each) for each in own], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(each) for each in own], pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                     pa.array([each.view(np.int64) for each in own], pa.list_(pa.int64()))], [*KEY, "own"])

    texts = rows_with(docs, wanted).union(docs.where("doc_id is null"))
    own = texts.mapInArrow(whole_sets, "n long, mark_a long, mark_b long, own array<long>") \
        .select(F.struct(*KEY).alias("key"), "own").dropDuplicates(["key"])
    return (pairs.join(own.select(F.col("key").alias("key_a"), F.col("own").alias("own_a")), "key_a")
            .join(own.select(F.col("key").alias("key_b"), F.col("own").alias("own_b")), "key_b")
            .withColumn("common", F.size(F.array_intersect("own_a", "own_b")))
            .where(_enough("common", "size_a", "size_b", percent)).select("a", "b"))


def _mixed(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings of the shingles that sets of several groups have, with the main group of each shingle."""
    placed = shared.drop("hub").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = placed.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    mains = counts.groupBy("shingle").agg(F.count("*").alias("groups"), F.max_by("component", "members").alias("main"))
    return placed.join(mains.where("groups > 1").select("shingle", "main"), "shingle")


def _sets_of_one_id(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the sets of each id that has several."""
    several = rows.where("n > 0 and doc_id is not null").groupBy("doc_id").agg(
        *(F.min(c).alias(f"least_{c}") for c in KEY), *(F.max(c).alias(f"most_{c}") for c in KEY)) \
        .where(" or ".join(f"least_{c} != most_{c}" for c in KEY)).select("doc_id")
    held = stored(rows.select("doc_id", *KEY).join(several, "doc_id").join(sets.select("node", *KEY), KEY)
                  .select("doc_id", "node").distinct(), "sets-of-one-id")
    return held.join(held.groupBy("doc_id").agg(F.min("node").alias("a")), "doc_id").where("a != node").select("a", F.col("node").alias("b"))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by near copies of one another.

    Words are runs without white space, with A-Z in lower case. A document's
    set holds its distinct shingles of ``width`` words; with fewer words the
    whole sequence is its one shingle. Two documents link when the common
    shingles are at least ``percent`` of all shingles of the two. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that can
    be reached by links, for every row.

    Equal sets are compared as one. Inside a large group of near copies, all
    are first compared with a few hubs, and with others as long as that finds
    many links; only sets that are still in different groups are then
    compared with one another, so that no link between groups is lost and a
    group of copies costs no square of its size.

    A row with a null or empty text has no shingle and links with nothing.
    Other rows with one id count as one document that has the links of each.
    A row without an id links like any other, and documents can be linked
    through it; its component is null if it reaches no row with an id.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(_profiles(docs, width, percent), "shingle-sets")
    sets = stored(rows.where("n > 0").groupBy(*KEY).agg(
        F.min("doc_id").alias("first"), F.first("rare").alias("rare"), F.first("parity").alias("parity"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    postings = sets.select("node", "n", F.posexplode("rare").alias("place", "shingle")).select(
        "shingle", F.col("place").cast("long").alias("place"), "node", "n")
    shared = stored(_shared_postings(postings, percent), "shared-shingles")

    hubs = shared.where("hub != node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_verified(hubs, docs, sets, width, percent), "hub-links")
    groups = connected_components(links.union(_sets_of_one_id(rows, sets)))

    seed, found, tried = 0, 1, 1
    while True:
        mixed = stored(_mixed(shared, groups), "mixed-shingles")
        if 10 * found <= tried:  # what is left is for the comparison of groups
            break
        hub = mixed.where("component = main").groupBy("shingle").agg(
            F.min_by("node", F.xxhash64("node", "shingle", F.lit(seed))).alias("hub"))
        tries = stored(mixed.where("component != main").join(hub, "shingle").select(
            F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct(), "hub-pairs")
        more = stored(_verified(tries, docs, sets, width, percent), "hub-links")
        seed, found, tried = seed + 1, more.count(), tries.count()
        if found:
            groups = connected_components(groups.toDF("a", "b").union(more))

    placed = mixed.join(sets.select("node", "parity"), "node")
    rest = F.expr("1 + least(x.place, y.place) + least(x.n - x.place, y.n - y.place) - 1")
    pairs = (placed.where("component != main").alias("x").join(
        placed.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & F.expr(
            "x.component != y.component and (y.component = y.main or x.node < y.node)")
        & _same_size("x.n", "y.n", percent)
        & (F.lit(100 + percent) * rest >= F.lit(percent) * F.expr("x.n + y.n"))
        & _alike("x.parity", "y.parity", "x.n", "y.n", percent))
        .select(F.expr("least(x.node, y.node)").alias("a"), F.expr("greatest(x.node, y.node)").alias("b"),
                F.expr("if(x.node < y.node, x.place, y.place)").alias("place_a"),
                F.expr("if(x.node < y.node, y.place, x.place)").alias("place_b"),
                F.expr("if(x.node < y.node, x.n, y.n)").alias("size_a"),
                F.expr("if(x.node < y.node, y.n, x.n)").alias("size_b"))
        .groupBy("a", "b").agg(F.count("*").alias("seen"), *(F.max(c).alias(c) for c in ("place_a", "place_b", "size_a", "size_b")))
        .where(_enough("seen + least(size_a - place_a, size_b - place_b) - 1", "size_a", "size_b", percent))
        .select("a", "b"))
    more = stored(_verified(pairs, docs, sets, width, percent), "cross-links")
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(more))
    placed = sets.select("node", "first", *KEY).join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "component").select(*KEY, "component_id")
    return rows.select("doc_id", *KEY).join(named, KEY, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents that share 85 % of their shingles of four words."""
    return near_copies(read_table(spark, sf_dir, "documents"), width=4, percent=85)
