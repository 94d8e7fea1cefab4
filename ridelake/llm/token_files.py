"""Token files: each shard of encoded documents is one wavelet matrix.

A shard is one Parquet file with one row. Its columns hold the ids of
consecutive documents as bit planes, highest bit first: each plane lists one
bit of every id, and each next plane has the ids with a 0 before those with a
1. With a running count of ones for every 512 bits, ``TokenShard`` reads any
id, counts an id before any position and finds its n-th occurrence without
unpacking the shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.text import Hasher, pieces
from ridelake.session import fresh_dir
from ridelake.sources.tables import read_table

#: Texts are encoded in runs of about this many bytes; the numbers in between take fifty times the memory.
RUN_BYTES = 1 << 18
#: Ids in a shard, over which a writer starts the next one; bounds a task's memory.
SHARD_IDS = 1 << 22
BLOCK = 512
SHARD_SCHEMA = ("shard long, n_ids long, doc_ids array<long>, lengths array<long>, "
                "zeros array<long>, planes array<binary>, ones array<binary>")


def build_planes(ids: np.ndarray) -> tuple[list[int], list[bytes], list[bytes]]:
    """Zeros in each plane, its packed bits, and its ones before each block."""
    zeros, planes, ones = [], [], []
    for level in range(max(1, int(ids.max(initial=0)).bit_length()) - 1, -1, -1):
        bit = (ids & ids.dtype.type(1 << level)) != 0
        packed = np.packbits(bit)
        blocks = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK // 8), dtype=np.int64) \
            if len(packed) else np.zeros(0, np.int64)
        down, up = np.flatnonzero(~bit), np.flatnonzero(bit)
        zeros.append(len(down))
        planes.append(packed.tobytes())
        ones.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
        ids = np.concatenate([ids.take(down), ids.take(up)])
    return zeros, planes, ones


def all_ids(n: int, zeros: list[int], planes: list[bytes]) -> np.ndarray:
    """Every id of a shard in its order, by undoing the planes from the last to the first."""
    ids = np.zeros(n, np.uint16 if len(planes) <= 16 else np.uint32)
    for level, (zero, packed) in enumerate(zip(reversed(zeros), reversed(planes))):
        bit = np.unpackbits(np.frombuffer(packed, np.uint8), count=n).view(bool)
        before = np.empty_like(ids)
        before[np.flatnonzero(~bit)] = ids[:zero]
        before[np.flatnonzero(bit)] = ids[zero:] | ids.dtype.type(1 << level)
        ids = before
    return ids


class TokenShard:
    """Random access to a shard's ids through its bit planes."""

    def __init__(self, n_ids: int, zeros: list[int], planes: list[bytes], ones: list[bytes]):
        self.n_ids, self.zeros = n_ids, zeros
        self._planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._ones = [np.frombuffer(o, "<u4") for o in ones]

    def _rank(self, plane: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block, bits = end // BLOCK, self._planes[plane][end // BLOCK * (BLOCK // 8):end // 8 + 1]
        rest = np.unpackbits(bits, count=end - block * BLOCK) if end % BLOCK else bits[:0]
        return int(self._ones[plane][block]) + int(rest.sum())

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.n_ids:
            raise IndexError(position)
        value = 0
        for k, zero in enumerate(self.zeros):
            ones = self._rank(k, position)
            bit = int(self._planes[k][position // 8]) >> (7 - position % 8) & 1
            value = value << 1 | bit
            position = zero + ones if bit else position - ones
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs before ``end``, or in the whole shard."""
        first, last = self._range(token, self.n_ids if end is None else end)
        return last - first

    def find(self, token: int, nth: int) -> int:
        """Position of the n-th occurrence of an id, from 0; -1 if there are fewer."""
        first, last = self._range(token, self.n_ids)
        if not 0 <= nth < last - first:
            return -1
        position = first + nth
        for k in range(len(self.zeros) - 1, -1, -1):
            bit = token >> (len(self.zeros) - 1 - k) & 1
            position = self._select(k, bit, position - self.zeros[k] if bit else position)
        return position

    def _range(self, token: int, end: int) -> tuple[int, int]:
        if token >> len(self.zeros):
            return 0, 0
        first, last = 0, end
        for k, zero in enumerate(self.zeros):
            a, b = self._rank(k, first), self._rank(k, last)
            one = token >> (len(self.zeros) - 1 - k) & 1
            first, last = (zero + a, zero + b) if one else (first - a, last - b)
        return first, last

    def _select(self, plane: int, bit: int, nth: int) -> int:
        starts = np.minimum(np.arange(len(self._ones[plane])) * BLOCK, self.n_ids)
        counts = self._ones[plane] if bit else starts - self._ones[plane]
        block = int(np.searchsorted(counts, nth, "right")) - 1
        bits = np.unpackbits(self._planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - int(counts[block])])


class Encoder:
    """A tokenizer that encodes each distinct stretch of text once per process.

    Byte-level vocabularies split a text before a lone space that stands
    between visible characters, and between a letter and a punctuation mark,
    whatever surrounds them. Texts are cut there, and the ids of each stretch
    are kept under its two hashes. New stretches that start with a space go
    to the tokenizer together; the byte lengths of the ids tell where each
    one ends. Added tokens such as an end-of-text mark are never cut, and a
    stretch with one is encoded alone. The table grows with the stretches in
    it. When the largest one is half full it starts anew, which bounds memory;
    long texts are looked up in parts that always fit the other half.
    """

    FIRST_SLOTS, SLOTS = 1 << 18, 1 << 22

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._joins = not any(b" " in token for token in self._added)  # else joined stretches could form one
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self._bytes[number] = len(token)  # one character stands for one byte
        self._clear()

    def _clear(self) -> None:
        self._empty_slots(min(self.FIRST_SLOTS, self.SLOTS))
        self._ids, self._filled, self._used = np.zeros(1 << 20, np.uint32), 0, 0

    def _empty_slots(self, slots: int) -> None:
        self._keys = np.zeros(slots, np.uint64)
        self._marks = np.zeros(slots, np.uint32)
        self._at = np.zeros(slots, np.int64)
        self._size = np.zeros(slots, np.int32)

    def _make_room(self, more: int) -> None:
        """Double the table until it is at most half full with ``more`` stretches, or as large as it may be."""
        slots = len(self._keys)
        while slots < self.SLOTS and 2 * (self._used + more) > slots:
            slots *= 2
        if slots > len(self._keys):
            there = np.flatnonzero(self._keys)
            held = [each[there] for each in (self._keys, self._marks, self._at, self._size)]
            self._empty_slots(slots)
            self._put(*held)

    def _slots(self, keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for keys that are not there."""
        found = np.full(len(keys), -1, np.int64)
        left, slot = np.arange(len(keys)), (keys & np.uint64(len(self._keys) - 1)).astype(np.int64)
        while len(left):
            there = self._keys[slot]
            hit = (there == keys[left]) & (self._marks[slot] == marks[left])
            found[left[hit]] = slot[hit]
            on = ~hit & (there != 0)
            left, slot = left[on], (slot[on] + 1) & (len(self._keys) - 1)
        return found

    def _add(self, keys: np.ndarray, marks: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        while self._filled + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        at = self._filled + np.cumsum(sizes) - sizes
        self._ids[self._filled:self._filled + len(ids)] = ids
        self._filled += len(ids)
        self._make_room(len(keys))
        self._used += len(keys)
        self._put(keys, marks, at, sizes)

    def _put(self, keys: np.ndarray, marks: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> None:
        left, slot = np.arange(len(keys)), (keys & np.uint64(len(self._keys) - 1)).astype(np.int64)
        while len(left):
            free = self._keys[slot] == 0
            self._keys[slot[free]] = keys[left[free]]
            won = free & (self._keys[slot] == keys[left])
            taken = slot[won]
            self._marks[taken], self._at[taken], self._size[taken] = marks[left[won]], at[left[won]], sizes[left[won]]
            left, slot = left[~won], (slot[~won] + 1) & (len(self._keys) - 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts one after another, and the number of ids of each text."""
        starts, inner = self._whole_tokens(data, offsets, *_stretches(data, offsets))
        ends = np.append(starts[1:], len(data))
        hasher = Hasher(data)
        keys = hasher.spans(starts, ends) | np.uint64(1)
        marks = _second_hashes(data, starts, ends)
        step, parts = self.SLOTS // 4, []
        for k in range(0, max(len(starts), 1), step):
            parts.append(self._look_up(data, *(each[k:k + step] for each in (starts, ends, keys, marks, inner))))
        ids, sizes = map(np.concatenate, zip(*parts))
        before = np.concatenate([[0], np.cumsum(sizes)])
        return ids, np.diff(before[np.searchsorted(starts, offsets)])

    def _look_up(self, data, starts, ends, keys, marks, inner) -> tuple[np.ndarray, np.ndarray]:
        """Ids of stretches one after another and the number of ids of each; new ones are encoded first."""
        if self._used > self.SLOTS // 2:
            self._clear()
        slots = self._slots(keys, marks)
        new = np.flatnonzero(slots < 0)
        if len(new):
            new = new[np.unique(keys[new], return_index=True)[1]]
            self._encode_new(data, starts, ends, keys, marks, new[inner[new]], new[~inner[new]])
            slots = self._slots(keys, marks)
            for k in np.flatnonzero(slots < 0):  # shares its key with another stretch
                ids = self._tokenizer.encode(data[starts[k]:ends[k]].tobytes().decode(), add_special_tokens=False).ids
                self._add(keys[k:k + 1], marks[k:k + 1], np.array(ids, np.uint32), np.array([len(ids)]))
                slots[k:] = self._slots(keys[k:], marks[k:])
        sizes = self._size[slots].astype(np.int64)
        take = np.repeat(self._at[slots] - (np.cumsum(sizes) - sizes), sizes)
        take += np.arange(len(take))
        return self._ids[take], sizes

    def _whole_tokens(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The stretches without the cuts in and right beside added tokens."""
        text, found = data.tobytes(), []
        for token in self._added:
            at = text.find(token)
            while at >= 0:
                found.append((at, at + len(token)))
                at = text.find(token, at + 1)
        if found:
            low, high = np.array(sorted(found)).T
            last = np.searchsorted(low, starts, "right") - 1
            stay = (last < 0) | (starts > np.maximum.accumulate(high)[last]) | np.isin(starts, offsets)
            starts, inner = starts[stay], inner[stay]
            inner[np.searchsorted(starts, low, "right") - 1] = False
        return starts, inner & self._joins

    def _encode_new(self, data, starts, ends, keys, marks, joined, alone) -> None:
        for first in range(0, len(joined), 1 << 16):
            part = joined[first:first + (1 << 16)]
            sizes = ends[part] - starts[part]
            stops = np.cumsum(sizes)
            take = np.repeat(starts[part] - (stops - sizes), sizes) + np.arange(int(stops[-1]))
            ids = np.array(self._tokenizer.encode(data[take].tobytes().decode(), add_special_tokens=False).ids, np.uint32)
            last = np.searchsorted(np.cumsum(self._bytes[ids]), stops) + 1
            self._add(keys[part], marks[part], ids, np.diff(last, prepend=0))
        texts = [data[starts[k]:ends[k]].tobytes().decode() for k in alone]
        for first in range(0, len(texts), 4096):
            each = [e.ids for e in self._tokenizer.encode_batch(texts[first:first + 4096], add_special_tokens=False)]
            part = alone[first:first + 4096]
            self._add(keys[part], marks[part], np.array([i for ids in each for i in ids], np.uint32),
                      np.array([len(ids) for ids in each]))


def _second_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A weaker hash with other mathematics: length, edges and weighted sum of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(np.multiply(data, data, dtype=np.uint32) * np.uint32(2654435761) + data, out=sums[1:], dtype=np.uint32)
    first = data[np.minimum(starts + 1, ends - 1)].astype(np.uint32)
    return (sums[ends] - sums[starts]) ^ (first << np.uint32(16)) ^ (ends - starts).astype(np.uint32)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where texts can be cut for encoding, and which stretches may be joined for it.

    A cut lies before a space between two visible characters, or between a
    letter and an ASCII punctuation mark. Bytes that may belong to a white
    space character outside ASCII count as not visible. A stretch may be
    joined if it starts with such a space and its text goes on after it.
    """
    lone = np.zeros(len(data), bool)
    if len(data) > 2:
        visible = (data > 32) & (data != 127)
        before = visible[:-2].copy()
        before[1:] &= data[:-3] != 0xC2
        before[2:] &= (data[:-4] < 0xE1) | (data[:-4] > 0xE3) | (data[2:-2] < 0x80)
        after = visible[2:] & ~np.isin(data[2:], (0xC2, 0xE1, 0xE2, 0xE3))
        lone[1:-1] = (data[1:-1] == 32) & before & after
    edges = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    ends = edges[edges > 0] - 1
    lone[ends] = False
    lone[edges] = False
    cut = lone.copy()
    cut[edges] = True
    cut[1:] |= _MARK[data[1:]] & (_LETTER[data[:-1]] | _accented(data)[:-1])
    starts = np.flatnonzero(cut)
    inner = lone[starts]
    inner[:-1] &= ~np.isin(starts[1:], edges)
    if len(inner):
        inner[-1] = False
    return starts, inner


_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _accented(data: np.ndarray) -> np.ndarray:
    """Last bytes of the letters from U+00C0 to U+00FF."""
    last = np.zeros(len(data), bool)
    last[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return last


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode every text, append ``end_id`` and write the shards in ascending id order.

    A null or empty text is a document of the end id alone. Rows with equal
    ids follow one another in the order of their texts; a null id comes first.
    A document is never split, so one with more than ``shard_ids`` ids makes a
    larger shard. An empty table writes an empty folder.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(tokenizer), TaskContext.get().partitionId() << 32
        docs_in, parts, sizes, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            ids, lengths = np.concatenate(parts), np.concatenate(sizes)
            zeros, planes, ones = build_planes(ids)
            row = {"shard": number, "n_ids": len(ids), "doc_ids": pa.concat_arrays(docs_in).to_pylist(),
                   "lengths": lengths, "zeros": zeros, "planes": planes, "ones": ones}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for first, data, offsets in pieces(batch.column(1), RUN_BYTES):
                ids, lengths = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                parts.append(ids.astype(np.uint16) if len(encoder._bytes) <= 1 << 16 else ids)
                sizes.append(lengths + 1)
                docs_in.append(batch.column(0).slice(first, len(lengths)))
                held += len(ids)
                if held >= shard_ids:
                    yield shard()
                    docs_in, parts, sizes, held, number = [], [], [], 0, number + 1
        if held:
            yield shard()

    schema = pa.schema([("shard", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())),
                        ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder, one row each."""
    return spark.read.schema(SHARD_SCHEMA).parquet(folder)


def documents_in(shards: DataFrame) -> DataFrame:
    """Per document of the shards: its first position over all shards, its number of ids and their crc32.

    Positions follow the order of the shards. The checksum is over the ids as
    little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)}
                ids = all_ids(row["n_ids"].as_py(), row["zeros"].as_py(), row["planes"].as_py()).astype("<u4")
                lengths = row["lengths"].values.to_numpy()
                stops = np.cumsum(lengths)
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * (b - n):4 * b]) for n, b in zip(lengths.tolist(), stops.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lengths), row["shard"].as_py())), row["doc_ids"].values,
                     pa.array(stops - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    docs = shards.select("shard", "n_ids", "doc_ids", "lengths", "zeros", "planes").mapInArrow(
        unpack, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(offsets, "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into token files and report, from the files, where each one lies."""
    folder = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer, end_id=2)
    return documents_in(read_token_files(spark, folder))
