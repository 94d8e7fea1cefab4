"""Web archives: pages as WARC records in compressed bundles that can be read in part."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.parts import parts_for
from ridelake.llm.storage import stored
from ridelake.session import fresh_dir
from ridelake.sources.tables import read_table

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
#: Decompressed records that one task reads.
READ_BYTES = 1 << 26
#: A payload of at least one page in this many is looked up by broadcast; there are never more such payloads.
COMMON = 1000
#: Magic numbers of a Zstandard frame that decoders skip, and of a seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = "record_id string, archive string, frame int, start long, size long"
RECORD_SCHEMA = ("record_id string, page_id long, record_type string, refers_to long, url string, payload binary, "
                 "payload_bytes long, payload_digest string")


class Bundle:
    """Writes records into independently compressed frames, with a table of the frames at the end."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int = FRAME_BYTES):
        self.file, self.frame_bytes = file, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.waiting: list[bytes] = []
        self.size, self.written, self.frames = 0, 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame of a record and its place in the decompressed frame; a record never spans frames."""
        if self.waiting and self.size + len(record) > self.frame_bytes:
            self._end_frame()
        place = len(self.frames), self.size
        self.waiting.append(record)
        self.size += len(record)
        return place

    def _end_frame(self) -> None:
        frame = self.compressor.compress(b"".join(self.waiting))
        self.file.write(frame)
        self.frames.append((len(frame), self.size))
        self.waiting, self.size, self.written = [], 0, self.written + len(frame)

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by the table at its end."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        end = file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError("the file has no table of frames")
        # The highest flag says that each entry also has a checksum.
        entry = 12 if flags & 128 else 8
        table = file.read_at(count * entry, end - 9 - count * entry)
        self.places, at = [], 0
        for k in range(count):
            packed, _ = struct.unpack_from("<II", table, k * entry)
            self.places.append((at, packed))
            at += packed

    def frame(self, number: int) -> bytes:
        at, size = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(size, at))


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch("<urn:page:(-?[0-9]+)>", record_id or "")
    return int(found[1]) if found else None


def build_record(record_id: str, url: str | None, payload: bytes | None, payload_bytes: int, sha1: str, refers_to: int | None, date: str) -> bytes:
    """A record with its headers; without a payload it repeats that of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http + (payload or b"") if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id, "WARC-Date": date,
        # White space and control characters would break the header apart.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "WARC-Profile": None if refers_to is None else REVISIT, "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record; a payload that doesn't have the stated digest raises an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    digest, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"record_id": fields["WARC-Record-ID"], "page_id": _page_id(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "refers_to": _page_id(fields.get("WARC-Refers-To")), "url": fields.get("WARC-Target-URI"), "payload": payload if response else None,
            "payload_bytes": int(length[1]), "payload_digest": digest}


def with_originals(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with ``refers_to``, the page with the largest id of those with an equal payload.

    It is null for that page itself and for payloads below ``least_bytes``.
    Only for payloads that occur more than once is anything looked up; very
    common ones, of which there are few, don't move their pages.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"),
                         F.length(html).cast("long").alias("payload_bytes"), F.sha1(html).alias("sha1"), F.sha2(html, 256).alias("key"))
    groups = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("key").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1 and original is not null"), "repeated-payloads")
    common = F.col("n") * COMMON >= pages.count()
    known = F.broadcast(repeated.where(common).select("key", F.col("original").alias("common_original")))
    # Pages with a common payload get a key of their own, which spreads them and finds nothing more.
    own = F.concat(F.lit("-"), F.xxhash64("page_id", "url").cast("string"))
    marked = pages.join(known, "key", "left").withColumn("key", F.when(F.col("common_original").isNull(), F.col("key")).otherwise(own))
    original = F.coalesce("common_original", "original")
    return marked.join(repeated.where(~common).select("key", "original"), "key", "left").select(
        "page_id", "url", "payload", "payload_bytes", "sha1", F.when(~original.eqNullSafe(F.col("page_id")), original).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, fetched: dt.datetime | None = None) -> None:
    """Write each page as a record into ``folder/archives`` and where it lies into ``folder/index``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null page is empty. Of
    pages with equal payloads of at least ``least_bytes``, that with the
    largest id holds it (``response``), and the others refer to it
    (``revisit``). Rows that share that id hold it each. A page without an id
    gets a random record id. ``fetched`` is the time that the records state,
    by default that of the call.

    The archives are Zstandard files that any decoder reads as a whole; the
    table at their end gives access to single frames. ``folder`` is a path or
    an address that every executor can open. A task that is run again writes
    new files; the index names only those of finished tasks, so what a failed
    one left behind is never read.
    """
    date = (fetched or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(f"{base}/archives", recursive=True)
        bundle, name, places = None, None, []
        for batch in batches:
            for page in range(len(batch)):
                row = [batch.column(c)[page].as_py() for c in range(6)]
                page_id, url, payload, payload_bytes, sha1, refers_to = row
                if bundle is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    bundle = Bundle(files.open_output_stream(f"{base}/archives/{name}", compression=None))
                record_id = _record_id(page_id)
                record = build_record(record_id, url, payload, payload_bytes, sha1, refers_to, date)
                places.append((record_id, name, *bundle.add(record), len(record)))
                if bundle.written >= ARCHIVE_BYTES:
                    bundle.close()
                    bundle = None
            if places:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*places))), ["record_id", "archive", "frame", "start", "size"]).cast(
                    pa.schema([("record_id", pa.string()), ("archive", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("size", pa.int64())]))
                places = []
        if bundle is not None:
            bundle.close()

    with_originals(pages, least_bytes).mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str, record_ids: DataFrame | None = None) -> DataFrame:
    """The records of archives, or only those whose ``record_id`` is in a table.

    Only the frames that hold such records are read, each of them once.
    ``payload`` is null for a revisit; its size and digest are those of the
    page it refers to.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    if record_ids is not None:
        index = index.join(record_ids.select("record_id").distinct(), "record_id", "left_semi")
    size = index.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    frames = index.repartition(parts_for(size, READ_BYTES), "archive", "frame") \
        .groupBy("archive", "frame").agg(F.collect_list(F.struct("start", "size")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        name, bundle = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name = row["archive"]
                    bundle = BundleReader(files.open_input_file(f"{base}/archives/{name}"))
                frame = bundle.frame(row["frame"])
                records = [parse_record(frame[p["start"]:p["start"] + p["size"]]) for p in row["places"]]
                yield pa.RecordBatch.from_pylist(records, schema)

    text, whole = pa.string(), pa.int64()
    schema = pa.schema([("record_id", text), ("page_id", whole), ("record_type", text), ("refers_to", whole), ("url", text),
                        ("payload", pa.binary()), ("payload_bytes", whole), ("payload_digest", text)])
    return frames.sortWithinPartitions("archive", "frame").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and list the records that the archives then hold."""
    folder = fresh_dir(spark, "web-archives")
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
