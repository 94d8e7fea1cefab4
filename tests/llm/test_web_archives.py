"""Round trips through web archives, on pages made up for the tests."""

import base64
import hashlib
import random
from pathlib import Path

import pytest
import zstandard

from ridelake.llm import web_archives

SCHEMA = "page_id long, url string, html string, key string, n int, original long"


def expected(pages, least):
    payloads = [(i, (h or "").encode()) for i, _, h in pages]
    out = []
    for i, p in payloads:
        holder = max((j for j, q in payloads if q == p and j is not None), default=None) if len(p) >= least else i
        refers = None if holder == i else holder
        out.append((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=repr)


@pytest.fixture
def pages():
    r = random.Random(1)
    page = lambda n: "".join(r.choice("abc<>é\r\n :") for _ in range(n))
    texts = [page(r.choice((3, 40, 900))) for _ in range(60)] + [None, "", "x", "WARC/1.1\r\n\r\n"]
    rows = [(k, f"http://example.org/{k}", texts[k] if k < 64 else r.choice(texts)) for k in range(160)]
    return rows + [(k, None, texts[5]) for k in range(200, 300)] + [rows[3], (None, "a b\nc", "only here"), (None, "u", texts[5]), (400, "u", "z" * 300_000)]


@pytest.mark.parametrize("least, common", [(0, 1000), (0, 3), (30, 10)])
def test_archives_round_trip(spark, monkeypatch, scratch, pages, least, common):
    monkeypatch.setattr(web_archives, "COMMON", common)
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 5000)
    table = spark.createDataFrame([(*p, "k", 1, 7) for p in pages], SCHEMA).repartition(3)
    web_archives.write_archives(table, f"{scratch}/out", least)
    rows = web_archives.read_archives(spark, f"{scratch}/out").collect()
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows), key=repr) == expected(pages, least)
    html = {i: (h or "").encode() for i, _, h in pages}
    assert all(bytes(r["payload"]) == html[r["page_id"]] for r in rows if r["payload"] is not None and r["page_id"] is not None)


def test_single_records_and_whole_files(spark, scratch, pages):
    table = spark.createDataFrame([(*p, "k", 1, 7) for p in pages], SCHEMA)
    web_archives.write_archives(table, f"{scratch}/out")
    wanted = spark.createDataFrame([("<urn:page:400>",), ("<urn:page:7>",), ("<urn:page:9999>",)], "record_id string")
    assert {r["page_id"] for r in web_archives.read_archives(spark, f"{scratch}/out", wanted).collect()} == {7, 400}
    text = b"".join(zstandard.ZstdDecompressor().stream_reader(p.open("rb"), read_across_frames=True).read()
                    for p in Path(f"{scratch}/out/archives").glob("*.warc.zst"))
    assert text.count(b"\r\nWARC-Record-ID: ") == len(pages)


def test_frames_are_independent(tmp_path):
    import pyarrow.fs

    files = pyarrow.fs.LocalFileSystem()
    bundle = web_archives.Bundle(files.open_output_stream(f"{tmp_path}/x"), frame_bytes=100)
    records = [bytes([k]) * (k * 7 % 160 + 1) for k in range(50)]
    places = [bundle.add(r) for r in records]
    bundle.close()
    reader = web_archives.BundleReader(files.open_input_file(f"{tmp_path}/x"))
    for record, (frame, start) in reversed(list(zip(records, places))):
        assert reader.frame(frame)[start:start + len(record)] == record
    assert len(reader.places) > 10


def test_no_pages(spark, scratch):
    web_archives.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/out")
    assert web_archives.read_archives(spark, f"{scratch}/out").count() == 0
