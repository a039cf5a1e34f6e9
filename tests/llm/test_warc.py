"""WARC archives: exact round trips, duplicates, odd rows and damaged files."""

import base64
import gzip
import hashlib
import io

import pytest

from wearlytics.llm import warc
from wearlytics.llm.warc import read_archives, read_records, record, write_archives

# Made up for the tests: equal, empty, missing and very long pages.
PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/x y\r\nHost: z", "<p>two</p>"), (3, None, "<p>one</p>"), (4, "u", None),
         (5, "u", ""), (6, "u", "über \r\n\r\n " * 300_000), (7, "u", "<p>one</p>"), (7, "u", "<p>one</p>"), (None, "u", "<p>one</p>"),
         (None, None, "only here"), (8, "u", "\0 WARC/1.1\r\n\r\n")]


def expected(pages, min_bytes):
    out = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same = [i for i, _, other in pages if (other or "") == (html or "") and i is not None]
        holder = max(same) if same and len(payload) >= min_bytes else page_id
        revisit = holder != page_id
        out.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                    "revisit" if revisit else "response", holder if revisit else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("min_bytes", [0, 1, 11])
def test_round_trip(spark, tmp_path, min_bytes):
    pages = spark.createDataFrame([(*p, "clash", 1) for p in PAGES], "page_id long, url string, html string, key string, refers_to int")
    archives = write_archives(pages, f"file:{tmp_path}/web", min_bytes, archive_bytes=400)
    assert archives.count() > 4
    rows = read_archives(archives).collect()
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows]
    assert sorted(got, key=str) == expected(PAGES, min_bytes)
    assert all(r.intact for r in rows)
    texts = {r.page_id: bytes(r.payload).decode() for r in rows if r.record_type == "response" and r.page_id}
    assert all(texts[i] == (html or "") for i, _, html in PAGES if i in texts)


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, str(tmp_path / "web"))).collect() == []


def test_records_are_plain_gzip_and_damage_shows():
    first, second = record(1, "u", b"<p>first</p>", None, "2026-01-01T00:00:00Z"), record(2, "u", b"x", 1, "2026-01-01T00:00:00Z")
    assert gzip.decompress(first).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    other = gzip.compress(b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n")
    rows = list(read_records(io.BytesIO(other + first + second)))
    assert [(r[0], r[2], r[6], r[7]) for r in rows] == [(1, "response", True, b"<p>first</p>"), (2, "revisit", True, None)]
    changed = gzip.compress(gzip.decompress(first).replace(b"first", b"f1rst"))
    assert [r[6] for r in read_records(io.BytesIO(changed))] == [False]
    for broken in (first[:-20], gzip.compress(gzip.decompress(first)[:-8]), gzip.compress(gzip.decompress(first).replace(b"first", b"first!"))):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(broken)))


@pytest.mark.parametrize("size", range(1, 40))
def test_records_end_anywhere_in_a_piece_of_the_stream(monkeypatch, size):
    monkeypatch.setattr(warc, "CHUNK", size)
    pages = [(i, f"<p>{i}</p>".encode() * i) for i in range(5)]
    archive = b"".join(record(i, "u", page, None, "2026-01-01T00:00:00Z") for i, page in pages)
    assert [(r[0], r[7], r[6]) for r in read_records(io.BytesIO(archive))] == [(i, page, True) for i, page in pages]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(archive[:-3])))
