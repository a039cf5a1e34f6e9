"""WARC archives of web pages: one gzip member a record, read back in sequence.

Archives are ordinary ``.warc.gz`` files, so other tools can read them.  Tasks
write them side by side and return their names; Spark commits this list as a
table, so files of lost or repeated tasks are never read.

The reader keeps only a piece of an archive in memory.  It inflates one member
at a time, takes as many bytes as the record's header announces, and compares
the digests in the header with those of what it read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.common import stored
from wearlytics.llm.tokens import text_batches
from wearlytics.operators.joins import lookup

PAGE_URI = "urn:page:"
CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 28
END = b"\r\n\r\n"
CONTROLS = re.compile(r"[\x00-\x20\x7f]")
ARCHIVES = "path string, n_records long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "intact boolean, payload binary")


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers hold it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _uri(page_id: int | None) -> str:
    return f"<{PAGE_URI}{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _page_id(uri: str | None) -> int | None:
    return int(uri[len(PAGE_URI) + 1:-1]) if uri and uri.startswith(f"<{PAGE_URI}") else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page's record, compressed.

    With ``refers_to`` it is a revisit: it has the size and digest of the
    payload and names the record that holds it.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _uri(page_id), "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = CONTROLS.sub(lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _uri(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + END) + packer.flush()


class Members:
    """The gzip members of a stream, inflated piece by piece."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed = stream, b""

    def open_next(self) -> bool:
        """Go to the next member; False at the end of the stream."""
        self.packed = self.packed or self.stream.read(CHUNK)
        self.inflater, self.ready = zlib.decompressobj(wbits=31), b""
        return bool(self.packed)

    def _more(self) -> bytes:
        while not self.inflater.eof:
            data = self.inflater.decompress(self.packed, CHUNK)
            self.packed = self.inflater.unused_data if self.inflater.eof else self.inflater.unconsumed_tail
            if data:
                return data
            if not self.inflater.eof and not self.packed:
                self.packed = self.stream.read(CHUNK)
                if not self.packed:
                    raise ValueError("the archive ends inside a record")
        return b""

    def until(self, mark: bytes) -> bytes:
        """Bytes up to the next ``mark``, which is passed over."""
        while mark not in self.ready:
            more = self._more()
            if not more:
                raise ValueError("a record has no end of header")
            self.ready += more
        found, self.ready = self.ready.split(mark, 1)
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            self.ready = self.ready or self._more()
            if not self.ready:
                raise ValueError("a record is shorter than its header says")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def close(self) -> None:
        """Read the member to its end: its checksum may lie in a later piece of the stream than its last byte."""
        if self.ready or self._more():
            raise ValueError("a member goes on after its record")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields after the first line, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream: BinaryIO, payloads: bool = True) -> Iterator[tuple]:
    """Pages of one archive in the order of ``RECORDS``; other kinds of record are passed over."""
    members = Members(stream)
    while members.open_next():
        fields = _fields(members.until(END))
        block, body, http, kept, size = hashlib.sha1(), hashlib.sha1(), b"", [], 0
        in_body = False
        for piece in members.take(int(fields["content-length"])):
            block.update(piece)
            if not in_body:
                http += piece
                in_body = END in http
                http, piece = http.split(END, 1) if in_body else (http, b"")
            body.update(piece)
            size += len(piece)
            if payloads:
                kept.append(piece)
        if b"".join(members.take(len(END))) != END:
            raise ValueError("a record is longer than its header says")
        members.close()
        kind = fields["warc-type"]
        if kind not in ("response", "revisit"):
            continue
        named = fields["warc-payload-digest"].removeprefix("sha1:")
        intact = fields["warc-block-digest"] == f"sha1:{base64.b32encode(block.digest()).decode()}"
        if kind == "revisit":
            size = int(_fields(http)["content-length"])
        else:
            intact = intact and named == base64.b32encode(body.digest()).decode()
        yield (_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _page_id(fields.get("warc-refers-to")),
               size, named, intact, b"".join(kept) if payloads and kind == "response" else None)


def _revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Pages whose payload another page holds: (page_id, key, refers_to)."""
    keys = stored(pages.select("page_id", "key", F.octet_length("html").alias("size")), "page-digests")
    holders = keys.where(F.col("size") >= min_bytes).groupBy("key").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    same = keys.join(holders.where("n > 1 and refers_to is not null"), "key").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    return stored(same.select("page_id", "key", "refers_to").distinct(), "revisits")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (page_id, url, html) rows as WARC records into ``folder``; returns the archives (path, n_records).

    Of pages with equal html of at least ``min_bytes`` bytes, the one with the
    largest id is written as a response and the others as revisits of it.
    Null html is an empty payload.  A page without an id never is the response
    of others with an id; repeated rows of the page that holds a payload all are
    responses.  An archive is closed once it has ``archive_bytes``.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.unhex(F.sha1(html.cast("binary"))).alias("key"))
    copies = lookup(_revisits(pages, min_bytes).withColumnsRenamed({"page_id": "_id", "key": "_key"}))
    pages = pages.join(copies, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, out, n = "", None, 0
        for frame in text_batches(frames):
            for page_id, url, page, holder in frame.itertuples(index=False):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, n = store.open_output_stream(f"{root}/{name}", compression=None), 0
                ids = [None if pd.isna(i) else int(i) for i in (page_id, holder)]
                out.write(record(ids[0], url, page.encode("utf-8", "surrogatepass"), ids[1], date))
                n += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [n]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [n]})

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInPandas(write, ARCHIVES), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The pages in WARC archives, given as a table with their ``path``.

    Columns: page_id, url, record_type (response or revisit), refers_to (the
    page a revisit stands for), payload_bytes and payload_digest of the full
    payload, intact (whether all digests are right) and payload, which is null
    in revisits and with ``payloads=False``.  A damaged frame stops the job.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for frame in frames:
            for path in frame["path"]:
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for row in read_records(stream, payloads):
                        rows.append(row)
                        size += len(row[-1] or b"")
                        if len(rows) == 5000 or size > 16 * CHUNK:
                            yield _typed(pd.DataFrame(rows, columns=columns))
                            rows, size = [], 0
                    yield _typed(pd.DataFrame(rows, columns=columns))

    # An archive is one task's work: deal them out evenly.
    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInPandas(read, RECORDS)


def _typed(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.astype({"page_id": "Int64", "refers_to": "Int64"})
