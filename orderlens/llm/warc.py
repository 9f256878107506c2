"""Web pages as WARC archives: writing them with one record per page, and reading them back.

Every record is a gzip member of its own, so archives can be joined end to end and read
from any record on. The reader goes through an archive once: it decompresses a little at
a time, reads a record's header up to the empty line, then exactly as many bytes as
Content-Length says, and checks the digests. It holds one record at a time.

Pages with equal payloads are stored once. The page with the smallest id is a response
record, the others revisit it and have no payload of their own; payloads shorter than
``least_bytes`` are all stored.

Null html counts as empty, a null url is left out of the header. A null page id is larger
than all others, and its records refer to no page. Rows that repeat an id and its html are
all responses. An empty table gives no archives and no records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import attach_groups, stored
from orderlens.session import scratch_path

#: Bytes after which a task begins a new archive, and bytes read at a time.
ARCHIVE_BYTES, READ_BYTES = 1 << 30, 1 << 18

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


class Fields:
    """Header lines by name, whose case doesn't matter; a line that begins with white space continues the one before."""

    def __init__(self, lines: list[str]):
        self.values: dict[str, str] = {}
        name = ""
        for line in filter(None, lines):
            if line[0] in " \t" and name:
                self.values[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                name = name.strip().lower()
                self.values[name] = value.strip()

    def get(self, name: str, default: str | None = None) -> str | None:
        return self.values.get(name.lower(), default)

    def __getitem__(self, name: str) -> str:
        return self.values[name.lower()]


class Record(NamedTuple):
    headers: Fields
    block: bytes


def digest(data: bytes) -> str:
    """SHA-1 as upper-case base32 text, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member; Content-Length and the block's digest are added."""
    headers = headers | {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None) -> bytes:
    """The response record of a page, or its revisit record if it refers to another page."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
               "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is None:
        return record_bytes(headers, http + payload)
    return record_bytes(headers | {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}, http)


class _Member:
    """One gzip member of a stream, decompressed as it is asked for."""

    def __init__(self, stream: BinaryIO, begun: bytes):
        self.stream, self.packed, self.ready, self.unpacker = stream, begun, bytearray(), zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompress some more; false at the member's end."""
        if self.unpacker.eof:
            return False
        data = self.packed or self.stream.read(READ_BYTES)
        if not data:
            raise ValueError("the archive ends within a record")
        self.ready += self.unpacker.decompress(data, READ_BYTES)
        self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
        return True

    def up_to(self, mark: bytes) -> bytes:
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self.more():
                raise ValueError("a record has no complete header")
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise ValueError("a record is shorter than its Content-Length")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order; raises ValueError for broken framing or a wrong digest."""
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        member = _Member(stream, rest)
        lines = member.up_to(b"\r\n\r\n").decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError("a record does not begin with its version")
        headers = Fields(lines[1:])
        block = member.take(int(headers["Content-Length"]))
        if member.take(4) != b"\r\n\r\n" or member.more() and member.ready:
            raise ValueError("a record is longer than its Content-Length")
        while member.more():
            pass
        if headers.get("WARC-Block-Digest", "sha1:" + digest(block)) != "sha1:" + digest(block):
            raise ValueError(f"the block of {headers.get('WARC-Record-ID')} does not match its digest")
        yield Record(headers, block)
        rest = member.packed


def page_of(record: Record) -> dict:
    """The page that a record holds, its payload's digest checked; a revisit's payload is null."""
    headers, (http, payload) = record.headers, record.block.split(b"\r\n\r\n", 1)
    revisit = headers["WARC-Type"] == "revisit"
    stated = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and digest(payload) != stated:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    fields = Fields(http.decode("latin-1").split("\r\n")[1:])
    number = {name: headers.get(name, "").strip("<>").removeprefix(PAGE_ID) for name in ("WARC-Record-ID", "WARC-Refers-To")}
    return {"page_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None,
            "url": headers.get("WARC-Target-URI"), "payload": None if revisit else payload,
            "payload_bytes": int(fields["Content-Length"]), "payload_digest": stated, "record_type": headers["WARC-Type"],
            "refers_to": int(number["WARC-Refers-To"]) if number["WARC-Refers-To"] else None}


def page_references(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload an earlier page has."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    listed = stored(spark, pages.filter("page_id is not null").select(
        "page_id", F.sha1(html).alias("digest"), F.octet_length(html).alias("bytes")), "page-digests")
    groups = stored(spark, listed.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1"), "payload-groups")
    return (attach_groups(listed.drop("bytes"), groups, ["digest"], "n", listed.count())
            .filter("page_id != refers_to").select("page_id", "digest", "refers_to").distinct())


def write_archives(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write a record for each page to archives in a new shared folder; returns their list (path, records).

    The list names only archives of tasks that ended well, so one left by a lost executor is never read.
    """
    folder = scratch_path(spark, "archives")
    references = page_references(spark, pages, least_bytes).select(
        F.col("page_id").alias("same_id"), F.col("digest").alias("same_digest"), "refers_to")
    html = F.coalesce(pages["html"], F.lit("")).cast("binary")
    referred = pages.select("page_id", "url", "html", F.sha1(html).alias("digest")).join(
        references, (F.col("page_id") == F.col("same_id")) & (F.col("digest") == F.col("same_digest")), "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        stream, written = None, []
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for row in batch.itertuples(index=False):
                if stream is None or stream.tell() >= ARCHIVE_BYTES:
                    if stream is not None:
                        stream.close()
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    stream = system.open_output_stream(f"{base}/{name}", compression=None)
                    written.append([f"{folder}/{name}", 0])
                stream.write(page_record(row.page_id, row.url, row.html, row.refers_to))
                written[-1][1] += 1
        if stream is not None:
            stream.close()
        yield pd.DataFrame(written, columns=["path", "records"])

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    return stored(spark, referred.select(ids[0], "url", "html", ids[1]).mapInPandas(write, "path string, records long"),
                  "archive-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages of listed archives: page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, base = fs.FileSystem.from_uri(path)
                with system.open_input_stream(base, compression=None) as stream:
                    pages, size = [], 0
                    for page in map(page_of, read_records(stream)):
                        pages.append(page)
                        size += len(page["payload"] or b"")
                        if size > READ_BYTES * 16 or len(pages) >= 1000:
                            yield _frame(pages)
                            pages, size = [], 0
                    if pages:
                        yield _frame(pages)

    # A task for each archive, and at least one.
    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _frame(pages: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(pages).astype({"page_id": "Int64", "refers_to": "Int64"})
