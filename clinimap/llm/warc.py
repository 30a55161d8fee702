"""Web archives: one gzip member per record, written and read in parallel by file.

A page whose payload equals that of another record is stored as a revisit: it
keeps its own headers and the digest but not the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimap.llm.storage import dealt, new_folder, open_folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16
FILE_BYTES = 1 << 30  # a task starts another archive beyond this size
RECORD_COLUMNS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
                  "refers_to long, payload binary")


def digest(data: bytes) -> str:
    """Base32 SHA-1, as archives label their blocks and payloads."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_value(text: str | None) -> str:
    """A header's value on one line; control characters become percent codes."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text or "")


def record_member(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member: WARC headers, then the HTTP response.

    With ``refers_to`` the record is a revisit and ends after the HTTP headers,
    whose Content-Length still states the full payload's size.
    """
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Target-URI", header_value(url)),
              ("WARC-Date", "1970-01-01T00:00:00Z"),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response")]
    if refers_to is None:
        block += payload
    else:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


class MemberStream:
    """The inflated bytes of one gzip member after another, read piece by piece."""

    def __init__(self, source: BinaryIO):
        self.source, self.raw, self.ready = source, b"", bytearray()
        self.inflate = None

    def next_member(self) -> bool:
        """Move to the next member; false at the end of the file."""
        if self.ready or (self.inflate and not self.inflate.eof):
            raise ValueError("the record before isn't read to its end")
        self.raw = self.raw or self.source.read(CHUNK)
        self.inflate = zlib.decompressobj(31)
        return bool(self.raw)

    def more(self) -> bool:
        """Inflate another piece of this member; false when it has ended."""
        while not self.inflate.eof:
            self.raw = self.raw or self.source.read(CHUNK)
            if not self.raw:
                raise EOFError("the archive ends within a record")
            piece = self.inflate.decompress(self.raw, CHUNK)
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if piece:
                self.ready += piece
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        """Bytes up to ``mark``, which is dropped."""
        start = 0
        while (at := self.ready.find(mark, start)) < 0:
            start = max(0, len(self.ready) - len(mark) + 1)
            if not self.more():
                raise EOFError("a record's headers don't end")
        found = bytes(self.ready[:at])
        del self.ready[:at + len(mark)]
        return found

    def exactly(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        while len(self.ready) < size:
            if not self.more():
                raise EOFError("a record is shorter than its Content-Length")
        found = bytes(self.ready[:size])
        del self.ready[:size]
        return found


def headers(text: bytes) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names; the first line is skipped."""
    pairs = (line.partition(":") for line in text.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(source: BinaryIO) -> Iterator[tuple]:
    """Records of one archive in file order, one in memory at a time.

    Each block is framed by its Content-Length, and the block's and payload's
    digests are verified; a mismatch or a cut file raises an error.
    """
    stream = MemberStream(source)
    page = re.compile(r"<urn:page:(-?\d+)>")
    while stream.next_member():
        fields = headers(stream.until(b"\r\n\r\n"))
        block = stream.exactly(int(fields["content-length"]))
        if stream.exactly(4) != b"\r\n\r\n" or stream.more():
            raise ValueError("a record doesn't end after its Content-Length")
        if fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError(f"block digest of {fields['warc-record-id']} doesn't match")
        http, _, payload = block.partition(b"\r\n\r\n")
        size, stated = int(headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
        is_revisit = fields["warc-type"] == "revisit"
        if not is_revisit and (len(payload) != size or digest(payload) != stated):
            raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
        refers = int(page.fullmatch(fields["warc-refers-to"])[1]) if is_revisit else None
        yield (int(page.fullmatch(fields["warc-record-id"])[1]), fields["warc-target-uri"], fields["warc-type"], size,
               stated, refers, None if is_revisit else payload)


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as archives; returns the table of files (``path, records``).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id holds the payload and the others revisit it.
    Null html is an empty payload; null urls are written empty.  Repeated
    page_ids get a record each.  Other columns are ignored.  A file that a lost
    task left half-written isn't in the table and so is never read.
    """
    folder = new_folder(pages.sparkSession, "warc")
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    # SHA-1 labels records; a second hash beside it decides which payloads are equal.
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload")).withColumn("same", F.concat(F.sha1("payload"), F.md5("payload")))
    holders = rows.where(F.octet_length("payload") >= least_bytes).groupBy("same").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    linked = rows.join(holders, "same", "left").select(
        "page_id", "url", "payload", F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = open_folder(folder)
        system.create_dir(base, recursive=True)
        out, path, count = None, "", 0
        for batch in batches:
            for page_id, url, data, refers in zip(batch.page_id, batch.url, batch.payload, batch.refers_to, strict=True):
                if out is None:
                    name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out, path = system.open_output_stream(f"{base}/{name}", compression=None), f"{folder}/{name}"
                out.write(record_member(page_id, url, bytes(data), None if pd.isna(refers) else int(refers)))
                count += 1
                if out.tell() > FILE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [path], "records": [count]})
                    out, count = None, 0
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    files = linked.mapInPandas(write, "path string, records long")
    files.write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema("path string, records long").parquet(f"{folder}/files")


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Records of the archives at ``path``; each file is read from start to end by one task.

    Returns ``RECORD_COLUMNS``; a revisit has the digest and size of its full
    payload but no payload.
    """
    names = [part.partition(" ")[0] for part in RECORD_COLUMNS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch.path):
            system, name = open_folder(path)
            rows, held = [], 0
            with system.open_input_stream(name, compression=None) as source:
                for record in read_records(source):
                    rows.append(record)
                    held += len(record[-1] or b"")
                    if held > 1 << 24 or len(rows) == 5000:
                        yield _frame(rows, names)
                        rows, held = [], 0
            yield _frame(rows, names)

    return dealt(files.select("path"), "path").mapInPandas(read, RECORD_COLUMNS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"refers_to": "Int64"})
