"""WARC archives of web pages: a writer and a sequential reader.

An archive is a row of gzip members, one per record. The writer stores each
payload once, as a ``response``; a page with the same payload becomes a
``revisit`` that names the page it repeats. The reader decompresses as it
goes, frames each record by its Content-Length and checks its digests, so
neither end holds an archive in memory.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.columns import spread

_VERSION = b"WARC/1.1\r\n"
_READ = 1 << 16
_PAGE = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _fields(pairs: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs.items()).encode() + b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record as a gzip member. A revisit has the HTTP headers but no payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()) or "about:blank",
        "WARC-Concurrent-To": f"<{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": f"<{_PAGE}{'' if refers_to is None else refers_to}>"}
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_VERSION + _fields(head) + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    """Header fields by lower-case name, and the block."""

    fields: dict[str, str]
    block: bytes

    def page(self, name: str) -> int | None:
        value = self.fields.get(name, "").strip("<>").removeprefix(_PAGE)
        return int(value) if value else None


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The decompressed pieces of each gzip member in turn."""
    data = stream.read(_READ)
    while data:
        unpacker = zlib.decompressobj(31)

        def member(first: bytes) -> Iterator[bytes]:
            while first:
                yield unpacker.decompress(first)
                if unpacker.eof:
                    return
                first = stream.read(_READ)
            raise ValueError("the archive ends within a record")

        yield member(data)
        data = unpacker.unused_data or stream.read(_READ)


def read_records(stream) -> Iterator[Record]:
    """Records of a stream in order; raises ValueError at a damaged one."""
    for member in _members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            more = next(member, None)
            if more is None:
                raise ValueError("a record has no end of headers")
            data += more
        version, *lines = bytes(data[:end]).decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("a gzip member is not a WARC record")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(fields["content-length"])
        for more in member:
            data += more
        block = bytes(data[end + 4 : end + 4 + size])
        if len(block) != size or data[end + 4 + size :] != b"\r\n\r\n":
            raise ValueError("a record's length does not match its header")
        if fields["warc-block-digest"] != f"sha1:{digest(block)}":
            raise ValueError("a record's block does not match its digest")
        yield Record(fields, block)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    smallest_shared: int = 0, date: str = "2026-01-01T00:00:00Z",
) -> DataFrame:
    """Write one archive per partition; returns their paths and record counts.

    Of the pages with equal payloads of at least ``smallest_shared`` bytes,
    the one with the smallest id holds the payload and the others refer to
    it. Rows that repeat that id hold it as well. Null ids come last, and a
    null payload is empty. Other columns are ignored.

    Each attempt of a task writes a file of its own name, and the returned
    table names only those of attempts that succeeded, so archives left by a
    lost executor are never read. ``folder`` is a URI that all executors reach.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("key", F.unhex(F.sha1("payload"))).withColumn("part", spread(pages, "page_id", "url"))
    # A common payload is spread over many parts, which share their smallest ids before pages meet them.
    first = (
        rows.where(F.length("payload") >= smallest_shared).groupBy("key", "part").agg(F.min("page_id").alias("least"))
        .select("key", "part", F.min("least").over(W.partitionBy("key")).alias("refers_to"), F.lit(True).alias("shared"))
    )
    marked = rows.join(first, ["key", "part"], "left").withColumn(
        "revisit", F.coalesce("shared", F.lit(False)) & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for r in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(*r, date))
                    n += 1
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([n])], ["archive", "n_records"])

    columns = marked.select("page_id", "url", "payload", "refers_to", "revisit")
    columns.mapInArrow(write, "archive string, n_records long").write.parquet(f"{folder}-list")
    return pages.sparkSession.read.parquet(f"{folder}-list")


def read_archives(archives: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per record of the archives in the column ``archive``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload:
    recomputed for a response, taken from the headers for a revisit.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_col, "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows: list[tuple] = []
        for uri in (u for b in batches for u in b.column(0).to_pylist()):
            store, path = fs.FileSystem.from_uri(uri)
            with store.open_input_stream(path, compression=None) as stream:
                for r in read_records(stream):
                    kind, stated = r.fields["warc-type"], r.fields["warc-payload-digest"].removeprefix("sha1:")
                    http, _, payload = r.block.partition(b"\r\n\r\n")
                    size = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
                    if kind == "response" and (len(payload) != size or digest(payload) != stated):
                        raise ValueError(f"a payload in {uri} does not match its headers")
                    rows.append((r.page("warc-concurrent-to"), size, stated, kind, r.page("warc-refers-to")))
                    if len(rows) == 4096:
                        yield batch(rows)
                        rows = []
        if rows:
            yield batch(rows)

    n = max(1, archives.count())
    return archives.select("archive").repartition(n, "archive").mapInArrow(
        read, f"`{id_col}` long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
