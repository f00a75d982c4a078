"""Web archives: WARC files of pages, and a two-level index from URLs to their records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINES_PER_BLOCK = 3000
READ_AT_ONCE = 8 << 20
COMPRESSION = 3
#: Where a block of the index stands, and its first entry, by which the directory is searched.
DIRECTORY = "key string, page_id long, first_file string, first_offset long, file string, offset long, length long"
ENTRY = "key string, page_id long, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, payload_digest string, refers_to long, payload_bytes long, payload binary"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that pages of a domain sort together: com,example,www)/path."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return quote(url or "", safe="/:?&=%")
    return quote(f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}", safe="/:?&=%,)+@;~!$'(*")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit holds only the HTTP header of the page that it repeats."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one record. The payload of a revisit is NULL, its size that of the full page."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    page = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    kind = fields["WARC-Type"]
    return (page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, fields["WARC-Payload-Digest"].removeprefix("sha1:"), page("WARC-Refers-To"), size, payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) as compressed WARC files, and return the table of their records.

    Of equal pages, the one with the smallest page_id is stored whole and the others
    refer to it; rows that repeat that page_id are stored whole too. NULL html is
    empty. Each task writes files of its own under ``folder`` (any store that
    pyarrow reaches), and the table lists those of completed tasks only: what a
    lost task left is never read. Without pages the table is empty.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", digest.alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(firsts, "digest", "left").select("page_id", "url", "html", F.expr("nullif(first, page_id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        out = None
        for batch in batches:
            if out is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            entries = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                payload = (html or "").encode()
                sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                data = gzip.compress(record(page_id, url, payload, sha1, refers_to, date), COMPRESSION, mtime=0)
                out.write(data)
                entries.append((url_key(url), page_id, name, at, len(data)))
                at += len(data)
            columns = list(zip(*entries, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)], ["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    marked.mapInArrow(write, ENTRY).write.parquet(f"{folder}/records")
    return pages.sparkSession.read.parquet(f"{folder}/records")


def write_index(records: DataFrame, folder: str) -> DataFrame:
    """Sort the records by URL key into compressed blocks, and return the block directory.

    A block holds ``LINES_PER_BLOCK`` lines. The directory has a row for each, with
    its whole first entry, as one URL can fill many blocks. Without records it is empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, at, out, held = f"{uuid.uuid4().hex}.cdx.gz", 0, None, []

        def block() -> tuple:
            data = gzip.compress("".join(f"{line[0]} {json.dumps(line[1:])}\n" for line in held).encode(), mtime=0)
            out.write(data)
            return *held[0][:4], name, at, len(data)

        blocks = []
        for batch in batches:
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append(line)
                if len(held) == LINES_PER_BLOCK:
                    blocks.append(block())
                    at, held = at + blocks[-1][-1], []
        if held:
            blocks.append(block())
        if out is not None:
            out.close()
        columns = list(zip(*blocks, strict=True)) or [[]] * 7
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [field.split()[0] for field in DIRECTORY.split(", ")])

    order = ["key", "page_id", "file", "offset"]
    ranged = records.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(write, DIRECTORY).write.parquet(f"{folder}/directory")
    return records.sparkSession.read.parquet(f"{folder}/directory")


def _lines(data: bytes) -> list[list]:
    """Index lines of one block as [key, page_id, file, offset, length]."""
    lines = gzip.decompress(data).decode().split("\n")[:-1]
    return [[key, *json.loads(rest)] for key, rest in (line.split(" ", 1) for line in lines)]


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Every record that the index names, with the columns of ``RECORD``, by range reads of blocks and then of records."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as f:
                    lines = _lines(f.read_at(row["length"], row["offset"]))
                _, _, file, offset, length = zip(*lines, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(file), pa.array(offset), pa.array(length)], ["file", "offset", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        name, source, held, start = None, None, b"", 0
        for batch in batches:
            found, size = [], 0
            for file, offset, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if file != name:
                    name, source, held, start = file, store.open_input_file(f"{path}/{file}"), b"", 0
                if not start <= offset <= offset + length <= start + len(held):
                    held, start = source.read_at(max(length, READ_AT_ONCE), offset), offset
                found.append(parse_record(zlib.decompress(held[offset - start : offset - start + length], 31)))
                size += len(found[-1][-1] or b"")
                if size > READ_AT_ONCE or len(found) == 500:
                    yield _batch(found)
                    found, size = [], 0
            if found:
                yield _batch(found)

    found = directory.mapInArrow(blocks, "file string, offset long, length long")
    stretch = F.floor(F.col("offset") / (16 * READ_AT_ONCE))
    return found.repartition("file", stretch).sortWithinPartitions("file", "offset").mapInArrow(records, RECORD)


def _batch(found: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    names = [field.split()[0] for field in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)


def find_url(directory: DataFrame, folder: str, url: str) -> list[tuple]:
    """All records of one URL: range reads of index blocks and records after a search of the directory.

    Spark looks up the last block that starts before the key, by the order of the
    whole index, and those that start with it; only these are read. A URL that was
    never stored has none.
    """
    key = url_key(url)
    before = directory.where(F.col("key") < key).orderBy(*map(F.desc, ("key", "page_id", "first_file", "first_offset"))).limit(1)
    blocks = before.unionByName(directory.where(F.col("key") == key)).collect()
    store, path = _store(folder)
    out = []
    for block in blocks:
        with store.open_input_file(f"{path}/{block['file']}") as f:
            lines = _lines(f.read_at(block["length"], block["offset"]))
        keys = np.array([line[0] for line in lines])
        for _, _, file, offset, length in lines[np.searchsorted(keys, key) : np.searchsorted(keys, key, "right")]:
            with store.open_input_file(f"{path}/{file}") as f:
                out.append(parse_record(gzip.decompress(f.read_at(length, offset))))
    return out
