"""WARC archives of web pages with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so that one
record can be read by a range read.  Of pages with equal payloads only one is
stored; the others are revisit records that refer to it.

The capture index lists every record under its URL key, in which the host is
reversed (``com,example,www)/path``), so that a site's pages stand together.
The sorted entries are compressed in blocks.  Each part of the index ends with
a small directory of the first key of every block.  A lookup searches the
part, then its directory, and reads the blocks that can hold the key.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.session import ensure_checkpoint_dir

#: Entries of one compressed block of the index.
BLOCK_ENTRIES = 3000
#: Compressed bytes of records that one task reads back.
BYTES_PER_TASK = 4 << 20
#: Bytes at the end of an index part that give the length of its directory.
FOOTER = 8

TEXT, LONG = pa.string(), pa.int64()
ENTRY = "url_key string, page_id long, archive string, offset long, length long"
CAPTURE = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host reversed and in lower case, then path and query; scheme and fragment have no part."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' if parts.query else ''}{parts.query}"


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=names)


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def _record(kind: str, page: int, url: str, date: str, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that keeps the HTTP headers alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {json.dumps(url)[1:-1] if url else ''}", f"WARC-Payload-Digest: sha1:{digest}"]
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    else:
        block += payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The capture in one uncompressed record; a revisit has no payload of its own."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    page, refers_to = (x[len("<urn:page:"):-1] for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To", "<urn:page:>")))
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": int(page) if page != "None" else None, "url": json.loads(f'"{fields["WARC-Target-URI"]}"') or None,
            "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": fields["WARC-Type"], "refers_to": int(refers_to) if refers_to else None,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, row_id: str = "page_id", url: str = "url",
                   html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write all pages below ``folder`` and return one index entry per record.

    Of pages whose payloads are equal and have ``least_bytes`` or more, the
    one with the smallest id is a response and the others revisit it.  NULL
    html is an empty payload.  Rows without an id are responses.  Every task
    attempt writes a file of its own; entries name files of finished attempts.
    """
    session, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col(row_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                         F.coalesce(html, F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha1(F.encode("html", "UTF-8")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Written, so that the join with the pages is planned by the true size.
    digests.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct().write.parquet(
        f"{folder}/revisits")
    revisits = session.read.parquet(f"{folder}/revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, offset = f"archives/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            entries = []
            for page, link, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(f"{root}/archives", recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                kind = "response" if refers_to is None else "revisit"
                member = _member(_record(kind, page, link, date, text.encode(), refers_to))
                out.write(member)
                entries.append((url_key(link), page, name, offset, len(member)))
                offset += len(member)
            if entries:
                yield _batch(entries, [TEXT, LONG, TEXT, LONG, LONG], ["url_key", "page_id", "archive", "offset", "length"])
        if out is not None:
            out.close()

    (pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
     .mapInArrow(write, ENTRY).write.parquet(f"{folder}/entries"))
    return session.read.parquet(f"{folder}/entries")


def write_index(entries: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Write the sorted entries below ``folder`` and return first key, last key and name of each part."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        rows, directory, name = [], [], f"index/{uuid.uuid4().hex}"
        out, offset, last = None, 0, None

        def flush() -> None:
            nonlocal out, offset, last
            if out is None:
                store.create_dir(f"{root}/index", recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            data = zlib.compress("\n".join(json.dumps(r) for r in rows[:BLOCK_ENTRIES]).encode())
            out.write(data)
            directory.append((rows[0][0], offset, len(data)))
            offset, last = offset + len(data), rows[:BLOCK_ENTRIES][-1][0]
            del rows[:BLOCK_ENTRIES]

        for batch in batches:
            rows += zip(*(c.to_pylist() for c in batch.columns))
            while len(rows) > BLOCK_ENTRIES:
                flush()
        if rows:
            flush()
        if out is not None:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(FOOTER, "big"))
            out.close()
            yield _batch([(directory[0][0], last, name)], [TEXT] * 3, ["first", "last", "part"])

    parts = (entries.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
             .mapInArrow(write, "first string, last string, part string"))
    return sorted(tuple(p) for p in parts.collect())


@lru_cache(maxsize=16)
def _directory(folder: str, part: str) -> tuple[list[str], list]:
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{part}") as file:
        size = file.size()
        length = int.from_bytes(file.read_at(FOOTER, size - FOOTER), "big")
        directory = json.loads(zlib.decompress(file.read_at(length, size - FOOTER - length)))
    return [d[0] for d in directory], directory


def lookup(urls: DataFrame, parts: list[tuple[str, str, str]], folder: str) -> DataFrame:
    """All captures of the URLs in the first column; each comes once, however often a URL is asked for.

    Keys are searched in the list of parts and in the parts' directories.  The
    blocks that can hold a key are then read by their ranges, and so are the
    records; a key with very many captures is spread over its blocks.
    """
    firsts, lasts = [p[0] for p in parts], [p[1] for p in parts]

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in {url_key(u) for u in batch.column(0).to_pylist()}:
                for _, _, part in parts[bisect_left(lasts, key):bisect_right(firsts, key)]:
                    keys, blocks = _directory(folder, part)
                    begin = max(bisect_left(keys, key) - 1, 0)
                    found += [(key, part, *b[1:]) for b in blocks[begin:bisect_right(keys, key)]]
            if found:
                yield _batch(found, [TEXT, TEXT, LONG, LONG], ["key", "part", "at", "size"])

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        block, entries = None, {}
        for batch in batches:
            found = []
            for key, *place in zip(*(c.to_pylist() for c in batch.columns)):
                if place != block:
                    block, entries = place, {}
                    with store.open_input_file(f"{root}/{place[0]}") as file:
                        for line in zlib.decompress(file.read_at(place[2], place[1])).split(b"\n"):
                            entry = json.loads(line)
                            entries.setdefault(entry[0], []).append(entry[2:])
                found += entries.get(key, [])
            if found:
                yield _batch(found, [TEXT, LONG, LONG], ["archive", "at", "size"])

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != name:
                    name, file = archive, store.open_input_file(f"{root}/{archive}")
                rows.append(parse_record(zlib.decompress(file.read_at(size, at), wbits=31)))
                held += rows[-1]["payload_bytes"]
                if held > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    blocks = (urls.select(urls.columns[0]).mapInArrow(find_blocks, "key string, part string, at long, size long")
              .distinct().repartition("part", "at").sortWithinPartitions("part", "at", "key"))
    ensure_checkpoint_dir(urls.sparkSession)
    # Places are small, but what they point to is not: the bytes to read set the number of tasks.
    places = blocks.mapInArrow(read_blocks, "archive string, at long, size long").checkpoint()
    tasks = 1 + (places.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_TASK
    records = places.repartition(tasks, "archive", F.expr("at div 1048576")).sortWithinPartitions("archive", "at")
    return records.mapInArrow(read_records, CAPTURE)
