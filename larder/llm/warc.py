"""Web archives with a two-level capture index.

Pages are written as WARC records, one gzip member each.  The first of several pages with
equal payloads keeps it (a response record); the others refer to it (revisit records).

The index finds a capture without scanning archives.  Its keys begin with the URL's host in
reverse (``org,example)/path``), so a site's captures lie together.  Sorted keys go into
compressed blocks of ``BLOCK_LINES``; a sparse directory holds the first key of each block.
A lookup finds the index file by its first key, then the block by binary search in the
directory, reads that block's range, and then the record's own range of the archive.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.staging import saved
from larder.llm.storage import create, new_file, reopen
from larder.llm.words import slices

BLOCK_LINES = 3000
_CRLF = "\r\n"


def url_key(url: Column) -> Column:
    """Sortable form of a URL: reversed host, then path and query; ``-`` for a null."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1), r"\s", "+")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit("-"))


def capture_key(url: Column, page_id: Column) -> Column:
    """The index key of one capture: URL key, a blank, and the zero-padded page id; ``-`` for a null id."""
    return F.concat(url_key(url), F.lit(" "), F.coalesce(F.lpad(page_id.cast("string"), 20, "0"), F.lit("-")))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(name: str, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    uri = re.sub(r"[\s\x00-\x1f]", lambda m: f"%{ord(m[0]):02X}", url) if url else name
    http = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: {len(payload)}{_CRLF * 2}"
    body = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {uri}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head[2:2] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return gzip.compress((_CRLF.join(head) + _CRLF * 2).encode() + body + _CRLF.encode() * 2, 3, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page; returns key, page_id, file, offset and size of each.

    Needs page_id, url and html; a null html is an empty payload.  Of pages with equal
    payloads the smallest page_id is the response; pages without an id keep their own payload,
    and so does each row of an id that is there with different payloads.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sum", F.sha1(F.encode("html", "UTF-8"))).withColumn("n", F.octet_length("html"))
    sums = saved(pages.select("page_id", "sum", "n"), "payloads")
    first = sums.groupBy("sum", "n").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
    repeats = (
        sums.join(first.filter("copies > 1"), ["sum", "n"])
        .filter("page_id <> refers_to")
        .select("page_id", "sum", "n", "refers_to")
        .distinct()
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, at = "", None, 0
        for batch in slices(batches, "html"):
            if out is None:
                path = new_file(folder, ".warc.gz")
                out = create(path)
            places = []
            for row in batch.to_pylist():
                page = row["page_id"]
                name = f"urn:page:{page}" if page is not None else uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{at}").urn
                record = _record(name, row["url"], row["html"].encode(), row["refers_to"])
                out.write(record)
                places.append((at, len(record)))
                at += len(record)
            yield pa.record_batch(
                [
                    batch.column("key"),
                    batch.column("page_id"),
                    pa.array([path] * len(places)),
                    pa.array([a for a, _ in places]),
                    pa.array([n for _, n in places]),
                ],
                names=["key", "page_id", "file", "offset", "size"],
            )
        if out is not None:
            out.close()

    rows = pages.join(repeats, ["page_id", "sum", "n"], "left").drop("sum", "n").withColumn("key", capture_key(F.col("url"), F.col("page_id")))
    return saved(rows.mapInArrow(write, "key string, page_id long, file string, offset long, size long"), "captures")


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write sorted index files; returns first_key and file of each (one per range of keys)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in b.to_pylist())
        path, out, at, directory = "", None, 0, []
        while lines := list(itertools.islice(rows, BLOCK_LINES)):
            if out is None:
                path = new_file(folder, ".idx")
                out = create(path)
            text = "".join(json.dumps([r["key"], r["file"], r["offset"], r["size"]]) + "\n" for r in lines)
            block = zlib.compress(text.encode(), 3)
            directory.append((lines[0]["key"], at, len(block)))
            out.write(block)
            at += len(block)
        if out is not None:
            table = zlib.compress(json.dumps(directory).encode())
            out.write(table + len(table).to_bytes(8, "little"))
            out.close()
            yield pa.record_batch([pa.array([directory[0][0]]), pa.array([path])], names=["first_key", "file"])

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return saved(ordered.mapInArrow(write, "first_key string, file string"), "index")


def _find(wanted: Iterator[str], files: list[tuple[str, str]]) -> Iterator[tuple[str, str, int, int]]:
    """Locations of all captures of the wanted keys; ascending keys read each directory and block once."""
    starts = [k for k, _ in files]
    opened = block_at = None
    for key, _ in itertools.groupby(wanted):
        place = bisect.bisect_right(starts, key) - 1
        if place < 0:
            continue
        if place != opened:
            with reopen(files[place][1]) as f:
                end = f.size() - 8
                size = int.from_bytes(f.read_at(8, end), "little")
                directory = json.loads(zlib.decompress(f.read_at(size, end - size)))
            firsts, opened, block_at = [d[0] for d in directory], place, None
        # Captures with one key may begin at the end of a block and fill the next ones.
        for at in range(max(0, bisect.bisect_left(firsts, key) - 1), bisect.bisect_right(firsts, key)):
            if at != block_at:
                with reopen(files[place][1]) as f:
                    text = zlib.decompress(f.read_at(directory[at][2], directory[at][1]))
                lines = [json.loads(x) for x in text.splitlines()]
                keys, block_at = [x[0] for x in lines], at
            for line in lines[bisect.bisect_left(keys, key) : bisect.bisect_right(keys, key)]:
                yield tuple(line)


def find_captures(index: DataFrame, keys: DataFrame) -> DataFrame:
    """key, file, offset and size of every capture with a wanted key (see ``capture_key``).

    Pages without an id share a key where their URLs are equal; each is found once.
    Tasks hold the first keys of the index files, one per range of keys.
    """
    files = sorted((r.first_key, r.file) for r in index.collect())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = (k for b in batches for k in b.column("key").to_pylist())
        found = _find(wanted, files)
        while rows := list(itertools.islice(found, 10_000)):
            yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["key", "file", "offset", "size"])

    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.select("key").dropna().repartitionByRange(parts, "key").sortWithinPartitions("key")
    return ordered.mapInArrow(search, "key string, file string, offset long, size long")


def _parse(record: bytes) -> dict:
    head, _, body = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(_CRLF)[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(page[1]) if (page := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "response" and _digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": number("WARC-Record-ID"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "url": fields["WARC-Target-URI"],
        "payload": payload.decode() if fields["WARC-Type"] == "response" else None,
    }


RECORD = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.string())]
)


def read_records(locations: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records at the given file, offset and size, each read by its own range."""
    schema = RECORD if with_payload else pa.schema(list(RECORD)[:-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, f = None, None
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = []
                for r in batch.slice(low, 500).to_pylist():
                    if r["file"] != path:
                        if f is not None:
                            f.close()
                        path, f = r["file"], reopen(r["file"])
                    rows.append(_parse(f.read_at(r["size"], r["offset"])))
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if f is not None:
            f.close()

    parts = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = locations.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    kinds = {"int64": "long", "string": "string"}
    return ordered.mapInArrow(read, ", ".join(f"{x.name} {kinds[str(x.type)]}" for x in schema))
