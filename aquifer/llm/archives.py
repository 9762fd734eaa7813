"""Web archives (WARC) with a two-level capture index.

Pages are written as gzipped records, one gzip member each, so that a record can be read by its
place alone. The index sorts one line per record by its URL with the host reversed, in compressed
blocks; the blocks' first and last keys are the sparse upper level. A lookup picks blocks by those
keys, searches inside by halving, and reads only the byte ranges found. Tables of URLs are looked up
by tasks.
"""

from __future__ import annotations

import base64
import bisect
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import count, groupby
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.files import TAIL, read_files, read_range, write_files
from aquifer.llm.tables import arrow_schema, batch_of_rows, prepare, read_table, work_path, written
from aquifer.session import qualified

# Payloads of at least so many bytes are stored once; equal ones refer to that record.
LEAST_REVISITED_BYTES = 0
FILE_BYTES = 16 << 20
BLOCK_LINES = 3000
# An archive is read in steps of this size to find where its records end.
STEP_BYTES = 1 << 15

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
ENTRY = "key string, path string, offset long, length long"
BLOCK = "number long, first_key string, last_key string, block binary"
PLACE = "path string, offset long, length long"


class Record(NamedTuple):
    """A record as read from an archive; a revisit has no payload of its own."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def digest_name(digest: bytes) -> str:
    """A digest as archives write it: base32 in capitals."""
    return base64.b32encode(digest).decode()


def record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name.rstrip(">").rpartition(":")[2]
    return int(number) if number else None


def target(url: str | None) -> str:
    """A page's URL as its record states it."""
    return quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]", errors="replace")


def packed_record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, first: int | None, date: str) -> bytes:
    """One gzipped record. ``first`` names the page whose record holds an equal payload, if any."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target(url),
        "WARC-Payload-Digest": f"sha1:{digest_name(digest)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        headers |= {"WARC-Refers-To": record_name(first), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def opened_record(data: bytes) -> Record:
    """Parse one unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = fields(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return Record(headers, fields(http), payload)


def described(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page, payload length and digest, type and page referred to of one unpacked record."""
    headers, http, payload = opened_record(data)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    other = headers.get("WARC-Refers-To")
    if other is None and digest_name(sha1(payload).digest()) != digest:
        raise ValueError(f"payload of {headers['WARC-Record-ID']} is damaged")
    return page_of(headers["WARC-Record-ID"]), int(http["Content-Length"]), digest, headers["WARC-Type"], other and page_of(other)


def members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and unpacked bytes of every gzip member that holds a record."""
    view, start = memoryview(content), 0
    while start < len(view) - len(TAIL):
        unpacker, at, parts = zlib.decompressobj(31), start, []
        while not unpacker.eof:
            if at >= len(view):
                raise ValueError("an archive ends inside a record")
            parts.append(unpacker.decompress(view[at : at + STEP_BYTES]))
            at = min(at + STEP_BYTES, len(view))
        end = at - len(unpacker.unused_data)
        yield start, end - start, b"".join(parts)
        start = end


def url_key(url: str) -> str:
    """A URL by which captures sort: host from the right, without scheme, port, user and fragment."""
    try:
        parts = urlsplit(url.strip())
        host = parts.hostname or ""
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}){parts.path or '/'}{query}"


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_REVISITED_BYTES) -> None:
    """Write ``page_id, url, html`` as archives under ``path``; a null html is an empty payload.

    Of equal payloads that are long enough, the one with the largest page_id is a response and the
    others are revisits of it. Only digests are grouped, never texts.
    """
    prepare(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    long_enough = F.length("payload") >= least_bytes
    copies = rows.where(long_enough).groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    # As a table their size is known before the join, so payloads are shuffled only if they are many.
    copies = written(copies.where("n > 1").select("sha1", "first"), "payload-copies")
    rows = rows.join(copies, "sha1", "left")
    revisited = F.when(F.col("page_id").isNull() | (F.col("first") != F.col("page_id")), F.col("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = arrow_schema("content binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                parts.append(packed_record(*row, date))
                size += len(parts[-1])
                if size >= FILE_BYTES:
                    yield batch_of_rows([(b"".join(parts),)], schema)
                    parts, size = [], 0
        if parts:
            yield batch_of_rows([(b"".join(parts),)], schema)

    write_files(rows.select("page_id", "url", "payload", "sha1", revisited.alias("first")).mapInArrow(pack, "content binary"), path)


def build_index(spark: SparkSession, archives: str, path: str) -> None:
    """Index all records of the archives: sorted lines in compressed blocks, with the blocks' keys."""
    prepare(spark)
    entry, block = arrow_schema(ENTRY), arrow_schema(BLOCK)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*(c.to_pylist() for c in batch.columns)):
                found = [
                    (url_key(opened_record(data).headers["WARC-Target-URI"]), file, offset, length)
                    for offset, length, data in members(content)
                ]
                yield batch_of_rows(found, entry)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[tuple] = []
        numbers = count(TaskContext.get().partitionId() << 32)

        def block_of(lines: list[tuple]) -> pa.RecordBatch:
            text = "\n".join("\t".join(map(str, line)) for line in lines)
            return batch_of_rows([(next(numbers), lines[0][0], lines[-1][0], zlib.compress(text.encode()))], block)

        for batch in batches:
            lines += zip(*(c.to_pylist() for c in batch.columns))
            while len(lines) >= BLOCK_LINES:
                yield block_of(lines[:BLOCK_LINES])
                lines = lines[BLOCK_LINES:]
        if lines:
            yield block_of(lines)

    entries = written(read_files(spark, archives).mapInArrow(scan, ENTRY), "captures")
    # Captures of one URL may fill several blocks, so the place takes part in the order.
    order = ["key", "path", "offset"]
    entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compress, BLOCK).write.parquet(path)


def places_in(block: bytes, keys: list[str]) -> list[tuple[str, int, int]]:
    """Path, offset and length of the captures that a block holds of some keys."""
    lines = [line.split("\t") for line in zlib.decompress(block).decode().split("\n")]
    listed = [line[0] for line in lines]
    return [
        (path, int(offset), int(length))
        for key in keys
        for _, path, offset, length in lines[bisect.bisect_left(listed, key) : bisect.bisect_right(listed, key)]
    ]


def captures(spark: SparkSession, index: str, url: str) -> list[Record]:
    """All records of one URL, by reading only their byte ranges."""
    key = url_key(target(url))
    blocks = spark.read.parquet(index).where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    places = [place for row in blocks.select("block").collect() for place in places_in(row.block, [key])]
    return [opened_record(zlib.decompress(read_range(spark, *place), 31)) for place in places]


def capture_places(spark: SparkSession, index: str, urls: DataFrame) -> DataFrame:
    """Where the captures of all URLs in the column ``url`` lie, each once: ``path, offset, length``.

    Every task holds the upper level, two keys for each BLOCK_LINES captures, and finds in it the
    blocks of its URLs. Those blocks then meet their URLs and are searched.
    """
    key_schema, asked_schema, place_schema = map(arrow_schema, ("key string", "number long, keys array<string>", PLACE))
    blocks = spark.read.parquet(index)
    upper = blocks.select("first_key", "last_key", "number").toArrow().to_pydict()
    firsts, lasts, numbers = zip(*sorted(zip(*upper.values()))) if upper["number"] else ((), (), ())

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of_rows([(key,) for key in {url_key(target(url)) for url in batch.column(0).to_pylist()}], key_schema)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = [
                (number, key)
                for key in batch.column(0).to_pylist()
                for number in numbers[bisect.bisect_left(lasts, key) : bisect.bisect_right(firsts, key)]
            ]
            grouped = groupby(sorted(asked), key=lambda pair: pair[0])
            yield batch_of_rows([(number, [key for _, key in pairs]) for number, pairs in grouped], asked_schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, block in zip(*(c.to_pylist() for c in batch.columns)):
                yield batch_of_rows(places_in(block, keys), place_schema)

    keys = urls.select(F.col("url").cast("string")).mapInArrow(keys_of, "key string").distinct()
    # Neighbours in order share their blocks, so few copies of a block are made.
    asked = keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(pick, "number long, keys array<string>")
    places = asked.join(blocks, "number").select("keys", "block").mapInArrow(search, PLACE)
    # Places are small but what they stand for is not: as many tasks read as there are blocks.
    return places.repartitionByRange(max(1, len(numbers)), "path", "offset").sortWithinPartitions("path", "offset")


def indexed_records(spark: SparkSession, archives: str, index: str, urls: DataFrame) -> DataFrame:
    """The records of all URLs in the column ``url``: ids, digest, length and type of their payloads.

    The index gives their places, and tasks read only these byte ranges of the archives. The digest
    of a response is computed anew from the payload and must match. On a store whose files only
    Spark's readers can open, there are no ranges to read: archives are then read where they lie,
    and the records at these places are kept.
    """
    record_schema, found_schema = arrow_schema(RECORD), arrow_schema(f"{PLACE}, {RECORD}")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, places in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda place: place[0]):
                with open(path.removeprefix("file:"), "rb") as file:
                    for _, offset, length in places:
                        file.seek(offset)
                        found.append(described(zlib.decompress(file.read(length), 31)))
            yield batch_of_rows(found, record_schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                found = [(path, offset, length, *described(data)) for offset, length, data in members(content)]
                yield batch_of_rows(found, found_schema)

    places = capture_places(spark, index, urls)
    if qualified(spark, archives).startswith("file:"):
        return places.mapInArrow(read, RECORD)
    records = read_files(spark, archives).mapInArrow(scan, f"{PLACE}, {RECORD}")
    return records.join(places, ["path", "offset", "length"]).drop("path", "offset", "length")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages as archives, index them, and look the URLs of all pages up to read their records back.

    One row per page, repeated rows included: ``page_id, payload_bytes, payload_digest,
    record_type, refers_to``. Pages without html have an empty payload, those without a url stand
    under about:blank, and those without a page_id are responses unless another page has their
    payload. An empty table gives no rows; other columns are ignored.
    """
    spark = pages.sparkSession
    archives, index = work_path(spark, "archives"), work_path(spark, "capture-index")
    write_archives(pages, archives)
    if read_files(spark, archives).isEmpty():
        return spark.createDataFrame([], RECORD)
    build_index(spark, archives, index)
    return indexed_records(spark, archives, index, pages)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """How every page is stored in web archives."""
    return archived_pages(read_table(spark, folder, "pages"))
