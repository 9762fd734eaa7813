"""Token ids of a corpus in compact binary files, in ascending order of documents.

A file holds a header, the documents' ids and lengths, and their token ids in blocks that are
coded one by one. Its number puts it in order among the others, so the place of every document in
the whole stream follows from the files' totals.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.encoders import tokenizer_path, word_encoder
from aquifer.llm.files import read_files, write_files
from aquifer.llm.range_coder import block_size, decode_block, encode_block
from aquifer.llm.tables import arrow_schema, batch_of_rows, prepare, read_table, work_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 2

BLOCK_IDS = 1 << 20
# A file is closed after the document that brings it to so many ids.
FILE_IDS = 4 << 20
# Texts are encoded together up to so many bytes: a word that they share is then looked up once.
BYTES_AT_ONCE = 8 << 20

MARK = b"AQTOKEN1"
# Partition and number within it, documents, token ids, bytes of the document table.
HEAD = struct.Struct("<8sIIQQQ")
NO_ID = -(1 << 63)
TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def place_of(content: bytes) -> tuple[int, int, int]:
    """Partition and number of a file, and how many ids it holds."""
    _, part, number, _, n_ids, _ = HEAD.unpack_from(content)
    return part, number, n_ids


def file_content(part: int, number: int, docs: list[int | None], ids: list[bytes], vocabulary: int) -> bytes:
    """One file of whole documents."""
    names = np.asarray([NO_ID if d is None else d for d in docs], dtype="<i8")
    sizes = np.asarray([len(i) // 4 for i in ids], dtype="<i8")
    table = zlib.compress(names.tobytes() + sizes.tobytes())
    stream = np.frombuffer(b"".join(ids), "<u4")
    blocks = [encode_block(stream[k : k + BLOCK_IDS], vocabulary) for k in range(0, len(stream), BLOCK_IDS)]
    return b"".join([HEAD.pack(MARK, part, number, len(docs), len(stream), len(table)), table, *blocks])


def opened_file(content: bytes) -> Iterator[tuple[int | None, int, int, bytes]]:
    """``doc_id, start in the file, n_tokens, ids`` of every document in a file."""
    mark, _, _, n_docs, n_ids, n_table = HEAD.unpack_from(content)
    if mark != MARK:
        raise ValueError("not a file of token ids")
    at = HEAD.size + n_table
    table = np.frombuffer(zlib.decompress(content[HEAD.size : at]), "<i8").reshape(2, n_docs)
    blocks, read = [], 0
    while read < n_ids:
        blocks.append(decode_block(content, at).tobytes())
        read += len(blocks[-1]) // 4
        at += block_size(content, at)
    ids, start = b"".join(blocks), 0
    for doc, size in table.T.tolist():
        yield None if doc == NO_ID else doc, start, size, ids[4 * start : 4 * (start + size)]
        start += size


def joined_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows in their order, in tables that are closed by the batch that brings them to BYTES_AT_ONCE."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += batch.nbytes
        if size >= BYTES_AT_ONCE:
            yield pa.Table.from_batches(some)
            some, size = [], 0
    if some:
        yield pa.Table.from_batches(some)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``doc_id, text`` and write the ids in ascending order of doc_id (nulls first).

    Each document ends with ``end_id``, so a null or empty text is one token. Repeated rows are
    written as often as they occur, rows that share a doc_id in order of their text.
    """
    prepare(docs.sparkSession)
    schema = arrow_schema("content binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.asarray([end_id], dtype="<u4").tobytes()
        vocabulary = encoder.tokenizer.get_vocab_size()
        part, number, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for table in joined_batches(batches):
            found, texts = (c.to_pylist() for c in table.columns)
            for doc, coded in zip(found, encoder.encode_all(texts)):
                names.append(doc)
                ids.append(coded + end)
                size += len(ids[-1]) // 4
                if size >= FILE_IDS:
                    yield batch_of_rows([(file_content(part, number, names, ids, vocabulary),)], schema)
                    number, names, ids, size = number + 1, [], [], 0
        if names:
            yield batch_of_rows([(file_content(part, number, names, ids, vocabulary),)], schema)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_files(ordered.mapInArrow(pack, "content binary"), path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document under ``path``.

    ``start`` counts the ids of all documents before it, ``ids`` are little-endian unsigned 32-bit.
    """
    prepare(spark)
    heads, rows = arrow_schema("part long, number long, n long"), arrow_schema(TOKENS)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of_rows([place_of(c) for c in batch.column(0).to_pylist()], heads)

    files = read_files(spark, path)
    head = files.select(F.substring("content", 1, HEAD.size).alias("head"))
    # One number per file reaches the driver.
    totals = head.mapInArrow(sizes, "part long, number long, n long").orderBy("part", "number").collect()
    before = dict(zip([(r.part, r.number) for r in totals], accumulate([r.n for r in totals], initial=0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                first = before[place_of(data)[:2]]
                yield batch_of_rows([(doc, first + start, n, ids) for doc, start, n, ids in opened_file(data)], rows)

    return files.select("content").mapInArrow(read, TOKENS)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where the ids of every document lie in the token files, with a checksum."""
    path = work_path(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_path(VOCABULARY))
    return read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
