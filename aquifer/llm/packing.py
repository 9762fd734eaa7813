"""Packing documents into fixed token windows: concatenate all ids, then cut every 2048.

Two passes. The first encodes each document where it lies and keeps its ids and its start within
its partition. The partitions' totals, summed in order, give every partition a global offset; the
second pass then knows each document's place in the one long stream and cuts it at the window
edges. No text or id is shuffled, and only the last window can be shorter than the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.encoders import tokenizer_path, word_encoder
from aquifer.llm.tables import arrow_schema, batch_of_rows, frugal, prepare, read_table, written

VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
WINDOW = 2048

ENCODED = "doc_id long, part int, part_start long, doc_tokens long, ids binary"
PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "continued boolean, continues boolean, ids binary"
)


def encoded_parts(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """First pass: every document's ids and where they start within its partition."""

    schema = arrow_schema(ENCODED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(path), np.asarray([end_id], dtype="<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            docs, texts = (c.to_pylist() for c in batch.columns)
            for doc, ids in zip(docs, encoder.encode_all(texts)):
                ids += end
                rows.append((doc, part, start, len(ids) // 4, ids))
                start += len(ids) // 4
            yield batch_of_rows(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(frugal(run), ENCODED)


def part_offsets(encoded: DataFrame) -> dict[int, int]:
    """Tokens before each partition; one number per partition reaches the driver."""
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    return dict(zip([r.part for r in totals], accumulate([r.n for r in totals], initial=0)))


def cut(doc_tokens: int, place: int, window: int) -> Iterator[tuple[int, int, int, int]]:
    """Pieces (start, length, window number, offset in it) of a document at a place in the stream."""
    start = 0
    while start < doc_tokens:
        sequence, offset = divmod(place + start, window)
        length = min(doc_tokens - start, window - offset)
        yield start, length, sequence, offset
        start += length


def packed_pieces(docs: DataFrame, path: str, end_id: int = END_ID, window: int = WINDOW) -> DataFrame:
    """Every document cut into pieces of the packed windows.

    Returns one row per piece: ``doc_id, start`` (the document's ids before it), ``length,
    doc_tokens, sequence_id, offset`` (place in the window), ``continued`` and ``continues``
    (whether the document began in an earlier window or goes on in the next) and ``ids``
    (little-endian unsigned 32-bit). Each document ends with ``end_id``, so a null or empty text
    is one token. Repeated rows are packed as often as they occur; a null doc_id stays null; an
    empty table gives no rows. Every window holds exactly ``window`` ids but the last, which is
    padded by whoever batches it.
    """
    prepare(docs.sparkSession)
    encoded = written(encoded_parts(docs, path, end_id), "packing")
    offsets = part_offsets(encoded)

    schema = arrow_schema(PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, part, part_start, size, ids in zip(*(c.to_pylist() for c in batch.columns)):
                for start, length, sequence, offset in cut(size, offsets[part] + part_start, window):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc, start, length, size, sequence, offset, start > 0, start + length < size, piece))
            yield batch_of_rows(rows, schema)

    return encoded.mapInArrow(frugal(run), PIECES)


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's ids lie in windows of 2048 tokens, with a checksum per piece."""
    pieces = packed_pieces(read_table(spark, folder, "documents"), tokenizer_path(VOCABULARY))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
