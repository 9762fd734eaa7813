"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifer.llm.encoders import SPACE, tokenizer_path
from aquifer.llm.tables import prepare, read_table

RANKS = "byte_bpe_multi_50k.tiktoken"

# How the vocabulary's training text was split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in parts of about this many characters.
PART_CHARS = 100_000
BOUNDARY = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")


@lru_cache(maxsize=2)
def encoding(path: str):
    """The tiktoken encoding of a rank file, one per Python process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, part_chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a text only between a visible character and white space.

    No match of the split pattern crosses such a place, so the parts' ids joined together are
    the ids of the whole text.
    """
    start = 0
    while len(text) - start > part_chars:
        cut = BOUNDARY.search(text, start + part_chars)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(path: str, text: str | None) -> np.ndarray:
    """Ids of one whole text; a missing text counts as empty."""
    codec = encoding(path)
    parts = [codec.encode_ordinary(part) for part in safe_parts(text or "")]
    return np.concatenate([np.asarray(ids, dtype=np.int32) for ids in parts])


def encode(text: Column, path: str) -> Column:
    """Token ids (array of int) of a text column. Null and empty texts give an empty array."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(path, t) for t in texts], dtype=object)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The exact bytes (binary) that token ids stand for. Null ids give empty bytes.

    Bytes, not text: a slice of a document's ids may begin or end inside a character.
    """

    @F.pandas_udf("binary")
    def raw(rows: pd.Series) -> pd.Series:
        codec = encoding(path)
        return pd.Series([b"" if r is None else codec.decode_bytes(r.tolist()) for r in rows], dtype=object)

    return raw(ids)


def encoded_documents(docs: DataFrame, path: str) -> DataFrame:
    """Ids and decoded bytes of every document: ``doc_id, ids, decoded``.

    One row per input row, repeated rows included; other columns are ignored.
    """
    prepare(docs.sparkSession)
    ids = docs.select("doc_id", encode(F.col("text"), path).alias("ids"))
    return ids.withColumn("decoded", decode(F.col("ids"), path))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    coded = encoded_documents(read_table(spark, folder, "documents"), tokenizer_path(RANKS))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
