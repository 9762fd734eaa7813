"""Exact round trips of the range coder and of token files."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aquifer.llm import range_coder, token_files
from aquifer.llm.encoders import tokenizer_path, word_encoder
from aquifer.llm.range_coder import decode_block, encode_block
from aquifer.llm.tables import work_path
from aquifer.llm.token_files import VOCABULARY, read_tokens, write_tokens


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 999)), max_size=400), st.integers(1, 40))
def test_every_block_comes_back(ids, least_steps):
    range_coder.LEAST_STEPS, usual = least_steps, range_coder.LEAST_STEPS
    try:
        ids = np.asarray(ids, dtype="<u4")
        assert decode_block(b"ab" + encode_block(ids, 1000), 2).tolist() == ids.tolist()
    finally:
        range_coder.LEAST_STEPS = usual


def test_predictable_ids_take_little_room():
    draw = np.random.default_rng(1)
    phrase = draw.integers(0, 50_000, 300)
    assert len(encode_block(np.tile(phrase, 100), 50_000)) < 0.25 * 2 * 30_000
    assert len(encode_block(draw.zipf(1.5, 50_000) % 50_000, 50_000)) < 0.6 * 2 * 50_000


def test_damage_is_noticed():
    block = bytearray(encode_block(np.arange(2000) % 77, 100))
    block[-300] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_block(bytes(block))


def test_documents_come_back_in_order(spark, documents, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 300)
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    texts = [None, "", "Some  words,\nand MORE.", "x" * 500, "<|endoftext|> is text", *[f"text number {k} here" for k in range(60)]]
    rows = [((k * 37) % 101, t) for k, t in enumerate(texts)] + [(None, "no id"), (37, ""), (37, "b")]
    docs = documents([(*r, "en", "s", 0, 1) for r in rows], ", ids int").repartition(3)
    path = work_path(spark, "test-tokens")
    write_tokens(docs, path, tokenizer_path(VOCABULARY))
    found = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    encoder, start = word_encoder(tokenizer_path(VOCABULARY)), 0
    for row, (doc, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")), strict=True):
        ids = encoder.encode(text) + b"\2\0\0\0"
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc, start, len(ids) // 4, ids)
        start += row.n_tokens


def test_joined_batches_keep_every_row_in_order(monkeypatch):
    monkeypatch.setattr(token_files, "BYTES_AT_ONCE", 100)
    batches = [pa.record_batch({"doc_id": pa.array(range(k, k + n), pa.int64())}) for k, n in ((0, 5), (5, 30), (35, 0), (35, 9), (44, 4), (48, 1))]
    tables = list(token_files.joined_batches(iter(batches)))
    assert [t.num_rows for t in tables] == [35, 13, 1]
    assert [i for t in tables for i in t["doc_id"].to_pylist()] == list(range(49))


def test_no_documents(spark, documents):
    path = work_path(spark, "test-tokens")
    write_tokens(documents([]), path, tokenizer_path(VOCABULARY))
    assert read_tokens(spark, path).collect() == []
