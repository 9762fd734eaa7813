"""Encoding, decoding and packing of whole texts."""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aquifer.llm.byte_pairs import RANKS, encode_text, encoded_documents, encoding, safe_parts
from aquifer.llm.encoders import WordEncoder, tokenizer_path, word_encoder
from aquifer.llm.packing import VOCABULARY, packed_pieces

ODD_TEXTS = [
    None, "", " ", "\n\n  a   b\t\tc  ", "don't we'll X's", "naïve  Ünïcode ñ x", "tab\x1csep\x85next", "1234 56,7",
    "<|endoftext|> stays text", "é ́x", "中文 字符　全角", "x" * 3000, "word " * 5000, "🙂🙂 ok", "A\r\n B \r\n",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_from_the_cache_give_the_ids_of_the_whole_text(name):
    encoder = word_encoder(tokenizer_path(name))

    @settings(max_examples=150, deadline=None)
    @given(st.text(alphabet=st.sampled_from(list("aB'sé1.! \n\t  \x1ćß中🙂")), max_size=60))
    def check(text):
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole

    check()
    for text in ODD_TEXTS[1:]:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_rare_words_are_encoded_only_once(monkeypatch):
    encoder = WordEncoder(tokenizer_path(VOCABULARY))
    # Made-up words, more than common language has.
    texts = [" ".join(f"w{n}" for n in range(k, k + 1000)) for k in range(0, 250_000, 1000)]
    first = encoder.encode_all(texts)
    asked = []
    monkeypatch.setattr(encoder, "encode_new", lambda pieces: asked.extend(pieces) or {})
    assert encoder.encode_all(texts) == first
    assert asked == []


def test_plain_words_go_to_the_merges_at_once(monkeypatch):
    encoder = WordEncoder(tokenizer_path(VOCABULARY))
    text = "Zwölf Boxkämpfer jagen Viktor, quer über den großen Sylter Deich.\nAnd so on!"
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    asked, ids = [], encoder.ids
    monkeypatch.setattr(encoder, "ids", lambda texts: asked.extend(texts) or ids(texts))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole
    assert not any(c.isalnum() for c in "".join(asked))


def test_a_worker_keeps_a_bounded_share_of_many_different_words():
    encoder = WordEncoder(tokenizer_path(VOCABULARY))
    # Made-up words, more than one worker should keep in memory.
    for k in range(0, 400_000, 10_000):
        encoder.encode_all([" ".join(f"w{n}" for n in range(k, k + 10_000))])
    assert sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in encoder.cache.items()) < 35e6


def test_texts_encoded_together_look_up_each_word_once(monkeypatch):
    encoder = word_encoder(tokenizer_path("word_bpe_49k.json"))
    asked = []

    class Watched(dict):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

        def get(self, word, default=None):
            asked.append(word)
            return super().get(word, default)

    monkeypatch.setattr(encoder, "cache", Watched())
    texts = [*ODD_TEXTS, *["The river, the RIVER; (river) isn't 12 rivers."] * 50]
    for _ in range(2):
        asked.clear()
        whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode_all(texts)] == whole
        assert asked.count("river") == 1 and len(asked) == len(set(asked))


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aB's1. \n\t é中")), max_size=80), st.integers(1, 9))
def test_parts_of_a_long_text_give_the_ids_of_the_whole_text(text, part_chars):
    codec = encoding(tokenizer_path(RANKS))
    parts = list(safe_parts(text, part_chars))
    assert "".join(parts) == text
    assert [i for p in parts for i in codec.encode_ordinary(p)] == codec.encode_ordinary(text)


def test_every_text_decodes_to_its_own_bytes(documents):
    rows = [(k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (3, ODD_TEXTS[3])]
    coded = encoded_documents(documents(rows), tokenizer_path(RANKS)).collect()
    assert len(coded) == len(rows)
    texts = dict(rows)
    for row in coded:
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
        assert row.ids == encode_text(tokenizer_path(RANKS), texts[row.doc_id]).tolist()


def test_encoding_an_empty_table(documents):
    assert encoded_documents(documents([]), tokenizer_path(RANKS)).collect() == []


def test_packed_pieces_tile_the_windows_and_restore_every_document(documents):
    rows = [(k, t) for k, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (3, ODD_TEXTS[3])]
    docs = documents([(*r, "en", "s", 0, 1) for r in rows], ", ids int").repartition(3)
    pieces = packed_pieces(docs, tokenizer_path(VOCABULARY), window=64).collect()
    encoder = word_encoder(tokenizer_path(VOCABULARY))
    place = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 64 + p.offset == place
        assert p.length == len(p.ids) // 4 and p.offset + p.length <= 64
        assert p.continued == (p.start > 0) and p.continues == (p.start + p.length < p.doc_tokens)
        place += p.length
    expected = sorted(zlib.crc32(encoder.encode(t) + b"\1\0\0\0") for _, t in rows)
    whole, found = b"", []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        whole += bytes(p.ids)
        if not p.continues:
            found.append(zlib.crc32(whole))
            whole = b""
    assert sorted(found) == expected


def test_packing_an_empty_table(documents):
    assert packed_pieces(documents([]), tokenizer_path(VOCABULARY)).collect() == []
