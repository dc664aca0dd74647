"""Packed pieces must restore the tokens of every document."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sentiflow.llm import packing


def plain_ids(texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    encoded = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids + [1] for e in encoded]


def test_pieces_restore_all_tokens(docs, rows):
    found = packing.pack_documents(docs).collect()
    assert len({r.sequence_id for r in found}) == len(found)
    pieces = defaultdict(Counter)
    for r in found:
        assert 1 <= r.length <= 2048 and r.length & (r.length - 1) == 0
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id][(r.start, r.doc_tokens, bytes(r.ids))] += 1
    expected = defaultdict(Counter)
    for (doc_id, *_), ids in zip(rows, plain_ids([r[1] for r in rows])):
        start = 0
        for length in [2048] * (len(ids) // 2048) + [1 << k for k in range(10, -1, -1) if len(ids) >> k & 1]:
            expected[doc_id][(start, len(ids), np.array(ids[start : start + length], "<u4").tobytes())] += 1
            start += length
    assert pieces == expected


def test_digests(docs):
    pieces = packing.pack_documents(docs).cache()
    crcs = {r.sequence_id: r.ids_crc32 for r in packing.piece_digests(pieces).collect()}
    assert all(crcs[r.sequence_id] == zlib.crc32(r.ids) for r in pieces.collect())


def test_empty_table(no_docs):
    assert packing.pack_documents(no_docs).count() == 0


ENCODER = packing.WordEncoder(packing.default_tokenizer()) if "TOKENIZER_DIR" in os.environ else None


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=6))
def test_words_encode_as_whole_texts_do(texts):
    ids, starts = ENCODER.encode(pa.array(texts, pa.string()))
    assert [list(ids[a:b]) for a, b in zip(starts, starts[1:])] == plain_ids(texts)


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    encoder = packing.WordEncoder(packing.default_tokenizer())
    calls, encoded = [], encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda texts: calls.extend(texts) or encoded(texts))
    texts = [" ".join(f"word{i},x{i}" for i in range(1000)), None, "word1,x1 new"]
    ids, starts = encoder.encode(pa.array(texts, pa.string()))
    assert [list(ids[a:b]) for a, b in zip(starts, starts[1:])] == plain_ids(texts)
    assert len(calls) < 20


def test_words_that_contain_the_mark_or_a_special_token():
    # Made up for the test: control characters and token names inside words.
    texts = [f"a{packing.MARK}b c", packing.MARK, f"x {packing.MARK} y!", "up<|endoftext|>on <|ENDOFTEXT|> it"]
    ids, starts = packing.WordEncoder(packing.default_tokenizer()).encode(pa.array(texts))
    assert [list(ids[a:b]) for a, b in zip(starts, starts[1:])] == plain_ids(texts)
