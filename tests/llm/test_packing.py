"""Packing of tokenised texts: every id has one place, and few places stay empty."""

import os
import zlib

import numpy as np
import pytest
import tokenizers

from starhouse.llm import packing
from tests.llm.texts import documents, shared_passage_texts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(texts):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("capacity", [64, 2048])
def test_every_piece_has_its_own_place(spark, capacity):
    texts = [*shared_passage_texts(6), "<|endoftext|> is text", "long " * 5000, "x" * 3000]
    ids = encode(texts)
    rows = packing.pack_documents(documents(spark, texts), VOCABULARY, capacity).select("row.doc_id", "*").collect()
    documents_back, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        assert r.length == capacity or r.piece == 0
        documents_back.setdefault(r.doc_id, []).extend(part)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents_back == dict(enumerate(ids))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= sum(map(len, ids)) / capacity * 1.1 + 1


def test_an_empty_table_and_rows_without_an_id(spark):
    assert packing.pack_documents(documents(spark, []), VOCABULARY).collect() == []
    rows = packing.pack_documents(documents(spark, [None, "a b", "a b"], [None, 7, 7]), VOCABULARY).collect()
    assert sorted((r.row.doc_id is None, r.length) for r in rows) == [(False, 3), (False, 3), (True, 1)]
    assert len({r.sequence_id for r in rows}) == 1 and len({r.offset for r in rows}) == 3


def held(whole, size):
    found = np.zeros(size, np.int64)
    for configuration, copies in whole.items():
        for length in configuration:
            found[length] += copies
    return found


def packed(counts):
    whole = packing.round_configurations(packing.solve_configurations(counts), counts)
    assert (held(whole, len(counts)) == counts).all()
    assert all(sum(c) < len(counts) for c in whole)
    return sum(whole.values())


def test_plans_reach_the_smallest_number_of_sequences():
    counts = np.zeros(2049, np.int64)
    # Each sequence can only be full with one piece of every kind.
    counts[[700, 600, 748]] = 1000
    assert packed(counts) == 1000
    rng = np.random.default_rng(3)
    counts = np.bincount(np.minimum(np.exp(rng.normal(5, 1.5, 20000)).astype(int) + 1, 2048), minlength=2049)
    assert packed(counts) <= np.ceil(counts @ np.arange(2049) / 2048) + 2


def test_plans_beat_best_fit_alone_where_lengths_must_match():
    rng = np.random.default_rng(4)
    counts = np.bincount(rng.integers(600, 1100, 50000), minlength=2049)
    assert packed(counts) < 0.99 * sum(packing.round_configurations({}, counts).values())
