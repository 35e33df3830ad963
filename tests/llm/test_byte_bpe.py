import base64
import os
import random

import pytest
import tiktoken

from starhouse.llm.byte_bpe import SPLIT, VOCABULARY, PerfectHash, decode_ids, encode_texts, read_vocabulary
from tests.llm.texts import documents, shared_passage_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts: random letters and symbols, emoji, controls, special-token spelling, long runs."""
    rng = random.Random(5)
    signs = "aeioust  \n\t'é中\U0001f600́\x00\x0b0123.,!<|>ß"
    return ["".join(rng.choices(signs, k=rng.randrange(200))) for _ in range(300)] + [
        "<|endoftext|>", "it's we'll I'D", "a" * 3000, " " * 500, "﻿x", None, ""]


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    texts = odd_texts() + shared_passage_texts(1)
    rows = decode_ids(encode_texts(documents(spark, texts), PATH), PATH).select("row.doc_id", "ids", "decoded").collect()
    assert len(rows) == len(texts)
    for i, ids, decoded in rows:
        assert ids == library.encode_ordinary(texts[i] or "")
        assert bytes(decoded) == (texts[i] or "").encode()


def test_perfect_hash_finds_every_token_and_nothing_else():
    tokens = read_vocabulary(PATH)
    table = PerfectHash(tokens)
    assert [table.find(t) for t in tokens] == list(range(len(tokens)))
    assert sorted(table.slots) == list(range(len(tokens)))
    assert table.find(b"no such token") == -1


def test_empty_table(spark):
    assert decode_ids(encode_texts(documents(spark, []), PATH), PATH).count() == 0
