import hashlib
import re
from collections import defaultdict

import pytest

from starhouse.llm.byte_dedup import cut_repeated_bytes
from starhouse.llm.passage_dedup import cut_repeated_passages
from tests.llm.texts import documents, shared_passage_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passages_by_hand(texts, ids, length):
    split = [WORD.findall(t or "") for t in texts]
    least = {}
    for i, words in zip(ids, split):
        for p in range(len(words) - length + 1):
            key = tuple(words[p:p + length])
            least[key] = min(i, least.get(key, i))
    result = []
    for i, words in zip(ids, split):
        hit = set()
        for p in range(len(words) - length + 1):
            if least[tuple(words[p:p + length])] < i:
                hit.update(range(p, p + length))
        result.append((i, len(words), len(hit), " ".join(w for p, w in enumerate(words) if p not in hit)))
    return result


def bytes_by_hand(texts, ids, length):
    found = defaultdict(int)
    data = [(t or "").encode() for t in texts]
    for d in data:
        for p in range(len(d) - length + 1):
            found[d[p:p + length]] += 1
    result = []
    for i, d in zip(ids, data):
        hit = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if found[d[p:p + length]] > 1:
                hit[p:p + length] = b"\1" * length
        spans = len(re.findall(b"\1+", bytes(hit)))
        kept = bytes(b for b, h in zip(d, hit) if not h)
        result.append((i, len(d), sum(hit), spans, hashlib.sha256(kept).hexdigest()))
    return result


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("length", [20, 50])
def test_passages_match_a_brute_force_search(spark, seed, length):
    texts = shared_passage_texts(seed)
    ids = [(7 * i) % len(texts) for i in range(len(texts))]
    ids[3] = ids[20]  # rows that share an id
    got = cut_repeated_passages(documents(spark, texts, ids), length).select("row.doc_id", "n_words", "n_removed", "text")
    rows = sorted((r[0], r[1], r[2], " ".join(WORD.findall(r[3]))) for r in got.collect())
    assert rows == sorted(passages_by_hand(texts, ids, length))


@pytest.mark.parametrize("length", [24, 200])
def test_bytes_match_a_brute_force_search(spark, length):
    texts = shared_passage_texts(3)
    got = cut_repeated_bytes(documents(spark, texts), length).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    rows = sorted((*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in got.collect())
    assert rows == sorted(bytes_by_hand(texts, range(len(texts)), length))


def test_many_batches_give_the_same_answer(spark, monkeypatch):
    from starhouse.llm import repeats
    texts = shared_passage_texts(4)
    monkeypatch.setattr(repeats, "batches_for", lambda docs, size: 13)
    got = cut_repeated_passages(documents(spark, texts), 50).select("row.doc_id", "n_words", "n_removed", "text")
    rows = sorted((r[0], r[1], r[2], " ".join(WORD.findall(r[3]))) for r in got.collect())
    assert rows == sorted(passages_by_hand(texts, range(len(texts)), 50))


def test_uncut_texts_keep_their_white_space_and_columns(spark):
    row = cut_repeated_passages(documents(spark, ["a  b\n c "])).first()
    assert (row.text, row.row.batch, row.row.row) == ("a  b\n c ", "x", 1)


def test_empty_table(spark):
    assert cut_repeated_passages(documents(spark, []), 5).count() == 0
    assert cut_repeated_bytes(documents(spark, []), 5).count() == 0
