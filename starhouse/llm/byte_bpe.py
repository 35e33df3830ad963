"""Byte-level BPE encoding and decoding with a ranked vocabulary.

Texts are split into pre-tokens. A minimal perfect hash over the vocabulary
finds the pre-tokens that are tokens as they stand. The others are merged from
single bytes: a heap holds the rank of each adjacent pair, and the bytes are
linked so that a merge touches only its neighbours.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.frames import pack
from starhouse.llm.hashing import pieces, spread, utf8

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
_REMEMBERED = 400_000  # pre-tokens kept by a worker; more are merged anew
_PIECE = 1 << 18  # bytes or ids worked on at a time


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file, by id; its lines hold a token in base64 and its rank, from 0 without gaps."""
    with open(path, "rb") as file:
        ranked = [line.split() for line in file if line.strip()]
    tokens = [b""] * len(ranked)
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Finds the id of a token with one hash, two array reads and one comparison.

    Keys fall into small buckets, and there are as many slots as keys. From the
    largest bucket on, each gets the first shift that sends its keys to free
    slots. A bucket of one key, placed last, names its slot (as a negative shift).
    """

    def __init__(self, tokens: list[bytes]):
        n = self.size = len(tokens)
        self.tokens, self.shifts, self.slots = tokens, [0] * (n // 3 + 1), [-1] * n
        buckets: list[list[int]] = [[] for _ in self.shifts]
        hashes = [xxhash.xxh64_intdigest(t) for t in tokens]
        for i, h in enumerate(hashes):
            buckets[h % len(buckets)].append(i)
        free_slots = (i for i in range(n) if self.slots[i] < 0)
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            shift, keys = 0, buckets[b]
            if len(keys) == 1:
                free = next(free_slots)
                self.slots[free], self.shifts[b] = keys[0], -free - 1
                continue
            while keys:
                places = {self._slot(hashes[i], shift) for i in keys}
                if len(places) == len(keys) and all(self.slots[p] < 0 for p in places):
                    for i in keys:
                        self.slots[self._slot(hashes[i], shift)] = i
                    self.shifts[b] = shift
                    break
                shift += 1

    def _slot(self, h: int, shift: int) -> int:
        return -shift - 1 if shift < 0 else ((h ^ shift * 0xC2B2AE3D27D4EB4F) * 0x9E3779B97F4A7C15 % (1 << 64) >> 24) % self.size

    def find(self, token: bytes) -> int:
        """The id of ``token``, or -1."""
        h = xxhash.xxh64_intdigest(token)
        i = self.slots[self._slot(h, self.shifts[h % len(self.shifts)])]
        return i if self.tokens[i] == token else -1


class Encoder(dict):
    """Ids of pre-tokens, worked out when first asked for."""

    def __init__(self, whole: PerfectHash):
        self.whole = whole
        self.rank = {t: i for i, t in enumerate(whole.tokens)}

    def __missing__(self, token: str) -> tuple[int, ...]:
        data = token.encode()
        i = self.whole.find(data)
        ids = self[token] = (i,) if i >= 0 else self.merge(data)
        return ids

    def merge(self, data: bytes) -> tuple[int, ...]:
        rank, n = self.rank, len(data)
        parts: list[bytes | None] = [data[i:i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            r = rank.get(data[i:i + 2])
            if r is not None:
                heap.append((r, i))
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            # Entries of pairs that have since changed no longer spell their token.
            if parts[i] is None or j >= n or parts[i] + parts[j] != self.whole.tokens[r]:
                continue
            merged = parts[i] = parts[i] + parts[j]
            parts[j] = None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                r = rank.get(merged + parts[k])
                if r is not None:
                    heapq.heappush(heap, (r, i))
            h = before[i]
            if h >= 0:
                r = rank.get(parts[h] + merged)
                if r is not None:
                    heapq.heappush(heap, (r, h))
        return tuple(rank[p] for p in parts if p is not None)


def encode_texts(docs: DataFrame, vocabulary: str, pattern: str = SPLIT) -> DataFrame:
    """``row`` (the caller's columns but the text) and ``ids``, the token ids of the whole text.

    ``vocabulary`` is the path of a rank file, read once by the driver. There
    are no special tokens: their spelling is ordinary text. A null or empty
    text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PerfectHash(read_vocabulary(vocabulary)))
    packed = pack(docs).select("row", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = Encoder(shared.value), regex.compile(pattern)
        for batch in batches:
            for a, b in pieces(utf8(batch["text"])[1], _PIECE):
                ids, ends = [], [0]
                for text in batch["text"].slice(a, b - a):
                    tokens = split.findall(text.as_py() or "")
                    ids.append(np.fromiter(chain.from_iterable(map(encoder.__getitem__, tokens)), np.int32))
                    ends.append(ends[-1] + len(ids[-1]))
                    if len(encoder) > _REMEMBERED:
                        encoder.clear()
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([batch["row"].slice(a, b - a), lists], ["row", "ids"])

    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (``row`` and ``ids``) with ``decoded``, the bytes that the ids stand for; null ids give none."""
    tokens = read_vocabulary(vocabulary)
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = np.frombuffer(b"".join(shared.value), np.uint8)
        sizes = np.array([len(t) for t in shared.value])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            every = batch["ids"].flatten().to_numpy()
            offsets = np.concatenate(([0], np.cumsum(batch["ids"].value_lengths().fill_null(0).to_numpy())))
            for a, b in pieces(offsets, _PIECE):
                ids = every[offsets[a]:offsets[b]]
                data = letters[spread(starts[ids], sizes[ids])]
                ends = np.concatenate(([0], np.cumsum(sizes[ids])))[offsets[a:b + 1] - offsets[a]]
                decoded = pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(a, b - a), batch["ids"].slice(a, b - a), decoded.cast(pa.binary())], ["row", "ids", "decoded"])

    encoded = encoded.select("row", "ids")
    return encoded.mapInArrow(run, f"row {encoded.schema['row'].dataType.simpleString()}, ids array<int>, decoded binary")


def token_report(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: token count, a digest of its ids, and one of the bytes decoded from them."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    spelled = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_ids(encode_texts(docs, vocabulary), vocabulary).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(spelled.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
