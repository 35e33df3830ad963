"""Cross-entropy difference between a target and a background language model.

Both models predict each word from the one before it and share one vocabulary,
the words of all documents. A document's score is its mean loss per prediction
under the target model less that under the background model; the lower, the
more it resembles the target texts. What a document itself adds to the counts
is taken out before it is scored, else every target would resemble the targets
by its own rare words.

Words and word pairs are counted over all documents, however many there are.
Texts are dealt into batches; a batch sends each distinct word and pair once,
with its counts, to the bucket that owns it. Buckets add up the counts and send
the totals back, so neither the driver nor any task holds a whole model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.frames import NO_ID, batches_for, dealt, pack
from starhouse.llm.hashing import NOT_ALPHANUMERIC, WHITE_SPACE, pair, pieces, utf8, words

# Share of the finer estimate at each level: pairs over words, words of one side over words of both.
FINER = 0.8
_END = np.uint64(0x5851F42D4C957F2D)  # stands before the first and after the last word of a text
_WORD = np.uint64(1)  # lowest bit of a word's hash; that of a pair has it clear
_SENT = "batch int, bucket int, size int, gram binary, target binary, background binary"
_TOTALS = "batch int, bucket int, size int, target binary, background binary"
_SUMS = "vocabulary bigint, n_target bigint, n_background bigint"


def _standing_alone() -> np.ndarray:
    """Whether a character is a word of its own, by its first two bytes.

    These are signs, and the characters of scripts written without spaces.
    """
    table = np.zeros((256, 256), bool)
    table[:0x80] = (NOT_ALPHANUMERIC & ~WHITE_SPACE)[:0x80, None]
    table[0xE0, 0xB8:] = True  # Thai, Lao, Tibetan
    table[0xE1, [0x80, 0x81, 0x9E, 0x9F]] = True  # Burmese, Khmer
    table[0xE2:0xEA] = True  # punctuation, symbols, Kana, Chinese characters
    table[0xEF:] = True  # full-width forms, rare Chinese characters, emoji
    return table.ravel()


_ALONE = _standing_alone()
_LENGTH = np.array([1 if c < 0xC0 else 2 if c < 0xE0 else 3 if c < 0xF0 else 4 for c in range(256)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and how many words each text has."""
    first_two = data.astype(np.uint16) << 8
    first_two[:-1] |= data[1:]
    alone = np.flatnonzero(_ALONE[first_two])
    cut = np.zeros(len(data) + 1, bool)
    cut[alone] = True
    cut[np.minimum(alone + _LENGTH[data[alone]], len(data))] = True
    cuts = np.flatnonzero(cut[:-1])
    found = words(np.insert(data, cuts, 0x20), offsets + np.searchsorted(cuts, offsets), WHITE_SPACE, lower=True)
    return found.hashes, np.diff(found.rows)


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, the lowest bytes of all first, without high bytes that are all zero."""
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(column: pa.ChunkedArray, sizes: list[int]) -> np.ndarray:
    values = np.zeros((sum(sizes), 8), np.uint8)
    at = 0
    for data, size in zip(column.to_pylist(), sizes):
        if size:
            planes = np.frombuffer(data, np.uint8).reshape(-1, size)
            values[at:at + size, :len(planes)] = planes.T
            at += size
    return values.view(np.uint64).ravel()


class _Batch:
    """The words and word pairs of one batch of texts, derived anew in each step."""

    def __init__(self, table: pa.Table):
        self.docs = table.filter(table["is_doc"])
        targets = table.filter(pc.invert(table["is_doc"]))["id"].to_numpy()
        self.target = np.isin(self.docs["id"].to_numpy(), targets)
        data, offsets = utf8(self.docs["text"])
        parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]  # a batch may hold target ids only
        parts += [_words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in pieces(offsets, 1 << 18)]
        hashes, self.n_words = (np.concatenate(x) for x in zip(*parts))
        filled = self.n_words > 0
        # Each text with a word is followed by an end, which also stands before the next text's first word.
        self.sizes = self.n_words + filled
        self.row = np.repeat(np.arange(len(filled)), self.sizes)
        word = np.full(len(self.row), _END)
        word[np.arange(len(hashes)) + np.repeat(np.cumsum(filled) - filled, self.n_words)] = hashes
        before = np.roll(word, 1)
        self.grams, found = np.unique(np.concatenate([word | _WORD, pair(before, word) & ~_WORD]), return_inverse=True)
        self.word, self.pair = found[:len(word)], found[len(word):]

    def send(self, batch: int, buckets: int) -> pa.Table:
        """One row for every bucket that gets something; buckets own equal slices of the range of hashes."""
        step = (1 << 64) // buckets + 1
        inner = np.searchsorted(self.grams, np.array([i * step for i in range(1, buckets)], np.uint64))
        edges = np.concatenate(([0], inner, [len(self.grams)]))
        used = np.flatnonzero(np.diff(edges))
        mine = self.target[self.row]
        count = lambda use: np.bincount(np.concatenate([self.word[use], self.pair[use]]), minlength=len(self.grams))
        cut = lambda x: pa.array([_packed(x[edges[i]:edges[i + 1]]) for i in used], pa.binary())
        return pa.table({"batch": pa.array(np.full(len(used), batch), pa.int32()), "bucket": pa.array(used, pa.int32()),
                         "size": pa.array(np.diff(edges)[used], pa.int32()), "gram": cut(self.grams),
                         "target": cut(count(mine)), "background": cut(count(~mine))})

    def own(self, gram: np.ndarray) -> np.ndarray:
        """How often the text of each place has the word or pair that stands there."""
        _, found, counts = np.unique(self.row * len(self.grams) + gram, return_inverse=True, return_counts=True)
        return counts[found]

    def losses(self, answers: pa.Table) -> list[np.ndarray]:
        """Mean loss in nats of each text under the target and the background model."""
        answers = answers.sort_by("bucket")
        sizes = answers["size"].to_pylist()
        # Without a word there are neither answers nor losses.
        sums = answers["sums"][0].as_py() if sizes else {"vocabulary": 0, "n_target": 0, "n_background": 0}
        own_word, own_pair, own_size = self.own(self.word), self.own(self.pair), self.sizes[self.row]
        sides = []
        for side, holds in (("target", self.target), ("background", ~self.target)):
            total, holds = _unpacked(answers[side], sizes).astype(np.int64), holds[self.row]
            # Before a text's first word stands an end, which every text has once.
            before = np.roll(total[self.word], 1) - np.roll(own_word, 1) * holds
            sides.append((total[self.word] - own_word * holds, before, total[self.pair] - own_pair * holds,
                          sums[f"n_{side}"] - own_size * holds))
        either = (sides[0][0] + sides[1][0] + 1) / (sides[0][3] + sides[1][3] + sums["vocabulary"])
        found = []
        for word, before, both, size in sides:
            chance = _mixed(both, before, _mixed(word, size, either))
            found.append(np.bincount(self.row, -np.log(chance), len(self.sizes)) / np.maximum(self.sizes, 1))
        return found


def _mixed(seen: np.ndarray, of: np.ndarray, coarser: np.ndarray) -> np.ndarray:
    """The chance by counts, mixed with a coarser estimate, which stands alone where nothing was counted."""
    return np.where(of > 0, FINER * seen / np.maximum(of, 1) + (1 - FINER) * coarser, coarser)


def _add_up(table: pa.Table) -> pa.Table:
    """Total counts of a bucket's words and pairs, for each batch in the order in which it sent them."""
    sizes = table["size"].to_pylist()
    grams, found = np.unique(_unpacked(table["gram"], sizes), return_inverse=True)
    columns = {name: table[name] for name in ("batch", "bucket", "size")}
    for side in ("target", "background"):
        total = np.zeros(len(grams), np.int64)
        np.add.at(total, found, _unpacked(table[side], sizes).astype(np.int64))
        columns[side] = pa.array([_packed(x) for x in np.split(total[found], np.cumsum(sizes)[:-1])], pa.binary())
    return pa.table(columns)


def _sum_up(table: pa.Table) -> pa.Table:
    """A bucket's different words, and how many words each side has there."""
    sizes = table["size"].to_pylist()
    grams = _unpacked(table["gram"], sizes)
    is_word = (grams & _WORD) > 0
    counts = [_unpacked(table[side], sizes)[is_word].sum() for side in ("target", "background")]
    return pa.table([pa.array([int(n)], pa.int64()) for n in (len(np.unique(grams[is_word])), *counts)],
                    names=["vocabulary", "n_target", "n_background"])


def score_documents(docs: DataFrame, targets: DataFrame, batch_bytes: int = 1 << 23) -> DataFrame:
    """``row`` (the caller's columns but the text), ``n_tokens``, both losses per prediction and their difference ``score``.

    ``targets`` holds the ``doc_id`` of the target documents; all others are
    the background. Words are runs of letters and digits with A-Z folded; signs,
    and characters of scripts written without spaces, are words of their own.
    The end of a text is predicted like a word, but not counted in ``n_tokens``.
    A null or empty text has no tokens, and null losses. A side without other
    documents gives every word the chance it has in all documents.

    Words and pairs are told apart by 64-bit hashes.
    """
    n = batches_for(docs, batch_bytes)
    ids = targets.select(F.col("doc_id").cast("long").alias("id")).where("id is not null").distinct()
    packed = pack(docs)
    # Target ids travel as rows of their own to the batch of their document, so texts are exchanged only once.
    marked = packed.withColumn("is_doc", F.lit(True)).unionByName(ids.withColumn("is_doc", F.lit(False)), allowMissingColumns=True)
    owner = F.when(F.col("id") == NO_ID, F.xxhash64("text")).otherwise(F.xxhash64("id"))
    batches = dealt(marked.withColumn("batch", F.pmod(owner, F.lit(n)).cast("int")), n)

    def send(table: pa.Table) -> pa.Table:
        return _Batch(table).send(table["batch"][0].as_py(), n)

    def score(_, table: pa.Table, answers: pa.Table) -> pa.Table:
        batch = _Batch(table)
        target, background = batch.losses(answers)
        none = batch.n_words == 0
        return pa.table([batch.docs["row"], pa.array(batch.n_words), *(pa.array(x, mask=none) for x in (target, background, target - background))],
                        names=["row", "n_tokens", "target_loss", "background_loss", "score"])

    sent = batches.groupBy("batch").applyInArrow(send, _SENT).groupBy("bucket")
    # One row for the whole corpus; it reads the exchange that the totals read.
    names = ("vocabulary", "n_target", "n_background")
    sums = sent.applyInArrow(_sum_up, _SUMS).agg(*[F.sum(x).alias(x) for x in names]).select(F.struct(*names))
    totals = sent.applyInArrow(_add_up, _TOTALS).withColumn("sums", sums.scalar())
    return batches.groupBy("batch").cogroup(totals.groupBy("batch")).applyInArrow(
        score, f"row {packed.schema['row'].dataType.simpleString()}, n_tokens bigint, "
               "target_loss double, background_loss double, score double")


def cross_entropy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how much more it resembles documents labelled as good than the rest of the corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return score_documents(docs, good).select("row.doc_id", "n_tokens", "target_loss", "background_loss", "score")
