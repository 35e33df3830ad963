"""Packing of tokenised documents into as few training sequences as possible.

Sequences have a fixed capacity, so a packing only depends on how many pieces
there are of each length. That histogram, one count per length whatever the size
of the corpus, is all the planning needs:

1. A configuration is a choice of lengths that fits one sequence. The linear
   program that covers every length with as few configurations as possible is
   solved by multiplicative weights: each length has a price, a knapsack over
   the capacity finds the configurations worth most, and the prices of lengths
   that these cover too often fall while those of the others rise.
2. Configurations are used a whole number of times. The pieces this leaves
   over go, longest first, to the sequence in which they fit best.

Spark tokenises the texts, numbers the pieces within each length, and looks up
the place that the plan holds for that number.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.byte_bpe import SPLIT, VOCABULARY, read_vocabulary
from starhouse.llm.frames import pack, saved
from starhouse.llm.hashing import pieces, utf8
from starhouse.operators.numbering import number_rows

CAPACITY = 2048
ROUNDS = 20  # in each, every length gets an equal share of its places
_PARTS = 8  # price updates in a round
_STEP = 20  # how strongly prices follow the places given so far
_BYTES = 1 << 20  # text tokenised at a time
Configuration = tuple[int, ...]  # piece lengths, longest first


def _most_valuable(prices: np.ndarray) -> np.ndarray:
    """For every room up to the capacity, the next length of the most valuable filling; 0 leaves the rest empty."""
    best, chosen = np.zeros(len(prices)), np.zeros(len(prices), np.int64)
    for room in range(1, len(prices)):
        values = best[room - 1::-1] + prices[1:room + 1]
        at = room - 1 - int(values[::-1].argmax())  # of equal ones the longest, as short pieces fit anywhere later
        if values[at] > 0:
            best[room], chosen[room] = values[at], at + 1
    return chosen


def solve_configurations(counts: np.ndarray, rounds: int = ROUNDS) -> dict[Configuration, float]:
    """How often to use which configuration, in fractions, so that ``counts[length]`` pieces of every length have a place."""
    capacity = len(counts) - 1
    lengths, present = np.arange(capacity + 1), np.flatnonzero(counts)[::-1]
    covered = np.zeros(capacity + 1)
    used: Counter[Configuration] = Counter()
    for step in range(rounds * _PARTS):
        due = (step // _PARTS + 1) / rounds
        # At equal weights a length is worth its share of a sequence.
        weights = np.exp(np.clip(_STEP * (due - covered / np.maximum(counts, 1)), -30, 30))
        chosen = _most_valuable(np.where(counts > 0, weights * lengths, -1.0)).tolist()
        for length in present[step % _PARTS::_PARTS].tolist():
            missing = counts[length] * due - covered[length]
            if missing <= 0:
                continue
            filling, room = [length], capacity - length
            while chosen[room]:
                filling.append(chosen[room])
                room -= chosen[room]
            amount = missing / filling.count(length)
            used[tuple(sorted(filling, reverse=True))] += amount
            for other in filling:
                covered[other] += amount
    return used


def round_configurations(used: dict[Configuration, float], counts: np.ndarray) -> dict[Configuration, int]:
    """Whole numbers of configurations that hold exactly ``counts[length]`` pieces of each length."""
    capacity, left = len(counts) - 1, counts.copy()
    whole: Counter[Configuration] = Counter()
    for configuration in sorted(used, key=lambda c: (sum(c), used[c], c), reverse=True):
        copies = min([int(used[configuration]), *(left[length] // n for length, n in Counter(configuration).items())])
        if copies > 0:
            whole[configuration] += int(copies)
            for length in configuration:
                left[length] -= copies
    # Sequences that are not full yet, by free space; equal ones are kept as one entry.
    space: list[Counter[Configuration]] = [Counter() for _ in range(capacity + 1)]
    for configuration in [c for c in whole if sum(c) < capacity]:
        space[capacity - sum(configuration)][configuration] = whole.pop(configuration)
    filled = np.array([len(s) > 0 for s in space])
    for length in np.flatnonzero(left)[::-1].tolist():
        missing = int(left[length])
        while missing:
            free = length + int(filled[length:].argmax())
            if filled[free]:
                configuration, copies = space[free].popitem()
            else:
                free, configuration, copies = capacity, (), missing
            # As many as fit go to one sequence before the next is taken.
            each = min(free // length, missing)
            moved = min(copies, missing // each)
            if copies > moved and configuration:
                space[free][configuration] = copies - moved
            filled[free] = len(space[free]) > 0
            space[free - each * length][configuration + (length,) * each] += moved
            filled[free - each * length] = True
            missing -= moved * each
    for entries in space:
        whole.update(entries)
    return whole


class Plan:
    """A place for the n-th piece of every length: sequence and offset."""

    def __init__(self, whole: dict[Configuration, int], capacity: int):
        first, sequence = [0] * (capacity + 1), 0
        places = []
        for configuration, copies in sorted(whole.items(), reverse=True):
            offset = 0
            for length, n in sorted(Counter(configuration).items(), reverse=True):
                places.append((length, first[length], sequence, n, offset))
                first[length] += n * copies
                offset += n * length
            sequence += copies
        self.length, self.first, self.sequence, self.each, self.offset = (
            np.array(x, np.int64) for x in zip(*sorted(places))) if places else [np.empty(0, np.int64)] * 5
        self.sequences = sequence

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.length << 44 | self.first, length << 44 | number, "right") - 1
        beyond = number - self.first[at]
        return self.sequence[at] + beyond // self.each[at], self.offset[at] + beyond % self.each[at] * length


def plan_packing(counts: np.ndarray) -> Plan:
    """Places for ``counts[length]`` pieces of every length up to the capacity, the last index."""
    return Plan(round_configurations(solve_configurations(counts), counts), len(counts) - 1)


def cut_tokens(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_token: int = 0) -> DataFrame:
    """``row`` (the caller's columns but the text), ``id``, and the pieces of each tokenised text.

    A text becomes the ids of its tokens and ``end_token``. If that exceeds
    ``capacity``, it is cut so that only its first piece (``piece`` 0) can be
    shorter. ``start`` is the number of ids before the piece and ``ids_crc32``
    the checksum of its ids as little-endian 32-bit numbers. Special tokens
    spelled out in a text are ordinary text; a null text is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    packed = pack(docs).select("row", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(shared.value)}, special_tokens={})
        for batch in batches:
            for a, b in pieces(utf8(batch["text"])[1], _BYTES):
                found = []
                for row, text in enumerate(batch["text"].slice(a, b - a), a):
                    ids = np.append(encoding.encode_to_numpy(text.as_py() or ""), end_token).astype("<u4")
                    starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        found.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
                rows, *columns = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(pa.array(rows)), batch["id"].take(pa.array(rows)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                    ["row", "id", "piece", "start", "length", "ids_crc32"])

    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_token: int = 0) -> DataFrame:
    """The pieces of ``cut_tokens`` with ``sequence_id`` and ``offset``, their place among as few sequences as can be.

    Sequences hold at most ``capacity`` ids, without gaps from offset 0. Which
    of several equally long pieces gets which place follows the document ids.
    The driver gets one count per length and solves the packing for these; the
    plan it shares has at most a few entries per length and price update.
    An empty table gives no rows, repeated rows are packed one by one.
    """
    spark = docs.sparkSession
    cut = saved(cut_tokens(docs, vocabulary, capacity, end_token), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():
        counts[length] = n
    plan = spark.sparkContext.broadcast(plan_packing(counts))
    before = spark.sparkContext.broadcast(np.cumsum(counts) - counts)
    numbered = number_rows(cut, [F.col(c) for c in ("length", "id", "piece", "ids_crc32")], "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy()
            sequence, offset = plan.value.find(length, batch["number"].to_numpy() - 1 - before.value[length])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"])

    kept = ["row", "piece", "start", "length", "ids_crc32"]
    schema = ", ".join(f"{c} {cut.schema[c].dataType.simpleString()}" for c in kept)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packing_report(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every piece of every document goes."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), vocabulary)
    return packed.select("row.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
