"""Exact detection of repeated windows of symbols across a whole corpus.

A window is ``length`` consecutive symbols (words or bytes) of one text. The
question for every window is whether the same symbols also start elsewhere.
Asking it for each window would move a hash per symbol of the corpus, so the
answer is found at growing lengths, and only what is still open goes on:

1. Every window picks its leftmost least ``seed``, a shorter run of symbols
   inside it. Equal windows pick the same seed at the same place. Neighbouring
   windows mostly share one, so a text falls into ranges of windows with one
   seed each, and a range is named by its seed and by the pair of ranks of its
   first and last window. One (seed, range) pair per range is exchanged. A seed
   found once settles its range as new, a range found twice as repeated.
2. Ranges whose seed also occurs in other surroundings, such as the ends of a
   shared passage, are settled window by window, by ranks of full length.

Ranks are 64-bit fingerprints obtained by prefix doubling (``hashing.ranks``).
Texts are dealt once into batches; a batch sends each distinct rank once to the
bucket that owns it, so a passage found in a third of all texts costs one entry
per batch, not one per copy. Buckets sort the ranks and send back one byte each.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.frames import batches_for, dealt, pack
from starhouse.llm.hashing import mix, pieces, ranks, sliding_minimum, spread, utf8

ELSEWHERE, OPEN = 1, 2  # bits of an answer
_SENT = "batch int, bucket int, first binary, second binary, value binary"
_ANSWER = "batch int, bucket int, flags binary"
_PIECE_BYTES = 1 << 18  # small enough for work arrays to stay in a core's cache
_PLACE = np.uint64(32)


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat.

    With ``earlier_only`` a window is a repeat if a smaller document id has it
    too; otherwise if it starts anywhere else, in the same text included.
    """

    length: int
    seed: int
    earlier_only: bool
    symbols: Callable  # (data, offsets) -> (value of each symbol, n + 1 row offsets into them, extra)


@dataclass
class _Ranges:
    """Window ranges of a batch, one entry each, and the ranks of all windows."""

    seed: np.ndarray
    name: np.ndarray
    start: np.ndarray  # first window, as a symbol position in the piece
    count: np.ndarray
    row: np.ndarray
    full: np.ndarray


def _ranges(values: np.ndarray, rows: np.ndarray, rule: Rule) -> _Ranges:
    seeds = ranks(values, rule.seed)
    full = ranks(seeds, rule.length, rule.seed)
    lengths = np.maximum(np.diff(rows) - rule.length + 1, 0)
    starts = spread(rows[:-1], lengths)
    none = np.empty(0, np.uint64)
    if not len(starts):
        return _Ranges(none, none, starts, starts, starts, full)
    # High bits order by hash, low bits by position, so that the least is the leftmost.
    places = (seeds >> _PLACE << _PLACE) | np.arange(len(seeds), dtype=np.uint64)
    least = sliding_minimum(places, rule.length - rule.seed + 1)[starts]
    row = np.repeat(np.arange(len(lengths)), lengths)
    new = np.ones(len(starts), bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    at = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = starts[first]
    place = (at - begin).astype(np.uint64) << np.uint64(32) | count.astype(np.uint64)
    name = full[begin] * np.uint64(0x9E3779B97F4A7C15) + full[begin + count - 1] + place * np.uint64(0xC2B2AE3D27D4EB4F)
    # The least hashes crowd at the low end; mixing spreads them evenly over the buckets.
    return _Ranges(mix(seeds[at]), name, begin, count, row[first], full)


def _grouped(first: np.ndarray, second: np.ndarray, value: np.ndarray, earlier_only: bool):
    """Distinct (first, second) pairs in order, the least or total value of each, and each entry's pair."""
    order = np.lexsort((second, first))
    a, b = first[order], second[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    at = np.flatnonzero(new)
    pair_of = np.empty(len(a), np.int64)
    pair_of[order] = np.cumsum(new) - 1
    combine = np.minimum if earlier_only else np.add
    return a[at], b[at], combine.reduceat(value[order], at) if len(at) else value, pair_of


def _send(batch: int, buckets: int, first, second, value) -> pa.Table:
    """One row per bucket: buckets own equal slices of the range of ``first``, which is sorted."""
    step = (1 << 64) // buckets + 1
    edges = np.searchsorted(first, np.array([i * step for i in range(1, buckets)], np.uint64))
    edges = np.concatenate(([0], edges, [len(first)]))
    used = np.flatnonzero(np.diff(edges))
    cut = lambda x: pa.array([x[edges[i]:edges[i + 1]].tobytes() for i in used], pa.binary())
    return pa.table({"batch": pa.array(np.full(len(used), batch), pa.int32()), "bucket": pa.array(used, pa.int32()),
                     "first": cut(first), "second": cut(second), "value": cut(value)})


def _resolve(earlier_only: bool) -> Callable[[pa.Table], pa.Table]:
    def resolve(table: pa.Table) -> pa.Table:
        # In a fixed order, so that a task run again gives the same answers.
        table = table.sort_by("batch")
        whole = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        first, second, value = whole("first", np.uint64), whole("second", np.uint64), whole("value", np.int64)
        a, _, total, pair_of = _grouped(first, second, value, earlier_only)
        same = a[1:] == a[:-1]  # the seed also has another range
        contested = np.zeros(len(a), bool)
        contested[1:] |= same
        contested[:-1] |= same
        if earlier_only:
            elsewhere = value > total[pair_of]
            speaks = ~elsewhere
        else:
            elsewhere = total[pair_of] > 1
            speaks = np.zeros(len(first), bool)  # one batch stands for all copies of a range
            speaks[np.unique(pair_of, return_index=True)[1]] = True
        flags = (elsewhere * ELSEWHERE + (speaks & contested[pair_of]) * OPEN).astype(np.uint8)
        ends = np.cumsum([len(x) // 8 for x in table["first"].to_pylist()])
        return pa.table({"batch": table["batch"], "bucket": table["bucket"],
                         "flags": pa.array([x.tobytes() for x in np.split(flags, ends[:-1])], pa.binary())})
    return resolve


def _flags(answers: pa.Table) -> np.ndarray:
    """A batch's answers in the order of its sorted distinct ranks."""
    return np.frombuffer(b"".join(answers.sort_by("bucket")["flags"].to_pylist()), np.uint8)


class _Batch:
    """The window ranges of one batch of texts, derived anew in each step."""

    def __init__(self, table: pa.Table, rule: Rule):
        self.rule, self.table = rule, table
        self.number = table["batch"][0].as_py()
        self.data, self.offsets = utf8(table["text"])
        ids = table["id"].to_numpy()
        self.pieces, found = [], []
        for a, b in pieces(self.offsets, _PIECE_BYTES):
            r = _ranges(*self.symbols(a, b)[:2], rule)
            self.pieces.append((a, b, r))
            found.append((r.seed, r.name, ids[a:b][r.row]))
        self.seed, self.name, self.owner = (np.concatenate(x) for x in zip(*found))
        self.value = self.owner if rule.earlier_only else np.ones(len(self.owner), np.int64)
        self.distinct = _grouped(self.seed, self.name, self.value, rule.earlier_only)

    def symbols(self, a: int, b: int):
        return self.rule.symbols(self.data[self.offsets[a]:self.offsets[b]], self.offsets[a:b + 1] - self.offsets[a])

    def settle(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """For each range: whether it is a repeat as a whole, and whether its windows are open."""
        _, _, least, pair_of = self.distinct
        flags = _flags(answers)[pair_of]
        repeat = (flags & ELSEWHERE) > 0
        if self.rule.earlier_only:
            repeat |= self.owner > least[pair_of]
            return repeat, ((flags & OPEN) > 0) & ~repeat
        return repeat, (flags & OPEN) > 0

    def windows(self, chosen: np.ndarray):
        """By piece: its rows, its ranges, and the windows of the chosen ranges with their ranks and owners."""
        at = 0
        for a, b, r in self.pieces:
            mine = slice(at, at + len(r.seed))
            at = mine.stop
            pick = chosen[mine]
            starts = spread(r.start[pick], r.count[pick])
            yield a, b, mine, r, starts, r.full[starts], np.repeat(self.owner[mine][pick], r.count[pick])

    def open_ranks(self, is_open: np.ndarray):
        parts = [(rank, owner) for *_, rank, owner in self.windows(is_open)]
        rank, owner = (np.concatenate(x) for x in zip(*parts))
        value = owner if self.rule.earlier_only else np.ones(len(owner), np.int64)
        return _grouped(rank, np.zeros(len(rank), np.uint64), value, self.rule.earlier_only), owner


def cut_repeats(docs: DataFrame, rule: Rule, finish: Callable, schema: str, batch_bytes: int = 1 << 23) -> DataFrame:
    """Apply ``finish`` to every text of ``docs`` with its repeated symbols marked.

    ``finish(data, offsets, extra, rows, covered)`` gets the bytes of some
    texts, what ``rule.symbols`` returned for them, and for each symbol whether
    a repeated window covers it; it returns the result columns of ``schema`` as
    Arrow arrays. The caller's columns stand beside them in the struct ``row``.
    """
    n = batches_for(docs, batch_bytes)
    packed = pack(docs)
    batches = dealt(packed.withColumn("batch", F.pmod(F.xxhash64("id", "text"), F.lit(n)).cast("int")), n)
    row_type = packed.schema["row"].dataType.simpleString()
    resolve = _resolve(rule.earlier_only)

    def send_ranges(table: pa.Table) -> pa.Table:
        batch = _Batch(table, rule)
        return _send(batch.number, n, *batch.distinct[:3])

    def send_windows(_, table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _send(0, n, *[np.empty(0, np.uint64)] * 3)
        batch = _Batch(table, rule)
        (rank, zeros, value, _), _ = batch.open_ranks(batch.settle(answers)[1])
        return _send(batch.number, n, rank, zeros, value)

    def mark(_, table: pa.Table, answers: pa.Table) -> pa.Table:
        batch = _Batch(table, rule)
        by_step = {step: answers.filter(pc.equal(answers["step"], step)) for step in (1, 2)}
        repeat, is_open = batch.settle(by_step[1])
        (_, _, least, pair_of), owner = batch.open_ranks(is_open)
        known = (_flags(by_step[2])[pair_of] & ELSEWHERE) > 0
        if rule.earlier_only:
            known |= owner > least[pair_of]
        done, at = [], 0
        for a, b, mine, r, starts, *_ in batch.windows(is_open):
            data, offsets = batch.data[batch.offsets[a]:batch.offsets[b]], batch.offsets[a:b + 1] - batch.offsets[a]
            values, rows, extra = rule.symbols(data, offsets)
            change = np.zeros(len(values) + 1, np.int32)
            whole = repeat[mine]
            np.add.at(change, r.start[whole], 1)
            np.subtract.at(change, r.start[whole] + r.count[whole] + rule.length - 1, 1)
            found = starts[known[at:at + len(starts)]]
            at += len(starts)
            np.add.at(change, found, 1)
            np.subtract.at(change, found + rule.length, 1)
            done.append(finish(data, offsets, extra, rows, np.cumsum(change[:-1]) > 0))
        columns = [pa.chunked_array(x) for x in zip(*done)]
        return pa.table([table["row"], *columns], names=["row", *names])

    names = [x.split()[0] for x in schema.split(", ")]
    first = batches.groupBy("batch").applyInArrow(send_ranges, _SENT).groupBy("bucket").applyInArrow(resolve, _ANSWER)
    second = (batches.groupBy("batch").cogroup(first.groupBy("batch")).applyInArrow(send_windows, _SENT)
              .groupBy("bucket").applyInArrow(resolve, _ANSWER))
    answers = first.withColumn("step", F.lit(1)).unionByName(second.withColumn("step", F.lit(2)))
    return batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(mark, f"row {row_type}, {schema}")
