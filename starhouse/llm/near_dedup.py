"""Near-duplicate documents by MinHash bands, verified with odd sketches.

A document is its set of distinct word shingles. Documents with equal sets
form one class, which goes on as a single representative.

1. Each set gets MinHash samples. Sets with an equal band of samples share a
   bucket and are likely to be similar.
2. Every set is compared with the least set that it shares a bucket with, its
   hub, and with some others of that hub. This settles most of a large group
   of near copies while moving each text about once.
3. Only buckets whose sets are not all connected yet go on. An odd sketch folds
   the samples of a set into a bitmap of parities; the number of ones in the
   XOR of two sketches tells how many samples differ. Sketches alone show which
   sets may have a partner that they are not connected with.
4. The texts of those are compared, bucket by bucket, on their full sets. So a
   text moves at most once per band and block of its bucket, however large the
   group is that its near copies form.

Groups and buckets of any size are compared in blocks of bounded size, and a
block returns only links that connect something new.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.frames import NO_ID, pack, saved, screened
from starhouse.llm.hashing import WHITE_SPACE, mix, pair, pieces, ranks, spread, utf8, words
from starhouse.operators.components import connected_components

SAMPLES = 224
SKETCH_BITS = 1024
_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Largest accepted chance that a pair just at the threshold shares no band.
_MISS = 1e-5


def band_rows(percent: int) -> int:
    """Samples per band: as many as keep the chance of missing a pair at the threshold small."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (SAMPLES // r) <= _MISS]
    return max(fits, default=1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found = words(data, offsets, WHITE_SPACE, lower=True)
    shingles = ranks(found.hashes, size)
    sets = []
    for a, b in zip(found.rows[:-1].tolist(), found.rows[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(shingles[a:b - size + 1]))
        else:
            sets.append(mix(ranks(found.hashes[a:b], b - a) + np.uint64(b - a)) if b > a else found.hashes[:0])
    return sets


def _signatures(size: int, rows: int):
    bands = SAMPLES // rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in pieces(offsets, 1 << 19):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
                counts = np.array([len(s) for s in sets])
                full = np.flatnonzero(counts)
                band = np.zeros((b - a, bands), np.uint64)
                sketch = np.zeros((b - a, SKETCH_BITS // 8), np.uint8)
                names = np.zeros((2, b - a), np.uint64)
                if len(full):
                    every = np.concatenate(sets)
                    starts = np.concatenate(([0], np.cumsum(counts[full])[:-1]))
                    names[0][full] = np.add.reduceat(mix(every), starts)
                    names[1][full] = np.bitwise_xor.reduceat(mix(every + np.uint64(1)), starts)
                    samples = np.empty((SAMPLES, len(full)), np.uint64)
                    for i, m in enumerate(_MULTIPLIERS):
                        np.minimum.reduceat(every * m, starts, out=samples[i])
                    for i in range(bands):
                        value = np.full(len(full), i, np.uint64)
                        for sample in samples[i * rows:(i + 1) * rows]:
                            value = pair(value, sample)
                        band[full, i] = mix(value)
                    bit = mix(samples + np.arange(SAMPLES, dtype=np.uint64)[:, None]) % np.uint64(SKETCH_BITS)
                    at = np.arange(len(full)) * SKETCH_BITS + bit.astype(np.int64)
                    parity = np.bincount(at.ravel(), minlength=len(full) * SKETCH_BITS) & 1
                    sketch[full] = np.packbits(parity.astype(np.uint8).reshape(len(full), SKETCH_BITS), axis=1)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum((counts > 0) * bands))), pa.int32()), pa.array(band[full].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a), batch["row"].slice(a, b - a), pa.array(counts),
                     *(pa.array(x.view(np.int64)) for x in names), lists, pa.array([x.tobytes() for x in sketch], pa.binary())],
                    ["id", "row", "n_shingles", "name1", "name2", "bands", "sketch"])
    return run


def _likely(table: pa.Table, sizes: np.ndarray, percent: int) -> Callable[[int], np.ndarray]:
    """Function of i: which sets before the i-th may be linked with it, by sketch and size, and are not connected with it."""
    share = percent / 100
    differing = SAMPLES * (1 - share) + 6 * math.sqrt(SAMPLES * share * (1 - share))
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(sizes), -1)
    component, block = table["component"].to_numpy(), table["block"].to_numpy()
    across = len(block) > 0 and block.min() != block.max()

    def before(i: int) -> np.ndarray:
        open_pair = component[:i] != component[i]
        if across:  # pairs inside one block are compared elsewhere
            open_pair &= block[:i] != block[i]
        at = np.flatnonzero(open_pair)
        at = at[np.minimum(sizes[at], sizes[i]) * 100 >= np.maximum(sizes[at], sizes[i]) * percent]
        apart = np.bitwise_count(sketches[at] ^ sketches[i]).sum(1, dtype=np.int64)
        near = apart <= 2 * differing
        return at[near][np.argsort(apart[near], kind="stable")]
    return before


def _unsettled(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Arrow function on one block, or pair of blocks, of a bucket: sets that may have a partner they are not connected with."""
    def run(table: pa.Table) -> pa.Table:
        before = _likely(table, table["n_shingles"].to_numpy(), percent)
        found = np.zeros(table.num_rows, bool)
        for i in range(1, table.num_rows):
            partners = before(i)
            found[partners] = True
            found[i] |= len(partners) > 0
        return table.select(["band", "id"]).filter(pa.array(found))
    return run


def _confirm(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Arrow function on one block, or pair of blocks, of texts: components that belong together, each with the least of its group."""
    def run(table: pa.Table) -> pa.Table:
        sets: list[set] = []
        data, offsets = utf8(table["text"])
        for a, b in pieces(offsets, 1 << 20):
            sets += [set(s.tolist()) for s in shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)]
        before = _likely(table, np.array([len(s) for s in sets]), percent)
        component = table["component"].to_pylist()
        first: dict[int, int] = {}
        root = [first.setdefault(c, i) for i, c in enumerate(component)]

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for i in range(1, len(sets)):
            for j in before(i).tolist():
                if find(i) != find(j):
                    both = len(sets[i] & sets[j])
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        root[find(i)] = find(j)
        # Stars around the least component take fewer rounds to join than chains of links.
        least: dict[int, int] = {}
        for c, i in first.items():
            least[find(i)] = min(c, least.get(find(i), c))
        links = [(c, least[find(i)]) for c, i in first.items() if least[find(i)] != c]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})
    return run


def find_near_duplicates(docs: DataFrame, percent: int = 85, shingle: int = 5,
                         block_docs: int = 1000, block_shingles: int = 1_000_000) -> DataFrame:
    """``row`` (the caller's columns but the text), ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their shingle sets share at least ``percent``
    hundredths of their union; A-Z is folded and words are runs of anything but
    ASCII white space. ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the document that has it. A text with fewer words than a
    shingle is one shingle; a null or empty one has none and is linked with
    nothing. Rows with the same id are one document. Documents without an id
    count as the smallest one and get a null ``component_id``.

    A pair exactly at the threshold is missed with a chance below 0.00001, and
    more similar pairs with far smaller ones.
    """
    packed = pack(docs)
    row_type = packed.schema["row"].dataType.simpleString()
    signed = saved(packed.mapInArrow(
        _signatures(shingle, band_rows(percent)),
        f"id bigint, row {row_type}, n_shingles bigint, name1 bigint, name2 bigint, bands array<bigint>, sketch binary"), "signatures")
    name = ["name1", "name2", "n_shingles"]
    # Stored, so that joins with it deal out both sides anew and Spark can split a class of very many copies.
    classes = saved(signed.where("n_shingles > 0").groupBy(*name).agg(F.min("id").alias("member")), "classes")
    one = signed.join(classes.withColumnRenamed("member", "id"), [*name, "id"], "left_semi").dropDuplicates([*name, "id"])

    banded = one.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    shared = saved(banded.join(buckets.drop("most"), "band"), "buckets")
    sets = one.select("id", "n_shingles", "sketch")
    texts = packed.select("id", "text")

    def in_blocks(rows: DataFrame, group: str) -> DataFrame:
        """``rows`` of groups with several sets, and the number of blocks that keeps each within bounds."""
        blocks = F.ceil(F.greatest(F.count("*") / block_docs, F.sum("n_shingles") / block_shingles)).cast("int")
        return rows.join(rows.groupBy(group).agg(blocks.alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n"), group)

    def all_blocks(rows: DataFrame, compare: Callable, schema: str) -> DataFrame:
        """Every block of a bucket meets itself and every other one."""
        return rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy(
            "band", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")).applyInArrow(compare, schema)

    block = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    confirm, link = _confirm(shingle, percent), "a bigint, b bigint"

    # The hub itself goes to every block of its group.
    hubs = shared.groupBy("id").agg(F.min("least").alias("hub"))
    around = saved(in_blocks(hubs.unionByName(hubs.select(F.col("hub").alias("id"), "hub")).distinct().join(sets, "id"), "hub"), "hubs")
    own = F.when(F.col("id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    # Texts that are not needed stay where they are.
    near_hubs = screened(texts, [F.col("id")], around.select("id")).join(around, "id").withColumn("component", F.col("id")).withColumn("block", F.explode(own))
    settled = connected_components(near_hubs.groupBy("hub", "block").applyInArrow(confirm, link))

    placed = shared.join(settled.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    # Of buckets with the same sets, one is enough.
    still_open = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.min("id").alias("least"),
        F.bit_xor(F.xxhash64("id")).alias("content")).where("low < high").groupBy("n", "least", "content").agg(F.min("band").alias("band"))
    rest = placed.join(still_open.select("band"), "band").join(sets, "id")
    unsettled = all_blocks(in_blocks(rest, "band"), _unsettled(percent), "band bigint, id bigint").distinct()
    unsettled = saved(unsettled, "unsettled")
    chosen = in_blocks(rest.join(unsettled, ["band", "id"]), "band")
    needed = screened(texts, [F.col("id")], unsettled.select("id"))
    links = all_blocks(needed.join(chosen, "id"), confirm, link)
    groups = connected_components(links.unionAll(settled)).withColumnRenamed("node", "member")
    found = signed.join(classes, name, "left").join(groups, "member", "left")
    lowest = F.coalesce("component", "member", "id")
    return found.select("row", "n_shingles", F.nullif(lowest, F.lit(NO_ID)).alias("component_id"), (F.col("id") == lowest).alias("kept"))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near duplicates, and whether it stays."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_near_duplicates(docs).select("row.doc_id", "n_shingles", "component_id", "kept")
