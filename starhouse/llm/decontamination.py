"""Detection of benchmark passages in training documents by winnowing.

A window is ``length`` consecutive words; a benchmark item with fewer words is
one window itself. Each window is fingerprinted by its least hash of ``gram``
consecutive words. Equal windows have equal fingerprints, so no shared window
is missed, while neighbouring windows share most fingerprints.

Document windows whose fingerprint may occur in the benchmark (a bitmap of
fixed size tells) are joined with the benchmark's on fingerprint and whole
content. Hits are then extended to the words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.frames import pack, saved
from starhouse.llm.hashing import NOT_ALPHANUMERIC, pieces, ranks, sliding_minimum, spread, utf8, words

_WINDOWS = "array<struct<start:int,size:int,fingerprint:bigint,content:bigint>>"


def _windows(values: np.ndarray, rows: np.ndarray, size: int, gram: int):
    """Start, fingerprint and content of every window of ``size`` words inside a row."""
    gram = min(gram, size)
    grams = ranks(values, gram)
    starts = spread(rows[:-1], np.maximum(np.diff(rows) - size + 1, 0))
    if not len(starts):
        return starts, np.empty(0, np.uint64), np.empty(0, np.uint64)
    return starts, sliding_minimum(grams, size - gram + 1)[starts], ranks(grams, size, gram)[starts]


def _nested(row: np.ndarray, rows: int, columns: dict[str, np.ndarray]) -> pa.Array:
    """One list of structs per row; entries come in row order."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    fields = pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets), fields)


def _fingerprinted(sizes: list[int] | None, length: int, gram: int, bitmap=None):
    """Arrow function adding ``n_words`` and ``windows`` to each text.

    With ``sizes`` None each text gives the windows of its own size, at most
    ``length``; else those of every given size that pass the bitmap.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value if bitmap is not None else None
        for batch in batches:
            data, offsets = utf8(batch["text"])
            others = [n for n in batch.schema.names if n != "text"]
            for a, b in pieces(offsets, 1 << 18):
                found = words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], NOT_ALPHANUMERIC, lower=True)
                counts, parts = np.diff(found.rows), []
                own = np.minimum(counts, length)
                for size in (sizes if sizes is not None else np.unique(own[own > 0]).tolist()):
                    starts, least, content = _windows(found.hashes, found.rows, size, gram)
                    row = np.searchsorted(found.rows, starts, "right") - 1
                    if bits is None:
                        use = own[row] == size
                    else:
                        use = (bits[least >> np.uint64(6) & np.uint64(len(bits) - 1)] >> (least & np.uint64(63)) & np.uint64(1)) > 0
                    row, starts, least, content = row[use], starts[use], least[use], content[use]
                    parts.append((row, starts - found.rows[row], np.full(len(row), size), least, content))
                row, start, size, least, content = (np.concatenate(x) for x in zip(*parts)) if parts else [np.empty(0, np.int64)] * 5
                order = np.argsort(row, kind="stable")
                nested = _nested(row[order], b - a, {
                    "start": start[order].astype(np.int32), "size": size[order].astype(np.int32),
                    "fingerprint": least[order].astype(np.int64), "content": content[order].astype(np.int64)})
                yield pa.RecordBatch.from_arrays(
                    [*(batch[n].slice(a, b - a) for n in others), pa.array(counts), nested], [*others, "n_words", "windows"])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, length: int = 10, gram: int = 5,
                       bitmap_words: int = 1 << 17) -> DataFrame:
    """``row`` (the caller's columns but the text), ``id``, ``text_hash``, ``n_words``, ``n_hit`` words, ``longest`` and ``items``.

    Words are runs of ASCII letters and digits and of any non-ASCII characters,
    with A-Z folded. ``items`` is the sorted list of the ids, as strings, of
    items with a window in the document; an item with a null id still hits.
    ``longest`` is the size of the largest window found, below ``length`` if only
    shorter items were. A
    null or empty text has no words and no hits, on either side. The bitmap has
    ``64 * bitmap_words`` bits (a power of two); a fuller one only lets more
    windows into the join.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
        _fingerprinted(None, length, gram), f"item string, n_words bigint, windows {_WINDOWS}")
    items = saved(items.select("item", F.inline("windows")).drop("start").distinct(), "benchmark-windows")
    # At most ``length`` sizes and ``bitmap_words`` words reach the driver.
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.expr("cast(fingerprint & 63 as int)"))
    filled = items.groupBy(F.expr(f"shiftrightunsigned(fingerprint, 6) & {bitmap_words - 1}").alias("at")).agg(F.bit_or(bit))
    bits = np.zeros(bitmap_words, np.int64)
    for at, value in filled.collect():
        bits[at] = value
    bitmap = spark.sparkContext.broadcast(bits.view(np.uint64))

    packed = pack(docs, F.xxhash64("text").alias("text_hash")).select("id", "text_hash", "row", "text")
    row_type = packed.schema["row"].dataType.simpleString()
    scanned = saved(packed.mapInArrow(
        _fingerprinted(sizes, length, gram, bitmap),
        f"id bigint, text_hash bigint, row {row_type}, n_words bigint, windows {_WINDOWS}"), "document-windows")
    # Rows with the same id and text have the same hits, found once.
    hits = scanned.where(F.size("windows") > 0).select("id", "text_hash", F.inline("windows")).distinct().join(
        items, ["fingerprint", "content", "size"])
    covered = "size(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.start + s.size - 1)))))"
    found = hits.groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("start", "size")).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"),
        F.max("size").cast("bigint").alias("longest")
    ).select("id", "text_hash", F.expr(f"cast({covered} as bigint)").alias("n_hit"), "longest", "items")
    return scanned.drop("windows").join(found, ["id", "text_hash"], "left").select(
        "row", "id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("longest", F.lit(0).cast("bigint")).alias("longest"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items these come from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
