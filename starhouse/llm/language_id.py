"""Language identification by nearest centroids of TF-IDF n-gram vectors.

A text is a vector of hashed three-byte grams, weighted by inverse document
frequency and scaled to length one. Each language has several centroids, found
by spherical k-means on a bounded sample of its labelled texts. A text gets the
language of the centroid with the largest cosine, and is marked as rejected if
it lies further away than nearly all texts the centroid was made from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.frames import pack
from starhouse.llm.hashing import LOWER, pieces, utf8

DIMENSIONS = 4096
UNKNOWN = "und"
_LETTER = r"\p{L}"
# Digits, punctuation and controls of ASCII say little about a language: all count as a space.
_FOLDED = np.array([c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in LOWER], np.uint32)


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of hashed gram counts per text."""
    rows = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((rows, DIMENSIONS), np.float32)
    folded = _FOLDED[data]
    grams = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]) * np.uint32(2654435761) >> np.uint32(20)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    inside = row[:-2] == row[2:]
    at = row[:-2][inside] * DIMENSIONS + grams[inside]
    return np.bincount(at, minlength=rows * DIMENSIONS).reshape(rows, DIMENSIONS).astype(np.float32)


def _vectors(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(gram_counts(data, offsets)) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of a partition have each gram; the last entry counts the texts."""
    found = np.zeros(DIMENSIONS + 1, np.int64)
    for batch in batches:
        data, offsets = utf8(batch["text"])
        for a, b in pieces(offsets, 1 << 19):
            found[:-1] += (gram_counts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) > 0).sum(0)
            found[-1] += b - a
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(found)], ["gram", "texts"])


def _centroids(idf: np.ndarray, clusters: int):
    def run(table: pa.Table) -> pa.Table:
        data, offsets = utf8(table.sort_by("order")["text"])
        x = np.concatenate([_vectors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], idf)
                            for a, b in pieces(offsets, 1 << 20)])
        # Start from texts far from each other, then alternate assignment and mean.
        chosen = [0]
        for _ in range(min(clusters, len(x)) - 1):
            chosen.append(int((x @ x[chosen].T).max(1).argmin()))
        centres = x[chosen]
        for _ in range(20):
            nearest = (x @ centres.T).argmax(1)
            sums = np.stack([x[nearest == k].sum(0) if (nearest == k).any() else c for k, c in enumerate(centres)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        likeness = x @ centres.T
        nearest = likeness.argmax(1)
        limits = [float(np.quantile(likeness[nearest == k, k], 0.01)) if (nearest == k).any() else 0.0 for k in range(len(centres))]
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(centres)), "cluster": pa.array(range(len(centres)), pa.int32()),
                         "limit": limits, "centre": pa.array(list(centres.astype(np.float32)), pa.list_(pa.float32()))})
    return run


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]  # of each centroid
    centres: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def learn_languages(labelled: DataFrame, per_language: int = 2000, clusters: int = 4) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled``; ``doc_id`` only decides which rows are sampled.

    Gram frequencies come from all rows. Centroids come from a sample of about
    ``per_language`` rows of each language (all rows of a smaller one), chosen
    by a hash, so it is the same in every run. Rows without a language or
    without a letter in their text teach nothing. The model has ``clusters``
    vectors per language, however many rows there are.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)).select("doc_id", "lang", "text")
    counted = rows.select("text").mapInArrow(_document_frequencies, "gram bigint, texts bigint")
    texts = np.zeros(DIMENSIONS + 1)
    for gram, n in counted.groupBy("gram").agg(F.sum("texts")).collect():
        texts[gram] = n
    idf = np.log((texts[-1] + 1) / (texts[:-1] + 1)).astype(np.float32) + np.float32(0.1)
    order = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    share = rows.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    sample = rows.join(F.broadcast(share), "lang").where(F.pmod(order, F.lit(1_000_000)) < F.col("share") * 1_000_000)
    found = sample.select("lang", order.alias("order"), "text").groupBy("lang").applyInArrow(
        _centroids(idf, clusters), "lang string, cluster int, limit double, centre array<float>").orderBy("lang", "cluster").collect()
    return LanguageModel(tuple(r.lang for r in found), np.array([r.centre for r in found], np.float32).reshape(-1, DIMENSIONS),
                         np.array([r.limit for r in found]), idf)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``row`` (the caller's columns but the text), ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine to the nearest centroid, from 0 to 1. A null text,
    one without a letter, or any text if the model knows no language, is
    ``und`` with score 0 and rejected. Of equal cosines the first language in
    alphabetical order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    readable = F.coalesce(F.col("text").rlike(_LETTER), F.lit(False)).alias("readable")
    packed = pack(docs, readable).select("row", "readable", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in pieces(offsets, 1 << 19):
                readable = np.array(batch["readable"].slice(a, b - a).to_pylist(), bool) & bool(known.languages)
                best, score = np.zeros(b - a, int), np.zeros(b - a)
                if known.languages:
                    likeness = _vectors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], known.idf) @ known.centres.T
                    best = likeness.argmax(1)
                    score = np.clip(likeness.max(1), 0, 1).astype(np.float64) * readable
                limit = known.limits[best] if known.languages else np.ones(b - a)
                names = [known.languages[k] if ok else UNKNOWN for k, ok in zip(best, readable)]
                yield pa.RecordBatch.from_arrays([batch["row"].slice(a, b - a), pa.array(names, pa.string()), pa.array(score),
                                                  pa.array(~readable | (score < limit))], ["row", "lang_pred", "score", "rejected"])

    return packed.mapInArrow(run, f"row {packed.schema['row'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")


def held_out(doc_id: Column) -> Column:
    """The third of the documents that is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the predicted language, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
