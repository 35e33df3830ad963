"""Removal of word passages that an earlier document already has.

A passage is ``length`` consecutive words. Every word inside a passage that
also starts in a document with a smaller id is cut; the first document keeps
it. Passages are judged on the input, not on what is left of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.hashing import WHITE_SPACE, words
from starhouse.llm.repeats import Rule, cut_repeats


def _words(data: np.ndarray, offsets: np.ndarray):
    found = words(data, offsets, WHITE_SPACE)
    return found.hashes, found.rows, found


def _cut_words(data, offsets, found, rows, covered):
    # A covered word goes with the white space behind it, so kept words never merge.
    keep = np.ones(len(data) + 1, np.int8)
    change = np.zeros(len(data) + 1, np.int32)
    following = np.append(found.starts[1:], len(data))
    last = rows[1:][np.diff(rows) > 0] - 1
    following[last] = offsets[1:][np.diff(rows) > 0]
    np.add.at(change, found.starts[covered], 1)
    np.subtract.at(change, following[covered], 1)
    keep = np.cumsum(change[:-1]) == 0
    kept_before = np.concatenate(([0], np.cumsum(keep)))
    removed_before = np.concatenate(([0], np.cumsum(covered)))
    text = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [
        None, pa.py_buffer(kept_before[offsets].astype(np.int64)), pa.py_buffer(data[keep].tobytes())])
    return text.cast(pa.string()), pa.array(np.diff(rows)), pa.array(np.diff(removed_before[rows]))


def cut_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``row`` (the caller's other columns), ``text`` without repeated passages, ``n_words``, ``n_removed``.

    Words are runs of anything but ASCII white space. White space around kept
    words stays as it was. A null text counts as empty; a text of fewer than
    ``length`` words is never cut. Rows with the same id are one document, so
    they don't cut each other; a null id counts as the smallest.
    """
    rule = Rule(length, max(1, length // 2), True, _words)
    return cut_repeats(docs, rule, _cut_words, "text string, n_words bigint, n_removed bigint")


def passage_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, removed words, and a digest of the kept words joined by single spaces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut_repeated_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
