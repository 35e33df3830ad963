"""Removal of byte strings that occur more than once in a corpus.

Every byte covered by a ``length``-byte string that also starts anywhere else,
in the same text or another, is cut, the first occurrence included. Strings are
judged on the input, not on what is left of it, and never cross texts.

The ranks of all positions are found by prefix doubling: the rank of a string
of 2n bytes is that of the pair of ranks at its start and n bytes later. Spark
sorts the ranks of sampled positions at 50 bytes, those of the ranges around
surviving positions at up to 350, and what is still open at exactly ``length``;
a position leaves as soon as its rank is unique or its whole range is settled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.hashing import BYTE_VALUES
from starhouse.llm.repeats import Rule, cut_repeats


def _bytes(data: np.ndarray, offsets: np.ndarray):
    return BYTE_VALUES[data], offsets, None


def _cut_bytes(data, offsets, _, rows, covered):
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    begins[row_starts] = covered[row_starts]
    before = lambda flags: np.concatenate(([0], np.cumsum(flags)))[offsets]
    kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(before(~covered).astype(np.int64)), pa.py_buffer(data[~covered].tobytes())])
    return (kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(np.diff(before(covered))),
            pa.array(np.diff(before(begins))))


def cut_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """``row`` (the caller's other columns), ``kept`` bytes, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs).

    ``kept`` is binary, as a cut may fall inside a character. A null text
    counts as empty. A repeated row is another occurrence of all its strings.
    """
    rule = Rule(length, max(1, length // 4), False, _bytes)
    return cut_repeats(docs, rule, _cut_bytes, "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def byte_dedup_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of the kept bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeated_bytes(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
