"""Preparation of a text corpus for training, as stages over the ``documents`` table.

Each stage takes all documents that the one before kept and returns a table;
``run`` writes it as Parquet to the shared work folder and reads it back. All
stages but the last return the columns of their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.byte_bpe import VOCABULARY, encode_texts
from starhouse.llm.decontamination import find_contamination
from starhouse.llm.frames import NO_ID, saved, screened
from starhouse.llm.near_dedup import find_near_duplicates
from starhouse.llm.passage_dedup import cut_repeated_passages
from starhouse.llm.quality import assess_quality

WINDOW = 10  # words in a row that give a benchmark passage away
SHORT_ITEMS = 0.5  # share of a document's words from which shorter benchmark items count


def _with_text(found: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns with a new text, and its length where the table keeps one."""
    length = F.length("text").cast("long")
    return found.select(*[F.col("text") if c == "text" else length.alias(c) if c == "n_chars" else F.col(f"row.`{c}`") for c in columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail the quality rules."""
    return _with_text(assess_quality(docs).where("kept"), docs.columns)


def _same_row(docs: DataFrame, keys: DataFrame):
    """Whether a document has the ``id`` and ``text_hash`` of a row of ``keys``."""
    return (F.coalesce(docs["doc_id"], F.lit(NO_ID)) == keys["id"]) & (F.xxhash64(docs["text"]) == keys["text_hash"])


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents with no row in ``keys``; only those that may have one are exchanged."""
    key = [F.coalesce("doc_id", F.lit(NO_ID)), F.xxhash64("text")]
    keys = keys.select("id", "text_hash")
    doubtful = screened(docs, key, keys)
    return screened(docs, key, keys, among=False).unionByName(doubtful.join(keys, _same_row(doubtful, keys), "left_anti"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with a similarity of 0.8 or more, and one row of those with the same id and text.

    Texts without an id stay, unless they repeat each other. Of different texts under one id, an exact copy of an
    earlier document goes alone, but a near copy takes the others with it.
    """
    key = [F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_hash")]
    found = find_near_duplicates(docs.select("doc_id", "text", key[1]), percent=80).where("not kept")
    extra = saved(found.select(F.col("row.doc_id").alias("id"), "row.text_hash").distinct(), "near-duplicates")
    left = _without(docs, extra)
    repeated = saved(docs.groupBy(*key).count().where("count > 1").drop("count"), "repeated")
    if repeated.isEmpty():
        return left
    one_each = left.join(repeated, _same_row(left, repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return _without(left, repeated).unionByName(one_each)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has; drop documents left without a word."""
    found = cut_repeated_passages(docs)
    return _with_text(found.where("n_removed = 0 or n_removed < n_words"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of the benchmark, or consist by half or more of its shorter items.

    An item of a few words, such as a name, also stands in texts that have nothing to do with the benchmark.
    """
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), length=WINDOW).where(
        F.col("n_hit") > 0).where((F.col("longest") == WINDOW) | (F.col("n_hit") >= SHORT_ITEMS * F.col("n_words")))
    hit = saved(found.select("id", "text_hash").distinct(), "contaminated")
    return _without(docs, hit)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, beside its other columns."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).select("row.*", "ids")


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("shared passages", cut_shared_passages),
    ("decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
