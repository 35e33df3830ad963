"""Line-first quality cleaning with built-in column functions only.

Each line is judged on its own: closing punctuation, tables and navigation,
symbol noise, shouting, page furniture, and copies of an earlier line. Failing
lines are removed, and a document that loses too much of its text is rejected.
Counts over the whole text add base limits on length and repetition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Phrases that mark a short line as page furniture or licence text, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "licensed under",
    "lorem ipsum", "privacy policy", "skip to content", "subscribe to our", "terms of service", "terms of use",
    "alle rechte vorbehalten", "datenschutzerklärung", "cookies akzeptieren", "hier klicken",
    "tous droits réservés", "politique de confidentialité", "accepter les cookies", "cliquez ici",
    "todos los derechos reservados", "política de privacidad", "aceptar cookies", "haga clic aquí",
)
# A line of running text closes with one of these, perhaps inside quotes or brackets.
CLOSING = (".", "!", "?", ":", ";", ",", "…", "。", "！", "？", "।", "॥", "؟", "۔", "؛", "،", "։", "።", "။", "។")
# Scripts whose sentences end without a mark.
_UNMARKED = r"[\p{IsThai}\p{IsLao}\p{IsTibetan}\p{IsMyanmar}\p{IsKhmer}]$"
QUOTES = " \t\x0b\f\r\"'”’»)]"


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _count(text: Column, characters: str) -> Column:
    """How many of some ASCII ``characters`` occur; byte lengths are known without a scan."""
    return F.octet_length(text) - F.octet_length(_without(text, characters))


def _symbols(text: Column) -> Column:
    """How many symbols occur; most texts have none, which one search tells."""
    return F.when(text.rlike(f"[{SYMBOLS}]"), _count(text, SYMBOLS)).otherwise(0)


def line_passes(line: Column, boilerplate: tuple[str, ...] = BOILERPLATE, furniture_bytes: int = 300) -> Column:
    """Whether a line that has a word is ordinary running text.

    ``boilerplate`` phrases fail lines of up to ``furniture_bytes``; in a longer
    one they are part of a text that speaks of such things.
    """
    words = _count(line, " ") + 1
    shouted = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}.*\s.*\s.*\s")
    small = F.lower(line)
    furniture = F.lit(False)
    for phrase in boilerplate:
        furniture = furniture | F.contains(small, F.lit(phrase))
    end = F.right(F.rtrim(line, F.lit(QUOTES)), F.lit(1))
    return (
        (end.isin(*CLOSING) | end.rlike(_UNMARKED))
        & (_symbols(line) * 5 <= words)
        & (_count(line, "!") * 2 <= words + 1)
        & ~shouted
        & ((F.octet_length(line) > furniture_bytes) | ~furniture)
    )


def assess_quality(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
                   min_kept_percent: int = 50, boilerplate: tuple[str, ...] = BOILERPLATE) -> DataFrame:
    """``row`` (the caller's columns but the text), ``text`` without failing lines, counts and verdicts.

    Counts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words`` (words in
    three-word windows found more than once in the text). ``base_failed`` holds
    the limits on length and repetition; ``kept`` is false if it is true or if
    the remaining lines hold less than ``min_kept_percent`` of the characters.
    A null text counts as empty and is rejected. A text whose lines all pass
    stays as it was. Rows are judged one by one, so repeated rows agree.
    """
    text = spaced = F.coalesce("text", F.lit(""))
    for c in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    frame = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        text.alias("text"),
        F.array_remove(F.split(spaced, " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    # One long per three-word window: its hash, with the low bits replaced by its position.
    # Sorting then puts equal windows side by side. In long texts others may join them,
    # so the few candidates are compared once more by their full hashes.
    words, n = F.col("words"), F.size("words").cast("long")
    window_hash = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))) - 1
    frame = frame.withColumn("low", low)
    low = F.col("low")
    frame = frame.withColumn("windows", F.sort_array(F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: window_hash(i).bitwiseOR(low) - low + i,
    )).otherwise(F.array().cast("array<bigint>"))))
    frame = frame.withColumn("hashes", F.transform("windows", lambda window: window.bitwiseOR(low)))
    hashes = F.col("hashes")
    candidates = F.transform(
        F.filter("windows", lambda _, i: (F.get(hashes, i) == F.get(hashes, i + 1)) | (F.get(hashes, i) == F.get(hashes, i - 1))),
        lambda window: F.struct(window_hash(window.bitwiseAND(low).cast("int")).alias("hash"), window.bitwiseAND(low).alias("at")))
    frame = frame.withColumn("candidates", F.sort_array(candidates))
    full = lambda i: F.get(F.col("candidates"), i)["hash"]
    repeated = F.filter("candidates", lambda window, i: (window["hash"] == full(i + 1)) | (window["hash"] == full(i - 1)))["at"]
    frame = frame.withColumn("repeated", repeated).withColumn("distinct_lines", F.array_distinct("lines"))
    frame = frame.withColumn("good_lines", F.filter("distinct_lines", lambda line: line_passes(line, boilerplate)))
    # Through a generator: a caller's filter would otherwise be pushed down with a copy of all of the above.
    frame = frame.select("row", F.inline(F.array(F.struct(
        F.when(F.size("good_lines") == F.size("lines"), F.col("text")).otherwise(F.array_join("good_lines", "\n")).alias("text"),
        n.alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _symbols(F.col("text")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size("distinct_lines")).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(F.transform("repeated", lambda p: F.array(p, p + 1, p + 2))))).cast("long").alias("n_repeat_words"),
        F.length(_without(F.array_join("good_lines", ""), SPACES)).alias("kept_chars"),
    ))))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated_percent)
    enough = F.col("kept_chars") * 100 >= F.col("word_chars") * min_kept_percent
    return frame.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & enough).drop("kept_chars")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the counts behind the quality rules and their verdict."""
    return assess_quality(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
