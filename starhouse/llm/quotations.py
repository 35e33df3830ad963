"""Reply threads from quoted passages, with built-in column functions only.

Messages quote others with ``>`` before each line, once per level. A passage is a
sentence, however its lines were wrapped. Quoted passages are normalised, hashed
and matched with the last earlier message of the conversation that said them
itself. A message replies to the one it quotes most at the first level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.frames import saved

_MARKS = r"^(?:[ \t]*>)+"
# Passages end at closing marks, also those of other scripts, and at empty lines.
_ENDS = r"(?<=[.!?…。！？।؟۔])\s+|\n[ \t\r]*\n"


def _level(line: Column) -> Column:
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _passages(lines: Column) -> Column:
    """The passages of every level, normalised; ``lines`` are structs of level and text without marks."""
    def of_level(level: Column) -> Column:
        # Lines of other levels leave an empty one, so that no passage reaches over them.
        text = F.array_join(F.transform(lines, lambda line: F.when(line["level"] == level, line["text"]).otherwise("")), "\n")
        plain = F.transform(F.split(text, _ENDS), lambda p: F.trim(F.regexp_replace(F.lower(p), r"\s+", " ")))
        return F.transform(F.filter(F.array_distinct(plain), lambda p: p != ""), lambda p: F.struct(
            level.alias("level"), F.xxhash64(p).alias("passage"), F.length(p).alias("size")))
    return F.flatten(F.transform(F.array_distinct(lines["level"]), of_level))


def _threads(replies: DataFrame) -> DataFrame:
    """The first turn of the thread of every reply.

    Each message points to what it answers. Pointers are replaced by those of
    their targets, so they reach twice as far in each round, and only messages
    that do not point to the beginning of their thread yet go on.
    """
    reached = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(False).alias("done")).checkpoint()
    while not reached.where("not done").isEmpty():
        target = reached.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"), F.col("done").alias("last"))
        moved = reached.where("not done").join(target, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", F.coalesce("further", "thread").alias("thread"), F.coalesce("last", F.lit(True)).alias("done"))
        reached = reached.where("done").unionByName(moved).checkpoint()
    return reached.drop("done")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order: one row per message, sorted by ``conv_id``, ``thread`` and ``turn``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``reply_to``
    is the turn a message answers, ``thread`` the turn its thread began with,
    ``n_quoted`` its different quoted passages and ``n_linked`` those found in
    an earlier message, both over all levels; ``text`` has no quotes left.
    Answers always come after what they answer.

    Of equally quoted messages the latest is answered. A message that quotes
    nothing, or nothing known, starts a thread. A null text counts as empty.
    Rows with the same ``conv_id`` and ``turn`` are copies of one message and
    get the same links. Messages without a ``conv_id`` or ``turn`` are kept,
    unlinked, in a thread of their own turn.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    own = F.filter(lines, lambda line: ~line.rlike(_MARKS))
    said = F.transform(lines, lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, _MARKS, "").alias("text")))
    placed = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn", said.alias("lines"))
    spoken = saved(placed.select("conv_id", "turn", F.inline(_passages(F.col("lines")))).distinct(), "passages")
    # At the same turn quotes come first, so a message never quotes itself.
    order = Window.partitionBy("conv_id", "passage").orderBy("turn", (F.col("level") == 0).cast("int")).rowsBetween(Window.unboundedPreceding, 0)
    quoted = spoken.withColumn("source", F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(order)).where("level > 0")
    counts = quoted.groupBy("conv_id", "turn").agg(F.count("*").alias("n_quoted"), F.count("source").alias("n_linked"))
    direct = quoted.where("level = 1 and source is not null").groupBy("conv_id", "turn", "source").agg(F.sum("size").alias("size"))
    replies = direct.groupBy("conv_id", "turn").agg(F.max(F.struct("size", "source")).alias("best")).select(
        "conv_id", "turn", F.col("best.source").alias("reply_to"))

    replies = saved(replies, "replies")
    key = ["conv_id", "turn"]
    text = F.trim(F.array_join(own, "\n"), F.lit(" \t\r\n"))
    return messages.select(*key, "role", text.alias("text")).join(counts, key, "left").join(replies, key, "left").join(
        _threads(replies), key, "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", "text",
        F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
    ).orderBy("conv_id", "thread", "turn")
