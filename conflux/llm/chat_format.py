"""Renders logged conversations as training texts, each conversation once.

Chat systems log a conversation anew after every turn, so the log holds each
one many times, cut off at different turns.  A hash over the first n turns is
kept for every n; a conversation whose hash is that of a beginning of a longer
one is dropped, and of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.llm.texts import read_table
from conflux.session import save_and_read


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of the conversations that begin no longer one."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.withColumn("n", F.row_number().over(order))
    # Turn hashes hold the turn's place, so their exclusive-or stands for the sequence; two make 128 bits.
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "n", "role", "text")).over(order.rowsBetween(Window.unboundedPreceding, 0)) for seed in (1, 2)]
    last = F.lead("n").over(order).isNull()
    prefixes = numbered.select("conv_id", "n", hashes[0].alias("h1"), hashes[1].alias("h2"), last.alias("whole"))
    prefixes = save_and_read(prefixes, "turn-prefixes")
    whole = prefixes.filter("whole").groupBy("h1", "h2", "n")
    whole = whole.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = prefixes.filter("not whole").select("h1", "h2", "n").distinct()
    kept = whole.join(begun, ["h1", "h2", "n"], "left_anti")
    return kept.select("conv_id", F.col("n").cast("long").alias("n_turns"), "n_copies")


def _without_marks(text: Column, marks: tuple[str, ...]) -> Column:
    """The text with a backslash after the first character of every mark in it, so that it can't begin or end a turn."""
    for mark in marks:
        text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return text


def format_chats(df: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``conv_id``, ``n_turns``, ``n_copies`` and ``text`` of every conversation that is not part of another.

    ``df`` has conv_id, turn, role and text.  A turn logged twice counts once.
    Turns come in the order of their number, null first, and by role and text
    where numbers repeat.  A null role is written as ``unknown`` and a null
    text as empty; turns without a conversation id belong to none.  Marks of
    turns that stand in a role or text get a backslash after their first character.
    """
    turns = df.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = turns.filter("conv_id is not null").distinct()
    kept = save_and_read(maximal_conversations(turns), "conversations")
    told = turns.join(kept, "conv_id").groupBy("conv_id").agg(
        F.first("n_turns").alias("n_turns"),
        F.first("n_copies").alias("n_copies"),
        F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text"))).alias("turns"),
    )
    plain = lambda text: _without_marks(text, (start, end))
    line = F.transform("turns", lambda t: F.concat(F.lit(start), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(end)))
    return told.select("conv_id", "n_turns", "n_copies", F.array_join(line, "\n").alias("text"))


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The log of conversations as chat texts."""
    return format_chats(read_table(spark, root, "conversations"))
