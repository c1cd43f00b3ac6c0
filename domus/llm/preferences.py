"""Preference pairs for training: one prompt and two masked completions.

Built from Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN, TURN_CLOSE = "<|im_start|>", "<|im_end|>\n"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """(conv_id, name): the turns of each conversation in order, nulls as empty text."""
    turn = F.struct(
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias(name))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_OPEN), turn["role"], F.lit("\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_CLOSE))), "")


def _learned(turns: Column) -> Column:
    """(start, length) in characters of what the model learns to write: assistant texts with their closing mark."""
    spans = F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans")),
        lambda a, t: F.struct(
            (a["at"] + F.length(_head(t)) + F.length(t["text"]) + len(TURN_CLOSE)).alias("at"),
            F.when(
                t["role"] == "assistant",
                F.concat(
                    a["spans"],
                    F.array(
                        F.struct(
                            (a["at"] + F.length(_head(t))).alias("start"),
                            (F.length(t["text"]) + len(TURN_CLOSE)).alias("length"),
                        )
                    ),
                ),
            )
            .otherwise(a["spans"])
            .alias("spans"),
        ),
    )
    return spans["spans"]


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two turn tables (conv_id, turn, role, text) by ``conv_id``.

    Returns conv_id, ``prompt_turns`` (length of the longest common prefix of turns),
    ``prompt`` (that prefix, rendered once), and for both sides the completion text
    with the character spans that carry loss (``chosen``, ``chosen_spans``,
    ``rejected``, ``rejected_spans``).

    Turns are ordered by number, then role and text; copies of a turn count once and
    null roles or texts as empty. Conversations that are on one side only, without an
    id, or equal on both sides express no preference and are left out. Further
    columns are ignored.
    """
    pairs = _conversations(chosen, "c").join(_conversations(rejected, "r"), "conv_id")
    same = F.zip_with("c", "r", lambda a, b: a.isNotNull() & b.isNotNull() & (a["role"] == b["role"]) & (a["text"] == b["text"]))
    # the first pair of turns that differs ends the prefix; zip_with pads the shorter side with nulls
    first = F.array_position(F.transform(same, lambda x: F.coalesce(x, F.lit(False))), False)
    pairs = pairs.withColumn("_differs", first).filter("_differs > 0").withColumn("prompt_turns", (F.col("_differs") - 1).cast("int"))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return pairs.select(
        "conv_id",
        "prompt_turns",
        _render(F.slice("c", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _render(rest("c")).alias("chosen"),
        _learned(rest("c")).alias("chosen_spans"),
        _render(rest("r")).alias("rejected"),
        _learned(rest("r")).alias("rejected_spans"),
    )
