"""Preference pairs for training: one prompt, a chosen and a rejected completion.

The turns that both conversations of a pair begin with are rendered once, as
the prompt. What follows in each is its completion, with a mask that says which
characters are the assistant's own and count for the loss. Everything runs as
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHOSEN, REJECTED = "chosen", "rejected"
ASSISTANT = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _mask(turns: Column) -> Column:
    """``start, end`` of the assistant's texts in the rendered turns, with their
    end marks, in code points."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(so_far: Column, turn: Column) -> Column:
        begin = so_far["at"] + F.length(_header(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == ASSISTANT, F.concat(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))
    return F.aggregate(turns, start, step, lambda x: x["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render every pair of conversations.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``,
    ``role`` and ``text``; other columns are ignored. Returns a row per pair:
    ``pair_id, prompt_turns, prompt, chosen, rejected, chosen_mask,
    rejected_mask``. Only the turns of one pair meet in a task.

    Turns are ordered by ``turn``, then role and text; turns that repeat all
    three count once. A null role reads as ``user``, a null text as empty. If
    one conversation begins with the whole other, the shorter has an empty
    completion; a side without turns is an empty conversation. An empty table
    gives an empty result.
    """
    turn = F.struct(F.col("turn").alias("turn"), F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    pairs = turns.where(F.col("side").isin(CHOSEN, REJECTED)).groupBy("pair_id").agg(
        *(F.array_sort(F.array_distinct(F.collect_list(F.when(F.col("side") == side, turn)))).alias(side)
          for side in (CHOSEN, REJECTED)))
    same = F.zip_with(CHOSEN, REJECTED, lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, False)
    common = F.when(differs > 0, differs - 1).otherwise(F.size(CHOSEN)).cast("int")
    cut = pairs.withColumn("common", common)
    rest = {side: F.slice(side, F.col("common") + 1, F.size(side)) for side in (CHOSEN, REJECTED)}
    return cut.select(
        "pair_id", F.col("common").alias("prompt_turns"), _render(F.slice(CHOSEN, F.lit(1), F.col("common"))).alias("prompt"),
        _render(rest[CHOSEN]).alias(CHOSEN), _render(rest[REJECTED]).alias(REJECTED),
        _mask(rest[CHOSEN]).alias("chosen_mask"), _mask(rest[REJECTED]).alias("rejected_mask"))
