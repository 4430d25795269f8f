"""Preference pairs of conversations as one shared prompt and two completions, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n"))), "")


def _learned_spans(turns: Column) -> Column:
    """Start and end (code points, end exclusive) of the text of each learned turn in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        first = state["at"] + F.length(turn["role"]) + 5
        end = first + F.length(turn["text"])
        here = F.array(F.struct(first.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], here)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    ``turns`` has ``pair_id, chosen`` (true for the preferred conversation of
    the pair), ``turn, role, text``.  Returns one row per pair: ``prompt`` (the
    longest run of equal first turns, rendered once), ``prompt_turns``,
    ``chosen`` and ``rejected`` (the turns after it), and for each completion the
    spans of assistant text, on which a model is trained; everything else is
    masked.  Turns stand in order of ``turn``, equal ones by role and text;
    repeated rows are repeated turns.  Null role or text counts as empty.  Where
    one conversation is missing, the prompt is empty; where both are equal, both
    completions are.  Rows without ``pair_id`` or ``chosen`` are left out.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = turns.where("pair_id is not null and chosen is not null").groupBy("pair_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("chosen"), turn))).alias("a"),
        F.sort_array(F.collect_list(F.when(~F.col("chosen"), turn))).alias("b"))
    plain = lambda c: F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    pairs = pairs.select("pair_id", plain("a").alias("a"), plain("b").alias("b"))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce(x == y, F.lit(False)))  # false where one has ended
    until = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.when(until > 0, until - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c) - F.col("prompt_turns"), F.lit(0)))
    pairs = pairs.withColumn("x", rest("a")).withColumn("y", rest("b"))
    return pairs.select(
        "pair_id", "prompt_turns", _rendered(F.slice("a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _rendered(F.col("x")).alias("chosen"), _learned_spans(F.col("x")).alias("chosen_spans"),
        _rendered(F.col("y")).alias("rejected"), _learned_spans(F.col("y")).alias("rejected_spans"))
