"""Preference pairs for chat models: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rendered(turns: Column) -> Column:
    """Each turn as (text, trained): its frame isn't trained on, an assistant's text and its end mark are."""
    role = lambda t: F.coalesce(t["role"], F.lit("user"))
    text = lambda t: F.concat(F.coalesce(t["text"], F.lit("")), F.lit("<|im_end|>\n"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<|im_start|>"), role(t), F.lit("\n")).alias("text"), F.lit(False).alias("trained")),
        F.struct(text(t).alias("text"), (role(t) == "assistant").alias("trained")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair of a chosen and a rejected conversation.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text.
    The longest run of first turns with equal role and text is rendered once as
    ``prompt``.  The turns after it become the completions ``chosen`` and
    ``rejected``: arrays of (text, trained), where only what the assistant says is
    trained on.  Turns with one number are ordered by role and text.  A null role
    counts as user and a null text as empty.  Pairs that never differ have empty
    completions, and so has a side without turns.  Rows with a null pair_id belong
    to no pair and are left out.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda name: F.sort_array(F.collect_list(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where("pair_id is not null").groupBy("pair_id").agg(side("chosen"), side("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull()
                      & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    first = F.array_position(same, False)
    pairs = pairs.withColumn("n_prompt_turns", F.when(first == 0, F.size("chosen")).otherwise(first - 1).cast("int"))
    after = lambda name: _rendered(F.slice(name, F.col("n_prompt_turns") + 1, F.size(name))).alias(name)
    prompt = _rendered(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")))
    return pairs.select("pair_id", "n_prompt_turns", F.array_join(F.transform(prompt, lambda x: x["text"]), "").alias("prompt"),
                        after("chosen"), after("rejected"))
