"""Preference pairs for training on chosen and rejected conversations.

Both conversations of a pair usually share their first turns. The longest common
prefix is rendered once as the prompt; what follows becomes two completions whose
segments say whether they are trained on (assistant turns) or masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(role: Column, text: Column) -> Column:
    """One turn in the chat template: role line, text, end mark."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def preference_pairs(turns: DataFrame) -> DataFrame:
    """(pair_id, prompt, prompt_turns, chosen, rejected) per pair.

    ``turns``: pair_id, chosen (true or false), turn, role, text; other columns are
    ignored. ``chosen`` and ``rejected`` are arrays of (text, trained) in turn
    order. Turns are the same if role and text are; null counts as empty. Rows
    repeated in full count once; of several texts for one turn the smallest stays.
    If one conversation is the start of the other, its completion is empty; a pair
    with only one side has no common prefix.
    """
    side = lambda wanted: F.min(F.when(F.col("chosen") == F.lit(wanted), F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )))
    both = turns.where("chosen is not null and turn is not null").groupBy("pair_id", "turn").agg(
        side(True).alias("yes"), side(False).alias("no")
    )
    segment = lambda c: F.when(F.col(c).isNotNull(), F.struct(
        "turn", rendered(F.col(f"{c}.role"), F.col(f"{c}.text")).alias("text"), (F.col(f"{c}.role") == "assistant").alias("trained")
    ))
    same = F.coalesce(F.col("yes") == F.col("no"), F.lit(False))
    pairs = both.groupBy("pair_id").agg(
        F.min(F.when(~same, F.col("turn"))).alias("split"),
        F.sort_array(F.collect_list(segment("yes"))).alias("yes"), F.sort_array(F.collect_list(segment("no"))).alias("no"),
    )
    before = lambda s: F.col("split").isNull() | (s["turn"] < F.col("split"))
    completion = lambda c: F.transform(
        F.filter(c, lambda s: ~before(s)), lambda s: F.struct(s["text"].alias("text"), s["trained"].alias("trained"))
    )
    shared = F.filter("yes", before)
    return pairs.select(
        "pair_id", F.array_join(F.transform(shared, lambda s: s["text"]), "").alias("prompt"), F.size(shared).alias("prompt_turns"),
        completion("yes").alias("chosen"), completion("no").alias("rejected"),
    )
