"""Preference examples: one prompt with a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
END = "<|end|>\n"


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """``(id, turns)``: each conversation as one array in turn order; repeated rows count once.

    A conversation is one training example, so it has to fit into one row.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    ordered = F.array_sort(F.array_distinct(F.collect_list(turn)))
    return turns.groupBy(F.col(id_col).alias("id")).agg(
        F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    ).withColumnRenamed("id", id_col)


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _trained_spans(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of what the assistant says and its end mark."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(state, turn):
        start = state["at"] + F.length(_header(turn))
        end = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], span))
                                          .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id", chosen_col: str = "chosen",
                       rejected_col: str = "rejected") -> DataFrame:
    """``(id, n_prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask)`` for every pair.

    The longest run of first turns that both conversations share is rendered
    once, as the prompt; what follows in each is its completion.  The masks
    list the spans of a completion that count in training: the assistant's
    words.  Turns are equal if role and text are, nulls included.  Equal
    conversations have empty completions, and a null conversation is one
    without turns.
    """
    side = lambda c: F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS))
    rows = pairs.select(F.col(id_col).alias("id"), side(chosen_col).alias("chosen"), side(rejected_col).alias("rejected"))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.isNotNull() & b.isNotNull() & a.eqNullSafe(b))
    first_other = F.array_position(F.concat(equal, F.array(F.lit(False))), False).cast("int")
    rest = lambda c: F.slice(c, F.col("first_other"), F.greatest(F.size(c), F.lit(1)))
    cut = (rows.withColumn("first_other", first_other)
               .select("id", (F.col("first_other") - 1).alias("n_prompt_turns"),
                       F.slice("chosen", F.lit(1), F.col("first_other") - 1).alias("prompt"),
                       rest("chosen").alias("chosen"), rest("rejected").alias("rejected")))
    return cut.select(F.col("id").alias(id_col), "n_prompt_turns", _rendered(F.col("prompt")).alias("prompt"),
                      _rendered(F.col("chosen")).alias("chosen"), _trained_spans(F.col("chosen")).alias("chosen_mask"),
                      _rendered(F.col("rejected")).alias("rejected"), _trained_spans(F.col("rejected")).alias("rejected_mask"))
