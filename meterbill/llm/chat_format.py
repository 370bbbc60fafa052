"""Format conversations as training text, and read formatted text back.

Turns are collected as structs, sorted, and joined with Spark expressions only.
Adjacent turns of one role share a block::

    <|im_start|>user
    first text<|im_part|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

A control string cannot occur inside a text or role: a backslash goes before
each backslash and between ``<`` and ``|``, and reading back removes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted text, and the same text as segments with a loss mask.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by turn,
    then role and text, nulls first; repeated rows are repeated turns.  Null
    roles and texts count as empty.  ``segments`` is an array of (text,
    learned) whose texts make up ``formatted``; the learned ones are the escaped
    texts of assistant turns and nothing around them.  A conversation is one
    value in the result, so it has to fit in a row; other columns are not used.
    """
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def before(turn: Column, i: Column) -> Column:
        """A part mark within a block of one role, else the end of the last block and a new one's head."""
        return F.when(F.get("turns", i - 1)["role"] == turn["role"], F.lit(PART)).otherwise(F.concat(
            F.when(i > 0, F.lit(END + "\n")).otherwise(F.lit("")), F.lit(START), _escape_role(turn["role"]), F.lit("\n")))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    segments = F.concat(F.flatten(F.transform("turns", lambda t, i: F.array(
        segment(before(t, i), F.lit(False)), segment(escape(t["text"]), t["role"] == LEARNED_ROLE)))),
        F.array(segment(F.lit(END + "\n"), F.lit(False))))
    cut = collected.select("conv_id", segments.alias("segments"))
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation, as an array of (role, text), merged ones apart again."""
    blocks = F.split(F.substr(formatted, F.lit(len(START) + 1)), r"\Q" + END + "\n" + START + r"\E")

    def turns(block: Column) -> Column:
        role = F.regexp_extract(block, r"(?s)^((?:[^\\\n]++|\\.)*+)\n", 1)
        body = F.replace(F.substr(block, F.length(role) + 2), F.lit(END + "\n"), F.lit(""))
        return F.transform(F.split(body, r"\Q" + PART + r"\E"),
                           lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the turns."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
