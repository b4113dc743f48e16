"""Chat transcripts as training text that provably reads back.

A turn is written as ``### role:``, a line break, its text and ``</turn>``. The
parser is deterministic: a turn begins at ``### ``, its role ends at the first
colon before a line break, its text at the first ``</turn>``, and a backslash
makes the following character ordinary. Each turn is first written as it is and
parsed again. Where the parser recovers something else, the turn holds control
strings and is written with those escaped. Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "### ", ":\n", "</turn>"


def escape(text: Column) -> Column:
    """Backslashes doubled and control strings broken up by a backslash."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, r"#(?=##)", r"#\\")
    text = F.regexp_replace(text, r"<(?=/turn>)", r"<\\")
    return F.regexp_replace(text, r":(?=\n)", r":\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit(MIDDLE), text, F.lit(END + "\n"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted transcript: ``array<struct<role, text>>``."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, MIDDLE, 1)
        text = F.substring_index(F.substr(part, F.length(role) + F.lit(len(MIDDLE) + 1)), END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, START)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, n_turns``.

    Turns stand in order of ``turn`` (NULL first), then role and text, so ties
    and repeated rows have a fixed place. NULL roles and texts count as empty.
    ``loss_spans`` are the texts of ``trained_role`` as start (from 0) and length
    in characters of ``formatted``, where they may be escaped. Rows with a NULL
    ``conv_id`` form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    raw = render(F.col("role"), F.col("text"))
    intact = parse(raw) == F.array(F.struct("role", "text"))
    written = turns.select(
        "conv_id", "turn", "role", "text",
        F.when(intact, F.col("role")).otherwise(escape(F.col("role"))).alias("_role"),
        F.when(intact, F.col("text")).otherwise(escape(F.col("text"))).alias("_text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = written.select(
        "conv_id", "role", "_text", render(F.col("_role"), F.col("_text")).alias("_turn"),
        F.row_number().over(order).alias("_n")).withColumn(
        "_end", F.sum(F.length("_turn")).over(Window.partitionBy("conv_id").orderBy("_n").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)))
    size = F.length("_text")
    span = F.struct((F.col("_end") - size - len(END) - 1).alias("start"), size.cast("bigint").alias("length"))
    parts = F.sort_array(F.collect_list(F.struct("_n", "_turn")))
    spans = F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span)))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(parts, lambda p: p["_turn"]), "").alias("formatted"),
        spans.alias("loss_spans"), F.count(F.lit(1)).alias("n_turns"))
