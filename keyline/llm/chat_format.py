"""Conversations as training text: ``<s>role[INST]text</s>`` for every turn.

Texts can hold the template's own control strings.  Every written turn is
therefore parsed and compared with its source.  Where they differ, a backslash
goes into each control string, which the parser takes out again, and the turn is
compared once more.  Everything is plain Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

OPEN, SPLIT, CLOSE = "<s>", "[INST]", "</s>"
_CONTROL = r"(/?s>|/?INST\])"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _written(role: Column, text: Column) -> Column:
    """One turn (head, body) as it is written: as it stands if the parser gives it back, else escaped."""

    def reads_back(head: Column, body: Column) -> Column:
        said = F.struct(role.alias("role"), text.alias("text"))
        return F.coalesce(read_turns(F.concat(head, body, F.lit(CLOSE))) == F.array(said), F.lit(False))

    plain, escaped = ((F.concat(F.lit(OPEN), f(role), F.lit(SPLIT)), f(text)) for f in (lambda c: c, _escaped))
    pairs = [F.struct(head.alias("head"), body.alias("body")) for head, body in (plain, escaped)]
    lost = F.raise_error(F.lit("a turn does not read back")).cast("struct<head: string, body: string>")
    return F.when(reads_back(*plain), pairs[0]).when(reads_back(*escaped), pairs[1]).otherwise(lost)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One text per conversation: (conv_id, formatted, loss_spans).

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty, rows with a null turn come first, and repeated rows
    are repeated turns.  ``loss_spans`` lists the start and length, in
    characters from 0, of each text that a model learns to write.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    said = (
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .select("*", _written(F.col("role"), F.col("text")).alias("turn_text"))
        .select("conv_id", "turn", "role", "text", "turn_text.*")
        .withColumn("place", F.row_number().over(order))
        .withColumn("size", F.length("head") + F.length("body") + len(CLOSE))
        .withColumn("end", F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)))
    )
    start = F.col("end") - len(CLOSE) - F.length("body")
    span = F.when(F.col("role") == learned_role, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    joined = said.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(CLOSE)).alias("part")))).alias("parts"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )
    return joined.select("conv_id", F.array_join("parts.part", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column | str) -> Column:
    """The turns (role, text) of a formatted conversation; null for one with a control string out of place."""
    parts = F.split(formatted, CLOSE, -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        head = F.regexp_extract(part, r"^<s>([\s\S]*?)\[INST\]", 1)
        body = F.substring(part, F.length(head) + len(OPEN + SPLIT) + 1, F.length(part))
        well_formed = part.startswith(OPEN) & (F.regexp_count(part, F.lit(r"[<\[]" + _CONTROL)) == 2)
        return F.when(well_formed, F.struct(_unescaped(head).alias("role"), _unescaped(body).alias("text")))

    return F.transform(parts, turn)


def read_learned(formatted: Column | str, spans: Column | str) -> Column:
    """The texts under the loss mask of a formatted conversation."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.transform(
        spans, lambda s: _unescaped(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))
    )


def digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold when read back."""
    said = F.transform(read_turns("formatted"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(read_learned("formatted", "loss_spans"), "")
    return conversations.select(
        "conv_id",
        F.size(said).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
