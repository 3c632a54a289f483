"""Conversations rebuilt from logs of chat events and written in a template that can be read back.

Everything runs as SQL functions.  The events of a conversation are brought together and sorted once; later steps
use the same arrangement and keep only what still stands, before texts are joined.

A message is written as ``<turn role>``, a line break, its text and ``</turn>``.  Where a text itself holds the
beginning of such a mark, a backslash is put after its ``<``, and one more where there are some already, so no
text can end its message or begin another one, and reading takes exactly these away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE, DELTA, EDIT, REGENERATION = "message", "delta", "edit", "regeneration"
END = "</turn>\n"
_LAST = 2**63 - 1


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)(?=/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)(?=/?turn)", "<$1")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that stand at the end of a log: conv_id, turn, number, role and text; numbers give their order.

    events: ``conv_id``, ``turn`` (place in the conversation), ``seq`` (order of writing), ``kind``, ``role`` and
    ``text``; other columns are ignored.  Kinds, the ones that follow a message meaning the latest of its turn:

    * ``message`` begins a message, with its text or its first part; so does the first event of a turn, whatever it is;
    * ``delta`` adds text to it; a missing kind counts as one;
    * ``edit`` puts another text in its place;
    * ``regeneration`` begins the answer anew, with a text or with deltas that follow.

    An edit or regeneration takes back what had been written at later turns by then, since that answered a text that
    no longer stands.  Missing texts are empty, a missing role is that of the message, and turns without a number
    come last.  Repeated rows count each time.  A row without conv_id belongs to the conversation without one.
    """
    kind = F.coalesce("kind", F.lit(DELTA))
    rows = (events.select("conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(_LAST)).alias("turn"), F.col("seq").cast("bigint"),
                          kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id"))  # all steps below group by conversation first and need no other exchange
    order = [F.col("seq").asc_nulls_last(), F.col("kind") == DELTA, F.col("role"), F.col("text")]
    in_turn = Window.partitionBy("conv_id", "turn").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.select(
        "*", F.sum(F.when(F.col("kind") == MESSAGE, 1).otherwise(0)).over(in_turn).alias("message"),
        F.sum(F.when(F.col("kind") != DELTA, 1).otherwise(0)).over(in_turn).alias("version"),
        F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy(*order)).alias("place"))
    part = F.struct("place", "text")
    versions = numbered.groupBy("conv_id", "turn", "message", "version").agg(
        F.min("seq").alias("begun"), F.max(F.when(F.col("kind").isin(EDIT, REGENERATION), F.col("seq"))).alias("replaced"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("place"))).alias("role"),
        F.array_join(F.transform(F.array_sort(F.collect_list(part)), lambda p: p["text"]), "").alias("text"))
    messages = versions.groupBy("conv_id", "turn", "message").agg(
        F.max("replaced").alias("replaced"), F.max_by("begun", "version").alias("begun"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("version"))).alias("role"), F.max_by("text", "version").alias("text"))
    before = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    standing = (messages.withColumn("taken_back", F.max("replaced").over(before))
                .where("taken_back IS NULL OR begun IS NULL OR begun > taken_back"))
    return standing.select("conv_id", F.nullif("turn", F.lit(_LAST)).alias("turn"),
                           F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "message")).alias("number"),
                           F.coalesce("role", F.lit("")).alias("role"), "text")


def format_conversations(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id and the segments of each conversation: pieces of its formatted text and whether a model learns them.

    events: as for ``final_messages``.  The pieces in their order are the formatted text; those with ``loss`` are
    the escaped texts of ``learned_role`` and nothing else.  A conversation is one value, so its text has to fit in
    a task; what edits and regenerations replaced is gone by then.
    """
    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n"))
    piece = "struct<text:string,loss:boolean>"
    segments = F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")).cast(piece),
                       F.struct(escaped(F.col("text")).alias("text"), (F.col("role") == learned_role).alias("loss")).cast(piece),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")).cast(piece))
    return (final_messages(events).select("conv_id", F.struct("number", segments.alias("segments")).alias("message"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
            .select("conv_id", F.flatten(F.col("messages.segments")).alias("segments")))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda own: own["text"]), "")


def read_turns(text: Column) -> Column:
    """The roles and texts of a formatted conversation."""
    def turn(written: Column) -> Column:
        head = F.substring_index(written, ">\n", 1)
        return F.struct(F.url_decode(F.substring(head, 7, _LAST >> 32)).alias("role"),
                        unescaped(F.substring(written, F.length(head) + 3, F.length(written))).alias("text"))

    return F.transform(F.filter(F.split(text, END, -1), lambda written: written != ""), turn)


def learned_text(segments: Column) -> Column:
    """All text that a model learns, as it was before it was formatted."""
    return F.array_join(F.transform(F.filter(segments, lambda own: own["loss"]), lambda own: unescaped(own["text"])), "")
