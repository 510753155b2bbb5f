"""Rebuild conversations from messages that quote each other.

Mail and forum messages repeat what they answer, behind ">" signs. Every quoted passage is
hashed and joined to the message that wrote it, which gives the message answered. Following
the answers to their start gives the conversation, whose messages are returned without the
quotes. All of it is built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestkit.llm.arrays import let
from ingestkit.llm.components import connected_components
from ingestkit.operators.batching import row_numbers
from ingestkit.operators.sequences import join_null_safe, prior_max
from ingestkit.session import shared_dir

_MARKS = r"^(?:[ \t]*>)+ ?"


def quoted_lines(text: Column) -> Column:
    """The lines of ``text`` with ``level`` (0: own words) and the ``line`` behind the marks."""
    return F.transform(F.split(text, "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("line")))


def own_text(text: Column) -> Column:
    """``text`` without quoted lines and the blank lines around it."""
    own = F.filter(quoted_lines(text), lambda x: x["level"] == 0)
    return F.regexp_replace(F.array_join(F.transform(own, lambda x: x["line"]), "\n"), r"^\s+|\s+$", "")


def passages(text: Column) -> Column:
    """``level`` and ``hash`` of the passages of ``text``: lines of one level up to a blank one.

    Case and white space don't count.
    """
    lines = F.transform(quoted_lines(text), lambda x: F.struct(
        x["level"].alias("level"), F.btrim(F.regexp_replace(F.lower(x["line"]), r"\s+", " ")).alias("words")))

    def group(lines: Column) -> Column:
        def edges(step: int) -> Column:
            """Places of lines whose neighbour in this direction isn't of their passage."""
            def edge(x: Column, i: Column) -> Column:
                other = F.get(lines, i + step)
                return F.when((x["words"] != "") & (other.isNull() | (other["words"] == "") | (
                    other["level"] != x["level"])), i)

            return F.filter(F.transform(lines, edge), lambda i: i.isNotNull())

        return F.transform(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last")), lambda p: F.struct(
            F.get(lines, p["first"])["level"].alias("level"),
            F.xxhash64(F.array_join(F.transform(F.slice(lines, p["first"] + 1, p["last"] - p["first"] + 1),
                                                lambda x: x["words"]), " ")).alias("hash")))

    return let(lines, group)


def link_quotes(messages: DataFrame) -> DataFrame:
    """The messages in their conversations, each with the message it answers.

    ``messages`` has ``message_id`` (long, unique), ``sent_at`` and ``text``. A message
    answers the latest earlier one that wrote a passage it quotes; the least deeply quoted
    passage found decides, and among those one whose own quote was quoted with it, so that a
    common phrase leads to the right thread. Returns ``conversation_id`` (its smallest
    message id), ``position`` (from 0, by time and id, so answers follow what they answer),
    ``message_id``, ``parent_id`` and ``text`` without quotes. Messages that quote nothing
    known start a conversation; null texts and times are allowed and link to nothing. Rows that
    repeat an id, or have none, share one place.
    """
    parts = messages.where("sent_at is not null").select(
        "message_id", "sent_at", F.posexplode(passages(F.coalesce("text", F.lit("")))).alias("at", "p"))
    # Hashes and links are small and used several times; kept, they spare reading the texts again.
    shared_dir(messages.sparkSession)
    parts = parts.select("message_id", "sent_at", "p.level", "p.hash").checkpoint()
    # The first passage one level deeper is the context of a message's passages.
    outer = parts.groupBy("message_id", "level").agg(F.min("hash").alias("context")).withColumn(
        "level", F.col("level") - 1)
    parts = parts.join(outer, ["message_id", "level"], "left").select(
        "message_id", "sent_at", "level", F.explode(F.array(
            F.struct(F.lit(1).alias("exact"), F.xxhash64("hash", F.coalesce("context", F.lit(0))).alias("key")),
            F.struct(F.lit(0).alias("exact"), F.col("hash").alias("key")))).alias("k"))
    parts = parts.select("message_id", "sent_at", "level", "k.exact", "k.key", F.when(
        F.col("level") == 0, F.struct("sent_at", "message_id")).alias("wrote"))
    found = prior_max(parts, ["key"], "sent_at", "wrote", "source").where("level > 0 and source is not null")
    parents = found.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "exact", "source")).alias("best")).select(
        "message_id", F.col("best.source.message_id").alias("parent_id")).checkpoint()
    threads = connected_components(parents.toDF("a", "b")).toDF("message_id", "conversation_id")
    linked = (messages.groupBy("message_id").agg(F.min("sent_at").alias("sent_at"))
              .join(parents, "message_id", "left").join(threads, "message_id", "left")
              .withColumn("conversation_id", F.coalesce("conversation_id", "message_id")))
    placed = row_numbers(linked, ["conversation_id"], ["sent_at", "message_id"], "position")
    # Only now do the texts move, once and without their quotes.
    texts = messages.select("message_id", own_text(F.col("text")).alias("text"))
    return join_null_safe(texts, placed, ["message_id"]).select(
        "conversation_id", "position", "message_id", "parent_id", "text")
