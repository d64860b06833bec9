"""Conversations from messages that quote each other, as in mail and news archives.

A reply carries the text it answers behind ``>`` marks, one more for each level.  Quoted passages are
normalized, hashed and matched with the messages that first wrote them.  The matches give each
message the one it answers, and so whole conversations, whose messages then need no quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.corpus import land

#: The marks before a quoted line.  No pattern here repeats a group, which would take a stack as deep as the text.
MARKS = r"^[ \t>]*>"

#: Passages are separated by blank lines.
BLANK_LINES = r"\n[ \t\r]*\n[ \t\r\n]*"

#: Where a sentence ends and another follows, in a text with single spaces.
SENTENCE_ENDS = r"(?<=[.!?]) "


def quote_level(line: Column) -> Column:
    """How many ``>`` marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, f"({MARKS})", 1), r"[ \t]", ""))


def text_at_level(lines: str, level: Column) -> Column:
    """The lines of one quote level without their marks, and a blank line where others stood between them."""
    own = F.filter(lines, lambda line: line["level"] == level)
    return F.array_join(F.transform(own, lambda line: F.concat(F.when(line["apart"], "\n").otherwise(""), line["text"])), "\n")


def pieces_of(text: Column) -> Column:
    """A text as a whole and each of its passages, lines and sentences, as (hash, size).

    The hash ignores case and how white space is set.  Empty pieces are left out.
    """
    plain = lambda pieces: F.transform(pieces, lambda piece: F.lower(F.trim(F.regexp_replace(piece, r"\s+", " "))))
    passages = plain(F.split(text, BLANK_LINES))
    sentences = F.flatten(F.transform(passages, lambda passage: F.split(passage, SENTENCE_ENDS)))
    pieces = F.concat(plain(F.array(text)), passages, plain(F.split(text, "\n")), sentences)
    return F.transform(
        F.array_distinct(F.filter(pieces, lambda piece: piece != "")),
        lambda piece: F.struct(F.md5(piece.cast("binary")).alias("hash"), F.length(piece).alias("size")),
    )


def read_levels(messages: DataFrame) -> DataFrame:
    """message_id, text (what the message itself says) and levels, an array of (level, pieces).

    Levels without text are left out.  The first piece of a level is all of its text.
    """
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), r"\r?\n"),
        lambda line: F.struct(quote_level(line).alias("level"), F.regexp_replace(line, MARKS + " ?", "").alias("text")),
    )
    split = messages.select("message_id", lines.alias("lines"))
    apart = F.zip_with(  # whether a line follows one of another level
        "lines",
        F.concat(F.slice("lines", 1, 1), F.slice("lines", F.lit(1), F.size("lines") - 1)),
        lambda line, before: line.withField("apart", line["level"] != before["level"]),
    )
    split = split.select("message_id", apart.alias("lines"))
    levels = F.transform(
        F.array_sort(F.array_distinct(F.transform("lines", lambda line: line["level"]))),
        lambda level: F.struct(level.alias("level"), pieces_of(text_at_level("lines", level)).alias("pieces")),
    )
    own = F.regexp_replace(text_at_level("lines", F.lit(0)), r"\A\s+|\s+\z", "")
    return split.select(
        "message_id", own.alias("text"), F.filter(levels, lambda level: F.size(level["pieces"]) > 0).alias("levels")
    )


def with_context(hash: str, under: str) -> Column:
    """The hash of a piece alone, then joined with the level under it, with the two levels under it, and so on."""
    return F.transform(
        F.sequence(F.lit(0), F.size(under)),
        lambda n: F.when(n == 0, F.col(hash)).otherwise(
            F.md5(F.concat(F.col(hash), F.array_join(F.slice(under, F.lit(1), n), "")).cast("binary"))
        ),
    )


def earlier_writers(quoted: DataFrame, written: DataFrame) -> DataFrame:
    """The first and the latest message before each quoting one that wrote the same key.

    Both tables have key and message_id; returns these of ``quoted`` with first_writer and writer.
    Rows are sorted into ranges of even size, so a key that everybody uses is spread over many tasks.
    """
    rows = quoted.select("key", "message_id").distinct().withColumn("writes", F.lit(False))
    rows = rows.union(written.select("key", "message_id", F.lit(True)))
    rows = land(
        rows.repartitionByRange("key", "message_id").withColumn("range", F.spark_partition_id()), "quote-ranges"
    )
    writer = F.when(F.col("writes"), F.col("message_id"))
    until_here = Window.partitionBy("key", "range").orderBy("message_id", "writes")
    earlier_ranges = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("key", "range")
        .agg(F.min(writer).alias("low"), F.max(writer).alias("high"))
        .select("key", "range", F.min("low").over(earlier_ranges).alias("low"), F.max("high").over(earlier_ranges).alias("high"))
        .where("high IS NOT NULL")
    )
    return (
        rows.select("*", F.min(writer).over(until_here).alias("near_low"), F.max(writer).over(until_here).alias("near_high"))
        .where("NOT writes")
        .join(before, ["key", "range"], "left")
        .select(
            "key",
            "message_id",
            F.coalesce("low", "near_low").alias("first_writer"),
            F.coalesce("near_high", "high").alias("writer"),
        )
        .where("writer IS NOT NULL")
    )


def answered_messages(levels: DataFrame) -> DataFrame:
    """message_id and reply_to, for each message that quotes an earlier one.

    The message answered is the one whose text stands at the lowest quote level, then the one with
    the longest piece of it.  Pieces that only one message wrote decide first.  A piece that several
    wrote, such as a greeting, speaks for the one that also quotes what stands under it here, and
    among equals for the latest before the reply.  If nothing under it agrees, it counts only where
    no other piece does.
    """
    pieces = (
        levels.select(
            "message_id",
            F.transform("levels", lambda level: level["pieces"][0]["hash"]).alias("texts"),
            F.posexplode("levels").alias("at", "here"),
        )
        .select(
            "message_id",
            "here.level",
            F.slice("texts", F.col("at") + 2, F.size("texts")).alias("under"),
            F.explode("here.pieces").alias("piece"),
        )
        .select("message_id", "level", "under", "piece.*")
    )
    own = pieces.where("level = 0")
    written = own.groupBy("hash").agg(F.min("message_id").alias("writer"), (F.count("*") > 1).alias("repeated"))
    written = land(written, "written-pieces")  # stored, so that Spark can split a piece that many quote
    known = land(pieces.where("level > 0").join(written, "hash").where("writer < message_id"), "known-quotes")

    match = F.struct("sure", (-F.col("level")).alias("nearness"), "single", "context", "size", "writer")
    single = known.where("NOT repeated").selectExpr("*", "true AS sure", "true AS single", "0 AS context")
    single = single.groupBy("message_id").agg(F.max(match).alias("match"))

    nearer = F.col("match").isNull() | (-F.col("level") > F.col("match.nearness"))
    unsettled = known.where("repeated").join(single, "message_id", "left").where(nearer)
    keys = F.posexplode(with_context("hash", "under")).alias("context", "key")
    quoted = land(unsettled.select("message_id", "level", "size", "hash", keys), "repeated-quotes")
    writers = own.join(quoted.select("hash").distinct(), "hash", "left_semi").select("message_id", keys)
    repeated = (
        quoted.join(earlier_writers(quoted, writers), ["key", "message_id"])
        .withColumn("single", F.col("first_writer") == F.col("writer"))
        .withColumn("sure", F.col("single") | (F.col("context") > 0))
        .select("message_id", match.alias("match"))
    )
    return single.union(repeated).groupBy("message_id").agg(F.max("match")["writer"].alias("reply_to"))


def thread_places(replies: DataFrame) -> DataFrame:
    """Each message's first message and its distance from it, from message_id and reply_to.

    Every round doubles the distance that a message looks back, so a thread of any length takes few,
    and only messages that have not seen the first one yet take part.
    """
    places = replies.select(
        "message_id",
        F.coalesce("reply_to", "message_id").alias("first"),
        F.col("reply_to").isNotNull().cast("long").alias("depth"),
    )
    finished, looking = places.where("depth = 0"), places.where("depth > 0")
    while not looking.isEmpty():
        steps = (
            finished.union(looking)
            .where("depth > 0")
            .select(F.col("message_id").alias("first"), F.col("first").alias("earlier"), F.col("depth").alias("more"))
        )
        further = land(looking.join(steps, "first", "left"), "thread-places")
        finished = finished.union(further.where("earlier IS NULL").select("message_id", "first", "depth"))
        looking = further.where("earlier IS NOT NULL").selectExpr("message_id", "earlier AS first", "depth + more AS depth")
    return finished


def conversations(messages: DataFrame) -> DataFrame:
    """Order ``messages`` (message_id, text) into conversations without quotes.

    Message ids grow with time and name one message each; rows without an id are left out.  Returns
    conversation_id (its first message), turn (answers between the two), message_id, reply_to and
    text without quotes.  Sorted by turn, every message follows the one that it answers.  A message
    that quotes nothing known starts a conversation.
    """
    known = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min("text").alias("text"))
    levels = land(read_levels(known), "quote-levels")
    replies = land(levels.select("message_id").join(answered_messages(levels), "message_id", "left"), "replies")
    places = thread_places(replies).select(
        F.col("first").alias("conversation_id"), F.col("depth").alias("turn"), "message_id"
    )
    return places.join(replies, "message_id").join(levels.select("message_id", "text"), "message_id").select(
        "conversation_id", "turn", "message_id", "reply_to", "text"
    )
