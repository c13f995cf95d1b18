"""Conversations from messages that quote each other, as in mail archives.

Lines are parsed for their quote level. Each passage, a paragraph at one level, is hashed without case
and spacing, and a quoted passage is traced to the latest earlier message that wrote it. So replies find what
they answer, and conversations come out in reply order with every quote taken away. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.packed import group_count
from rillflow.llm.storage import stored

MARKS = r"^((?:\s{0,3}>)*)\s?(.*)$"


def passages(messages: DataFrame) -> DataFrame:
    """``id``, ``place``, ``level`` (0: the writer's own words) and ``text`` of each paragraph.

    Quote marks may have spaces between them, as in ``> > text``. Blank lines part paragraphs.
    """
    lines = messages.select("id", F.posexplode(F.split("text", "\r?\n")).alias("line", "value"))
    lines = lines.select("id", "line", F.length(F.regexp_replace(F.regexp_extract("value", MARKS, 1), "[^>]", "")).alias("level"),
                         F.regexp_extract("value", MARKS, 2).alias("value"))
    order = Window.partitionBy("id").orderBy("line")
    # A paragraph's number grows at each change of level and each blank line.
    change = (F.lag("level", 1, -1).over(order) != F.col("level")) | (F.trim("value") == "")
    numbered = lines.withColumn("change", change.cast("int")).withColumn("place", F.sum("change").over(order)).where("trim(value) != ''")
    whole = numbered.groupBy("id", "place", "level").agg(F.array_sort(F.collect_list(F.struct("line", "value"))).alias("lines"))
    return whole.select("id", "place", "level", F.array_join("lines.value", "\n").alias("text"))


def fingerprint(text: Column) -> Column:
    """Equal for passages that differ only in case, line breaks and spacing."""
    return F.md5(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def quoted_writers(parts: DataFrame, spans: int) -> DataFrame:
    """For every quote (``id``, ``level``) whose passage was written earlier in its thread: ``written``,
    how often, and ``writer``, the latest message that did (``sent`` and the inverted ``id``).

    Each passage is scanned once in order of time, so a common one multiplies nothing. The scan is cut
    into ``spans`` of time, each of which goes on from the ones before it, so a common one is shared out too.
    """
    seconds = F.col("sent").cast("double")
    first, last = parts.select(F.min(seconds), F.max(seconds)).first()
    width = ((last or 0.0) - (first or 0.0)) / spans or 1.0
    timed = parts.where("sent IS NOT NULL").select(
        "thread", "hash", F.floor((seconds - F.lit(first or 0.0)) / F.lit(width)).alias("span"), "id", "level", "sent",
        F.when(F.col("level") == 0, F.struct("sent", F.bitwise_not("id").alias("inverted"))).alias("own"))
    key = ["thread", "hash", "span"]
    # Quotes come before what is written at the same time, which is not earlier. Of two messages sent at once the smaller id counts.
    so_far = Window.partitionBy(*key).orderBy("sent", F.col("level") == 0, F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
    spans_before = Window.partitionBy("thread", "hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy(*key).agg(F.max("own").alias("latest"), F.count("own").alias("n")).select(
        *key, F.last("latest", True).over(spans_before).alias("carried"), F.coalesce(F.sum("n").over(spans_before), F.lit(0)).alias("n_carried"))
    quotes = timed.select(*key, "id", "level", F.last("own", True).over(so_far).alias("near"), F.count("own").over(so_far).alias("n_near"))
    return quotes.where("level > 0").join(carried, key).select(
        "id", "level", (F.col("n_near") + F.col("n_carried")).alias("written"), F.coalesce("near", "carried").alias("writer")).where("writer IS NOT NULL")


def conversation_starts(replies: DataFrame) -> DataFrame:
    """``id`` and ``start``, the message that began its conversation, for every reply (``id``, ``reply_to``).

    Each pass replaces what a reply points at by what that points at, so the way covered doubles and
    the passes grow with the logarithm of the longest chain. Each pass joins every reply with one row.
    """
    starts = replies.select("id", F.col("reply_to").alias("start"))
    moved = True
    while moved:
        further = starts.select(F.col("id").alias("start"), F.col("start").alias("further"))
        starts = stored(starts.join(further, "start", "left").select(
            "id", F.coalesce("further", "start").alias("start"), F.col("further").isNotNull().alias("moved")), "starts")
        moved = not starts.where("moved").isEmpty()
        starts = starts.select("id", "start")
    return starts


def link_quotations(messages: DataFrame, id_col: str = "message_id", order_col: str = "sent", text_col: str = "text",
                    thread_col: str | None = None) -> DataFrame:
    """Messages as turns of conversations: ``conversation`` (its smallest message id), ``id``, ``sent``,
    ``reply_to`` and ``text`` without quotes. Ordered by ``sent``, every reply follows what it answers.

    A message answers the latest earlier message that wrote a passage it quotes at level 1; if none is
    known, deeper levels count. Of several passages, the one written least often before decides, so a
    greeting or signature doesn't outweigh what is particular to a message. With ``thread_col``, for example a mailing list, only messages
    that agree in it are linked. Rows with a null id are left out, rows with one id are one message (the
    one of smallest order and text), a null text is an empty one, and a message that quotes nothing
    known starts a conversation. Other columns are not read.
    """
    thread = messages[thread_col].cast("string") if thread_col else F.lit("")
    one = messages.where(messages[id_col].isNotNull()).groupBy(messages[id_col].cast("long").alias("id")).agg(
        F.min(F.struct(messages[order_col].alias("sent"), F.coalesce(messages[text_col], F.lit("")).alias("text"),
                       F.coalesce(thread, F.lit("")).alias("thread"))).alias("m")).select("id", "m.*")
    parts = passages(one).join(one.select("id", "sent", "thread"), "id").withColumn("hash", fingerprint(F.col("text")))
    parts = stored(parts.withColumn("text", F.when(F.col("level") == 0, F.col("text"))), "passages")
    parents = quoted_writers(parts, group_count(messages.sparkSession)).groupBy("id").agg(
        F.max(F.struct(-F.col("level"), -F.col("written"), "writer")).alias("p"))
    replies = stored(parents.select("id", F.bitwise_not(F.col("p.writer.inverted")).alias("reply_to")), "replies")
    own = parts.where("level = 0").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("own"))
    starts = conversation_starts(replies)
    # A conversation is named after its smallest id, which need not be that of its first message.
    names = starts.groupBy("start").agg(F.min("id").alias("smallest")).select("start", F.least("start", "smallest").alias("conversation"))
    turns = one.select("id", "sent").join(replies, "id", "left").join(own, "id", "left").join(starts, "id", "left")
    turns = turns.withColumn("start", F.coalesce("start", "id")).join(names, "start", "left")
    return turns.select(F.coalesce("conversation", "id").alias("conversation"), "id", "sent", "reply_to",
                        F.coalesce(F.array_join("own.text", "\n\n"), F.lit("")).alias("text"))
