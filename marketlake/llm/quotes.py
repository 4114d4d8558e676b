"""Conversations rebuilt from the quotations in their messages.

Replies repeat earlier messages behind ``>`` marks, one more mark for each level.
The lines of a level, and each of its unbroken paragraphs, are normalised, hashed
and joined to the latest earlier message that holds the same text as a whole or as a
paragraph, so replies that quote a part or answer in between find their original.
The nearest level that is found names the message replied to, by its longest
known text, and following these links leads to the conversation's first message.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlake.session import materialize

MARKS = r"^(?:[ \t]*>)+[ \t]?"
SLICES = 512     # stretches of time that one passage's messages are searched in


def _normalised(text: Column) -> Column:
    """Lower-case text with single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _passages(text: Column) -> Column:
    """Hash and size of a text and of its paragraphs, each once; those without words have none."""
    parts = F.array_distinct(F.transform(F.concat(F.array(text), F.split(text, r"\n\s*\n")), lambda part: _normalised(part)))
    return F.transform(F.filter(parts, lambda part: part != ""), lambda part: F.struct(
        F.sha2(part, 256).alias("hash"), F.length(part).alias("size")))


def parse(messages: DataFrame, id_column: str, text_column: str, sent_column: str) -> DataFrame:
    """Columns id, sent, body (text without quotes), own (hashes of the body and its paragraphs) and quoted.

    quoted lists level, hash and size of each quoted passage and paragraph.  A paragraph
    ends at an empty line, and where lines of another level stand between.
    """
    lines = F.transform(F.split(F.coalesce(text_column, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("text")))
    # a line of another level counts as an empty one, which parts the paragraphs around it
    of_level = lambda level: F.array_join(F.transform("lines", lambda x: F.when(x["level"] == level, x["text"]).otherwise("")), "\n")
    levels = F.array_sort(F.array_distinct(F.transform("lines", lambda x: x["level"])))
    body = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["text"]), "\n")
    parsed = (messages.select(F.col(id_column).alias("id"), F.col(sent_column).cast("long").alias("sent"), lines.alias("lines"))
              .select("id", "sent", "lines", levels.alias("levels")))
    return parsed.select(
        "id", "sent", F.regexp_replace(body, r"^\s+|\s+$", "").alias("body"),
        F.transform(_passages(of_level(F.lit(0))), lambda p: p["hash"]).alias("own"),
        F.flatten(F.transform(F.filter("levels", lambda level: level > 0), lambda level: F.transform(
            _passages(of_level(level)), lambda p: F.struct(level.alias("level"), p["hash"].alias("hash"), p["size"].alias("size")))))
        .alias("quoted"))


def latest_earlier(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """quotes with ``origin``: the latest message before each that has the quoted text.

    A passage that very many messages hold is searched in slices of time, each in
    a task of its own; what a slice lacks, the last message of the slices before has.
    """
    events = quotes.select("hash", "sent", "id", "level", "size", F.lit(None).cast("long").alias("origin")).unionByName(
        originals.select("hash", "sent", "id", F.lit(None).cast("int").alias("level"),
                         F.lit(None).cast("int").alias("size"), F.col("id").alias("origin")))
    span = originals.agg(F.min("sent").alias("low"), F.max("sent").alias("high"))
    events = materialize(events.join(F.broadcast(span)).select(
        *events.columns, F.floor((F.col("sent") - F.col("low")) * SLICES / (F.col("high") - F.col("low") + 1)).alias("slice")),
        "passages")
    order = Window.partitionBy("hash", "slice").orderBy("sent", F.col("level").isNull(), "id")
    found = F.last("origin", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    last = events.where("origin IS NOT NULL").groupBy("hash", "slice").agg(F.max_by("origin", F.struct("sent", "id")).alias("last"))
    slices = events.select("hash", "slice").distinct().join(last, ["hash", "slice"], "left")
    before = Window.partitionBy("hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("hash", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return (events.withColumn("near", found).where("level IS NOT NULL").join(carried, ["hash", "slice"])
            .select("id", "level", "size", F.coalesce("near", "carried").alias("origin")).where("origin IS NOT NULL"))


def link_conversations(messages: DataFrame, id_column: str = "id", text_column: str = "text",
                       sent_column: str = "sent") -> DataFrame:
    """One row per message: id, conversation_id, reply_to, depth, sent and body.

    conversation_id is the id of the first message, depth the number of replies
    up to it; ordered by depth and sent, a conversation reads in reply order.
    Messages that quote nothing known begin conversations.  ids are whole numbers
    and sent is a number or time that orders messages.  Rows with a null id or
    time neither quote nor are quoted; repeated rows are returned as often as
    they occur, and of different messages with one id the earliest is linked.
    Null texts are empty.
    """
    parsed = materialize(parse(messages, id_column, text_column, sent_column), "messages")
    known = (parsed.where("id IS NOT NULL AND sent IS NOT NULL").groupBy("id")
             .agg(F.min(F.struct("sent", "own", "quoted")).alias("first")).select("id", "first.*"))
    quotes = known.select("id", "sent", F.explode("quoted").alias("q")).select("id", "sent", "q.*")
    originals = known.select("id", "sent", F.explode("own").alias("hash"))
    # the nearest level first, then the longest text, then the latest message
    links = latest_earlier(quotes, originals).groupBy("id").agg(
        F.min_by("origin", F.struct("level", -F.col("size"), -F.col("origin"))).alias("reply_to"))
    up = materialize(known.select("id").join(links, "id", "left").select(
        "id", "reply_to", F.coalesce("reply_to", "id").alias("top"),
        F.col("reply_to").isNotNull().cast("long").alias("depth"), F.col("reply_to").isNotNull().alias("open")), "replies")
    while not up.where("open").isEmpty():   # each round doubles how far up a message sees; those at the top rest
        above = up.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        higher = up.where("open").join(above, "top").select(
            "id", "reply_to", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("open"))
        up = materialize(up.where("NOT open").unionByName(higher), "replies")
    return parsed.join(up, "id", "left").select(
        "id", F.coalesce("top", "id").alias("conversation_id"), "reply_to",
        F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "body")
