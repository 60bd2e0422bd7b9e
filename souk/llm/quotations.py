"""Conversations from messages that quote one another, as mail and forum archives hold them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import written

# A line that only says who wrote what follows.
ATTRIBUTION = r"(?m)^[^>\n]{0,200} wrote:[ \t]*\n(?=>)"
# The same within quotes, whose marks have no spaces.
QUOTED_ATTRIBUTION = r"(?m)^(>*+)[^>\n]{0,200} wrote:[ \t]*\n(?=\1>)"
# Neighbouring lines with equally many quote marks.
PASSAGE = r"(?m)^(>*+).*+(?:\n\1(?!>).*+)*+"
# A shorter piece that several different messages hold, such as a greeting, doesn't tell which one is quoted.
TELLING_LENGTH = 40


def own_text(text: Column) -> Column:
    """A message without its quoted lines and the lines that introduce them."""
    return F.trim(F.regexp_replace(F.regexp_replace(text, ATTRIBUTION, ""), r"(?m)^>.*(?:\n|\z)", ""))


def quoted_text(text: Column) -> Column:
    """What a message quotes, with one level of quote marks removed; deeper levels keep theirs."""
    lines = F.regexp_replace(text, r"(?m)^(?!>).*(?:\n|\z)", "")
    return F.regexp_replace(lines, r"(?m)^> ?", "")


def _passage_hash(text: Column) -> Column:
    """Hash of a passage regardless of case, white space and quote marks' spacing; NULL if nothing is left."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), ATTRIBUTION, ""), r"[\s>]+", " ")
    return F.when(F.trim(plain) != "", F.sha2(F.trim(plain), 256))


def _pieces(text: Column) -> Column:
    """``level, hash, length`` of each passage of a message, its paragraphs and its lines; level 0 is its own text."""
    marked = F.regexp_replace(F.regexp_replace(text, r"(?m)(?:^|\G)> ?", ">"), QUOTED_ATTRIBUTION, "")

    def parts(passage: Column) -> Column:
        body = F.regexp_replace(passage, "(?m)^>+", "")
        cut = F.flatten(F.transform(F.array(body), lambda b: F.concat(F.array(b), F.split(b, r"\n\s*\n"), F.split(b, "\n"))))
        plain = F.transform(cut, lambda c: F.trim(F.regexp_replace(F.lower(c), r"\s+", " ")))
        level = F.length(F.regexp_extract(passage, "^>*", 0)).alias("level")
        return F.transform(
            F.array_distinct(F.filter(plain, lambda c: c != "")),
            lambda c: F.struct(level, F.xxhash64(c).alias("hash"), F.length(c).alias("length")),
        )

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(marked, F.lit(PASSAGE), F.lit(0)), parts)))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Reply links and conversations of ``messages`` (``message_id, sent, author, text``).

    A reply is linked to the message that it quotes: first by the whole quoted
    passage with what that quotes in turn, else by its outermost level alone, else
    by the passages, paragraphs and lines that it quotes: the longest one of the
    outermost level that is known, first among those that only one text holds.
    Of equal originals the earliest counts, ties by smaller ``message_id``, and
    it must be sent before the reply. So each hash has one original, however
    common its text, and links form no circle.

    Returns one row per message: ``thread_id`` (the message that began it),
    ``depth`` (replies since then), ``message_id, parent_id, sent, author,
    quote_levels`` and ``text`` without quotes. Ordered by ``thread_id, depth,
    sent, message_id`` each conversation reads in reply order. A message that
    quotes nothing known begins its own; so does one with a NULL text or time.
    Rows with a NULL or repeated ``message_id`` are dropped but for the
    earliest one, as nothing could name them.
    """
    text, quoted = F.coalesce("text", F.lit("")), quoted_text(F.coalesce("text", F.lit("")))
    first = F.struct("sent", F.xxhash64("author", "text").alias("hash"), "author", "text")
    parsed = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min(first).alias("m"))
    parsed = written(
        parsed.select("message_id", "m.sent", "m.author", "m.text").select(
            "message_id",
            "sent",
            "author",
            own_text(text).alias("text"),
            F.length(F.regexp_extract(F.array_max(F.regexp_extract_all(text, F.lit(r"(?m)^((?:> ?)+)"))), "(.*)", 1)).alias("marks"),
            _passage_hash(text).alias("whole"),
            _passage_hash(own_text(text)).alias("own"),
            _passage_hash(quoted).alias("quotes_whole"),
            _passage_hash(own_text(quoted)).alias("quotes_own"),
            _pieces(text).alias("pieces"),
        ),
        "messages",
    )
    parents = _quoted_originals(parsed)
    links = written(parsed.select("message_id").join(parents, "message_id", "left"), "links")
    return parsed.join(links.join(_thread_starts(links), "message_id"), "message_id").select(
        "thread_id",
        "depth",
        "message_id",
        "parent_id",
        "sent",
        "author",
        F.coalesce(F.ceil(F.col("marks") / 2), F.lit(0)).cast("int").alias("quote_levels"),
        "text",
    )


def _quoted_originals(parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of the messages that quote an earlier one.

    Only hashes and ids are shuffled here, never texts.
    """

    def passages(whole: str, own: str) -> DataFrame:
        both = [F.struct(F.lit(n).alias("choice"), F.col(name).alias("hash")) for n, name in enumerate((whole, own))]
        rows = parsed.where("sent IS NOT NULL").select("message_id", "sent", F.inline(F.array(*both)))
        return rows.where("hash IS NOT NULL")

    originals = passages("whole", "own").groupBy("choice", "hash").agg(F.min(F.struct("sent", "message_id")).alias("first"))
    found = passages("quotes_whole", "quotes_own").join(originals, ["choice", "hash"]).where("first.sent < sent")
    found = written(found.groupBy("message_id").agg(F.min_by("first.message_id", "choice").alias("parent_id")), "quoted")
    return found.union(_partly_quoted(parsed.join(found, "message_id", "left_anti"), parsed))


def _partly_quoted(replies: DataFrame, parsed: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of the ``replies`` that quote a piece of an earlier message."""

    def pieces(rows: DataFrame, chosen: Callable[[Column], Column], *columns: str | Column) -> DataFrame:
        return rows.where("sent IS NOT NULL").select("message_id", "sent", *columns, F.inline(F.filter("pieces", chosen)))

    text = F.xxhash64("own")
    originals = (
        pieces(parsed, lambda p: p["level"] == 0, text.alias("own"))
        .groupBy("hash", "length")
        .agg(F.min(F.struct("sent", "message_id")).alias("first"), (F.min("own") == F.max("own")).alias("single"))
        .where(F.col("single") | (F.col("length") >= TELLING_LENGTH))
    )
    quoted = pieces(replies, lambda p: p["level"] > 0).withColumnRenamed("sent", "replied")
    found = quoted.join(originals, ["hash", "length"]).where("first.sent < replied")
    best = F.struct(-F.col("level"), "single", "length", "first")
    return found.groupBy("message_id").agg(F.max_by("first.message_id", best).alias("parent_id"))


def _thread_starts(links: DataFrame) -> DataFrame:
    """First message and depth of every message.

    Each round replaces a reply's ancestor by that one's own ancestor, which
    doubles the distance, so a thread of n replies takes about log2(n) rounds.
    A round holds only replies that have not met their thread's start and the
    ancestors that these still pass, so long threads cost the short ones nothing.
    """
    replies = links.where("parent_id IS NOT NULL").select("message_id", F.col("parent_id").alias("up"), F.lit(1).alias("depth"))
    parents = links.select(F.col("message_id").alias("up"), F.col("parent_id").isNull().alias("at_start"))
    steps = written(replies.join(parents, "up").withColumn("moved", F.lit(True)), "threads")
    found = links.where("parent_id IS NULL").select("message_id", F.col("message_id").alias("thread_id"), F.lit(0).alias("depth"))
    while True:
        found = found.union(steps.where("moved AND at_start").select("message_id", "up", "depth"))
        open_replies = steps.where("NOT at_start").select("message_id", "up", "depth")
        if open_replies.isEmpty():
            return found
        above = steps.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), "at_start")
        moved = open_replies.join(above, "up").select(
            "message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "at_start", F.lit(True).alias("moved")
        )
        passed = steps.where("at_start").join(open_replies.select(F.col("up").alias("message_id")), "message_id", "left_semi")
        steps = written(moved.unionByName(passed.withColumn("moved", F.lit(False))), "threads")
