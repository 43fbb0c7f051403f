"""Conversations rebuilt from quoting messages.

Messages quote earlier ones with ``>`` before each line, nested quotes with
more of them.  Quoted lines and sentences are matched with those that messages
wrote themselves; the message that is quoted most is the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.storage import computed_once, stored

# Turns of a conversation that are searched together.
BLOCK = 1024
QUOTE = "^\\s*>[>\\s]*"
# A line quoted at level 2 or deeper.
NESTED = "(?m)^[^\\S\\n]*>[^\\S\\n]*>"


def _normal(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, QUOTE, ""), "\\s+", " ")))


def message_passages(messages: DataFrame) -> DataFrame:
    """Lines and sentences: ``conv_id``, ``turn``, ``level`` of quotation (0: the
    message's own) and ``hash`` of the normalised text; blank ones left out.

    Sentences are taken from lines of one level joined together, so they stay
    the same when a quotation is wrapped at another width.
    """
    lines = computed_once(messages.select("conv_id", "turn", "text"), "lines", F.split("text", "\n")).drop("text")
    lines = computed_once(lines, "parts", F.transform("lines", lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 0), "[^>]", "")).alias("level"),
        _normal(line).alias("text")))).drop("lines")
    # Every passage begins with its level; another level or a blank line ends it.
    lines = computed_once(lines, "passages", F.expr("""split(array_join(transform(parts, (p, i) -> concat(
        CASE WHEN i = 0 OR p.level <> parts[i - 1].level OR parts[i - 1].text = ''
             THEN concat('\n', p.level, ' ') ELSE ' ' END, p.text)), ''), '\n')"""))
    sentences = """flatten(transform(filter(passages, p -> p <> ''), p -> transform(
        split(substring(p, instr(p, ' ') + 1), '(?<=[.!?]) +'),
        s -> struct(cast(substring_index(p, ' ', 1) AS int) AS level, trim(s) AS text))))"""
    return (lines.select("conv_id", "turn", F.expr(f"inline(array_distinct(concat(parts, {sentences})))"))
            .where("text <> ''").select("conv_id", "turn", "level", F.xxhash64("text").alias("hash")))


def link_replies(messages: DataFrame) -> DataFrame:
    """The turn each quoting message replies to: ``conv_id``, ``turn``, ``parent``.

    A line or sentence quoted at level 1 votes for the latest earlier turn of
    its conversation that wrote it; most votes win, then the later turn.
    Where that gives no parent, deeper quotes vote for the latest turn that
    quoted them one level less deeply, and else for the one that wrote them.
    """
    messages = messages.where("conv_id IS NOT NULL AND turn IS NOT NULL")
    links = stored(_most_quoted(message_passages(messages).where("level < 2")
                                .withColumn("wrote", F.col("level") == 0)), "replies")
    nested = messages.where(F.col("text").rlike(NESTED)).select("conv_id", "turn").distinct()
    for one_less in (True, False):
        left = stored(nested.join(links, ["conv_id", "turn"], "left_anti"), "unlinked")
        if left.isEmpty():
            break
        passages = message_passages(messages.join(left.select("conv_id").distinct(), "conv_id", "left_semi"))
        quotes = (passages.where("level > 1").join(left, ["conv_id", "turn"], "left_semi")
                  .withColumn("level", F.col("level") - 1 if one_less else F.lit(0)))
        sources = passages.where("level > 0" if one_less else "level = 0")
        both = sources.withColumn("wrote", F.lit(True)).unionByName(quotes.withColumn("wrote", F.lit(False)))
        links = stored(links.union(_most_quoted(both.withColumn("hash", F.xxhash64("hash", "level")))), "replies")
    return links


def _most_quoted(passages: DataFrame) -> DataFrame:
    """For each turn that quotes, the earlier turn that wrote most of it."""
    lines = stored(
        passages.groupBy("conv_id", "hash", "turn")
        .agg(F.max(F.when(F.col("wrote"), F.col("turn"))).alias("written"),
             F.max(~F.col("wrote")).alias("quoted"))
        .withColumn("block", F.floor(F.col("turn") / BLOCK)), "message-lines")
    # The latest writer before a turn lies in the turn's block or ends an
    # earlier one, so a line that a long conversation repeats is never
    # gathered in one place.
    earlier = Window.partitionBy("conv_id", "hash", "block").orderBy("turn").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("conv_id", "hash", "block").agg(F.max("written").alias("last"))
              .withColumn("before", F.max("last").over(
                  Window.partitionBy("conv_id", "hash").orderBy("block")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .where("before IS NOT NULL").drop("last"))
    votes = (lines.withColumn("parent", F.max("written").over(earlier)).where("quoted")
             .join(blocks, ["conv_id", "hash", "block"], "left")
             .withColumn("parent", F.coalesce("parent", "before")).where("parent IS NOT NULL"))
    return (votes.groupBy("conv_id", "turn", "parent").agg(F.count("*").alias("votes"))
            .groupBy("conv_id", "turn").agg(F.max(F.struct("votes", "parent")).alias("best"))
            .select("conv_id", "turn", "best.parent"))


def _depths(links: DataFrame) -> DataFrame:
    """How many replies lie between each linked turn and its thread's start.

    Every round doubles the distance that is known, so the number of rounds
    is the logarithm of the longest thread.
    """
    jumps = stored(links.select("conv_id", "turn", F.col("parent").alias("root"),
                                F.lit(1).cast("long").alias("depth")), "threads")
    while True:
        on = jumps.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"),
                          F.col("depth").alias("more"))
        further = jumps.join(on, ["conv_id", "root"], "left")
        if further.where("next IS NOT NULL").isEmpty():
            return jumps
        jumps = stored(further.select("conv_id", "turn", F.coalesce("next", "root").alias("root"),
                                      (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
                       "threads")


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, each with its place in its thread.

    Quoted lines go only where a message quotes an earlier one; elsewhere a
    line that begins with ``>``, such as a prompt in code, is text like any other.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns
    ``conv_id``, ``turn``, ``role``, ``text``, ``parent`` (the turn replied
    to, null if none is quoted), ``thread`` (the turn that began the thread)
    and ``depth``; sorting by conversation, thread, depth and turn puts every
    reply after what it replies to.  A null text stays null; rows with a null
    conversation or turn reply to nothing; repeated rows stay.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    links = link_replies(messages)
    threads = _depths(links).join(links, ["conv_id", "turn"])
    own = F.expr(f"array_join(filter(split(text, '\\n'), l -> NOT l RLIKE '^\\\\s*>'), '\\n')")
    return (messages.join(threads, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role",
                    F.trim(F.when(F.col("parent").isNotNull(), own).otherwise(F.col("text"))).alias("text"), "parent",
                    F.coalesce("root", "turn").alias("thread"),
                    F.coalesce("depth", F.lit(0)).alias("depth")))
