"""Conversations from messages that quote each other, as in mail and forums.

Quoted lines start with ``>``, once for each level. What a message quotes at
the first level is looked up among earlier messages, as a whole and then line
by line; the message that wrote most of the quote is the one replied to. Where
several wrote the same, the next level tells which of them is meant: it is what
that message quoted itself.
Following the replies gives conversations, and the quotes are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.config import shared_root

COMMON = 200  # lines with more writers are looked up by the set of such lines in a message; the links are the same


def _lines(text: Column) -> Column:
    """(level, body) of each line."""

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, r"^((?:> ?)*)", 1)
        return F.struct(
            F.length(F.replace(marks, F.lit(" "), F.lit(""))).alias("level"),
            F.substring(line, F.length(marks) + 1, F.length(line)).alias("body"),
        )

    return F.transform(F.split(text, "\n"), parsed)


def _last_writers(passages: DataFrame) -> DataFrame:
    """Quoted passages with ``writer``, the latest earlier message that wrote the same passage.

    ``passages`` has ``code``, ``at`` and ``level``. They are
    sorted by code and message over all tasks, so a passage that very many
    messages share spreads over several; each task then needs only the last
    writer before its first row, from a table of one row per task and passage.
    """
    tasks = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = passages.repartitionByRange(tasks, "code", "at").withColumn("task", F.spark_partition_id()).checkpoint()
    wrote = F.when(F.col("level") == 0, F.col("at"))
    tails = ranked.groupBy("code", "task").agg(F.max(wrote).alias("last"))
    earlier_tasks = Window.partitionBy("code").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select("code", "task", F.max("last").over(earlier_tasks).alias("carried")).where("carried is not null")
    before = Window.partitionBy("task", "code").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = ranked.withColumn("near", F.max(wrote).over(before)).where("level = 1")
    return (
        found.join(carried, ["code", "task"], "left")
        .withColumn("writer", F.coalesce("near", "carried"))
        .where("writer is not null")
    )


def _passages(messages: DataFrame) -> DataFrame:
    """What each message writes (``level`` 0) and quotes (1).

    ``lines`` has the code and length of each line and ``whole`` the code of
    all of them; ``below`` is the code of what stands one level deeper, if
    anything does.
    """
    plain = F.transform(
        _lines(F.col("text")),
        lambda line: F.struct(line["level"].alias("level"), F.regexp_replace(F.lower(line["body"]), r"[^\p{L}\p{N}]+", "").alias("body")),
    )
    rows = messages.where("message_id is not null").select(F.col("message_id").alias("at"), F.filter(plain, lambda line: line["body"] != "").alias("rows"))

    def at_level(n: int) -> Column:
        return F.transform(F.filter("rows", lambda line: line["level"] == n), lambda line: line["body"])

    code = lambda lines: F.when(F.size(lines) > 0, F.xxhash64(F.array_join(lines, "")))
    coded = F.transform("lines", lambda line: F.struct(F.xxhash64(line).alias("code"), F.length(line).alias("length")))
    parts = F.array(*(F.struct(F.lit(n).alias("level"), F.col("texts")[n].alias("lines"), code(F.col("texts")[n + 1]).alias("below")) for n in (0, 1)))
    return (
        rows.select("at", F.array(*map(at_level, range(3))).alias("texts"))
        .select("at", F.inline(parts))
        .where("size(lines) > 0")
        .select("at", "level", code(F.col("lines")).alias("whole"), "below", coded.alias("lines"))
    )


def _with_below(code: Column) -> Column:
    """A row for a passage, and one for the passage together with what stands below it."""
    both = F.when(F.col("below").isNotNull(), F.struct(F.xxhash64(code, "below").alias("code"), F.lit(True).alias("deep")))
    return F.inline(F.array_compact(F.array(F.struct(code.alias("code"), F.lit(False).alias("deep")), both)))


def _common_writers(quoted: DataFrame, wrote: DataFrame, below: DataFrame) -> DataFrame:
    """(at, writer): for each set of common lines that overlaps with a quote, the latest earlier message with just this set.

    Messages with the same set match a quote equally well as long as they
    wrote none of its rarer lines, so the latest stands for all, and the latest
    with the right quote of its own for those. Only sets are paired with each
    other, not messages.
    """

    def sets(rows: DataFrame, level: int) -> DataFrame:
        found = rows.groupBy("at").agg(F.sort_array(F.collect_set("code")).alias("codes"))
        return found.select("at", F.xxhash64("codes").alias("set"), "codes").join(below.where(F.col("level") == level).drop("level"), "at").checkpoint()

    asking, written = sets(quoted, 1), sets(wrote.withColumnRenamed("writer", "at"), 0)
    asked_sets, written_sets = (x.select("set", "codes").distinct().select("set", F.explode("codes").alias("code")) for x in (asking, written))
    pairs = asked_sets.join(written_sets.withColumnRenamed("set", "match"), "code").select("set", "match").distinct()
    asked = asking.join(pairs, "set").select("at", F.lit(1).alias("level"), _with_below(F.col("match")))
    return _last_writers(asked.unionByName(written.select("at", F.lit(0).alias("level"), _with_below(F.col("set"))))).select("at", "writer")


def link_replies(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``reply_to`` for each message that quotes an earlier one.

    Later messages have larger ids. Passages are compared in lower case,
    without punctuation and blanks. A message that says just what is quoted
    wins. Else all quoted lines that a message wrote are counted, and the one
    with most characters wins. Of several that match equally, one that itself
    quotes what is quoted at the second level goes first, then the latest.
    """
    passages = _passages(messages).checkpoint()
    whole = _last_writers(passages.select("at", "level", _with_below(F.col("whole"))))
    whole = whole.groupBy("at").agg(F.max(F.struct("deep", "writer"))["writer"].alias("writer")).checkpoint()
    below = passages.groupBy("at", "level").agg(F.max("below").alias("below"))
    lines = passages.select("at", "level", F.explode("lines").alias("line")).select("at", "level", "line.*")
    quoted = lines.where("level = 1").join(whole, "at", "left_anti").groupBy("at", "code").agg(F.sum("length").alias("length")).checkpoint()
    links = whole.select(F.col("at").alias("message_id"), F.col("writer").alias("reply_to"))
    if quoted.isEmpty():
        return links
    wrote = lines.where("level = 0").select("code", F.col("at").alias("writer")).distinct()
    wrote = wrote.join(quoted.select("code").distinct(), "code", "left_semi").checkpoint()
    common = wrote.groupBy("code").count().where(F.col("count") > COMMON).select("code").checkpoint()
    candidates = quoted.join(common, "code", "left_anti").join(wrote, "code").where("writer < at").select("at", "writer")
    if not common.isEmpty():
        often_quoted, often_written = (rows.join(common, "code", "left_semi") for rows in (quoted, wrote))
        candidates = candidates.unionByName(_common_writers(often_quoted, often_written, below))
    votes = candidates.distinct().join(quoted, "at").join(wrote, ["writer", "code"]).groupBy("at", "writer").agg(F.sum("length").alias("length"))
    asked = below.where("level = 1").select("at", F.col("below").alias("asked"))
    own = below.where("level = 0").select(F.col("at").alias("writer"), F.col("below").alias("own"))
    deep = F.coalesce(F.col("asked") == F.col("own"), F.lit(False)).alias("deep")
    best = votes.join(asked, "at").join(own, "writer").groupBy("at").agg(F.max(F.struct("length", deep, "writer"))["writer"].alias("reply_to"))
    return links.unionByName(best.select(F.col("at").alias("message_id"), "reply_to"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: ``conversation_id``, ``turn``, ``message_id``, ``reply_to``, ``text``.

    ``messages`` has ``message_id`` (long) and ``text``. A conversation is
    named by its first message; ``turn`` (long) counts the replies that lead
    to a message, so sorting by it gives reply order. ``text`` keeps only
    what the message itself says. Messages that quote nothing known start a
    conversation. Messages without an id are left out, since nothing can
    refer to them; a null text stays null. Of rows with the same id and
    text one stays; other columns are ignored.
    """
    shared_root(messages.sparkSession)
    links = link_replies(messages)
    # each round doubles the number of replies that have been followed
    reached = links.select("message_id", "reply_to", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("turn")).checkpoint()
    while True:
        above = reached.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("turn").alias("more"))
        step = reached.join(above, "top", "left").select(
            "message_id",
            "reply_to",
            F.coalesce("next", "top").alias("top"),
            (F.col("turn") + F.coalesce("more", F.lit(0))).alias("turn"),
            F.col("next").isNotNull().alias("moved"),
        ).checkpoint()
        reached = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    own = F.filter(_lines(F.col("text")), lambda line: line["level"] == 0)
    said = F.rtrim(F.array_join(F.transform(own, lambda line: line["body"]), "\n"))
    rows = messages.where("message_id is not null").select("message_id", said.alias("text")).distinct()
    return rows.join(reached, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        "message_id",
        "reply_to",
        "text",
    )
