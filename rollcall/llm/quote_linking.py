"""Conversations rebuilt from messages that quote what they answer.

Quoted lines start with one ``>`` for each level. The lines quoted once are what
the answered message said itself. Hashes stand for the lines. Equal sets of quoted
lines are looked up once: the rarest line of a set leads to the messages that may
have all of its lines, and each reply answers the latest of these before it. The
chains of replies then give every message its conversation and its turn, without
the quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.text import strip
from rollcall.llm.tables import read_table, saved


# The marks before a quoted line, one for each level.
_MARKS = r"(?U)^(?:>\s*)+"


def _own_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: ~line.startswith(">"))


def _lines(text: Column, scope: Sequence[str], older_quotes: bool) -> tuple[Column, Column]:
    """Hashes of what a message says, and of what it expects the answered one to say.

    A line counts with its level, so equal lines differ if one is the author's own
    and the other a quote. In the answered message, each quote stood one level higher.
    """
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", "")).alias("level"),
            strip(F.regexp_replace(line, _MARKS, "")).alias("line"),
        ),
    )
    said = F.filter(lines, lambda x: (x.level == 0) | F.lit(older_quotes))
    quoted = F.filter(lines, lambda x: (x.line != "") & ((x.level == 1) | (F.lit(older_quotes) & (x.level > 1))))
    return _hashes(said, scope, 0), _hashes(quoted, scope, 1)


def _hashes(lines: Column, scope: Sequence[str], levels_up: int) -> Column:
    """Different for equal lines of different scopes or levels."""
    return F.array_sort(F.array_distinct(F.transform(lines, lambda x: F.xxhash64(*scope, x.level - levels_up, x.line))))


def _latest_with_all(said: DataFrame, asked: DataFrame) -> DataFrame:
    """(id, found) for every asked set of lines: the latest message with that set before the asked time, or NULL.

    The messages of a day are gone through in order. What was said before that day
    comes from a table of the last message of each day, so that a set that very
    many messages have is spread over their days.
    """
    both = said.withColumns({"id": F.lit(None), "turn": F.lit(1), "said": F.col("at")}).unionByName(
        # a message may not answer itself
        asked.withColumns({"turn": F.lit(0), "said": F.lit(None).cast(said.schema["at"].dataType)})
    )
    both = both.withColumn("day", F.to_date("at.time"))
    earlier_days = Window.partitionBy("set").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = saved(
        both.groupBy("set", "day").agg(F.max("said").alias("last")).withColumn("before", F.max("last").over(earlier_days)).drop("last"),
        "days",
    )
    so_far = Window.partitionBy("set", "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    same = (F.col("asked.set") == F.col("days.set")) & F.col("asked.day").eqNullSafe(F.col("days.day"))
    return (
        both.withColumn("today", F.max("said").over(so_far))
        .where("id is not null")
        .alias("asked")
        .join(days.alias("days"), same)
        .select("asked.id", F.coalesce("today", "before").alias("found"))
    )


def _answered(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """(id, parent): the latest earlier message that has all lines which a reply quotes."""
    quoting = replies.where(F.size("quoted") > 0).withColumn("set", F.xxhash64("quoted"))
    sets = saved(quoting.select("set", "quoted").dropDuplicates(["set"]), "sets")
    wanted = saved(sets.select("set", F.explode("quoted").alias("line")), "wanted")
    said = messages.select("id", F.explode("said").alias("line")).join(wanted.select("line").distinct(), "line", "left_semi")
    said = saved(said, "said")
    uses = said.groupBy("line").agg(F.count(F.lit(1)).alias("uses"))
    rarest = wanted.join(uses, "line", "left").groupBy("set").agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "line")).alias("rarest"))
    keys = saved(sets.join(rarest.where("rarest.uses > 0"), "set").select("set", "quoted", "rarest.line"), "keys")
    holders = said.join(keys.select("line").distinct(), "line", "left_semi").join(messages.select("id", "at", F.col("said").alias("all")), "id")
    has_all = F.size(F.array_except("quoted", "all")) == 0
    found = saved(holders.join(keys, "line").where(has_all).select("set", "at"), "found")
    answers = _latest_with_all(found, quoting.select("set", "id", "at"))
    return answers.where("found is not null").select("id", F.col("found.id").alias("parent"))


def link_quotes(
    messages: DataFrame,
    id_col: str = "message_id",
    text_col: str = "text",
    time_col: str = "sent_at",
    scope: Sequence[str] = ("mailbox",),
    keep: Sequence[str] = (),
    older_quotes: bool = False,
) -> DataFrame:
    """(message_id, conversation_id, turn, reply_to, text) and the columns ``keep`` for every message.

    ``reply_to`` is the latest earlier message with equal ``scope`` columns whose
    own lines include every line that this one quotes once; times that are equal
    go by id. The conversation is named by the id of its first message, and
    ``turn`` is the number of replies between that one and this. ``text`` has the
    author's own lines. Lines are compared by 64-bit hashes, without outer white
    space.

    With ``older_quotes``, lines that are quoted more than once count as well: the
    answered message must have quoted them itself. This tells short answers apart
    that are equal, such as "ok" in two exchanges of one mailbox. Where no message
    did, the lines that are quoted once decide alone.

    A message that quotes nothing known starts a conversation. A null text
    counts as empty, and rows without an id stand alone. Rows that share an id
    are all returned; the earliest of them decides what the message answers.
    """
    said, quoted = _lines(F.col(text_col), scope, older_quotes)
    once = _lines(F.col(text_col), scope, older_quotes=False)[1]
    at = F.struct(F.col(time_col).alias("time"), F.col(id_col).alias("id"))
    row = F.struct(at.alias("at"), said.alias("said"), quoted.alias("quoted"), once.alias("once"))
    known = messages.where(F.col(id_col).isNotNull())
    parsed = saved(known.groupBy(F.col(id_col).alias("id")).agg(F.min(row).alias("row")).select("id", "row.*"), "messages")
    parents = saved(_answered(parsed, parsed), "parents")
    if older_quotes:
        rest = parsed.join(parents, "id", "left_anti").select("id", "at", F.col("once").alias("quoted"))
        parents = parents.union(saved(_answered(parsed, rest), "parents"))

    # each round doubles the replies that an open row looks back over; closed ones have reached the first message
    rows = parents.select("id", F.col("parent").alias("top"), F.lit(1).alias("turn"))
    closed = rows.limit(0)
    while not rows.isEmpty():
        further = rows.union(closed).select(F.col("id").alias("top"), F.col("top").alias("higher"), F.col("turn").alias("more"))
        looked = saved(rows.join(further, "top", "left"), "chains")
        closed = closed.union(looked.where("higher is null").select("id", "top", "turn"))
        rows = looked.where("higher is not null").select("id", F.col("higher").alias("top"), (F.col("turn") + F.col("more")).alias("turn"))
    threads = saved(parents.join(closed, "id"), "threads")
    message = messages.select(F.struct(*messages.columns).alias("message"))
    return message.join(threads, F.col(f"message.{id_col}") == F.col("id"), "left").select(
        F.col(f"message.{id_col}").alias("message_id"),
        F.coalesce("top", f"message.{id_col}").alias("conversation_id"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.col("parent").alias("reply_to"),
        strip(F.array_join(_own_lines(F.col(f"message.{text_col}")), "\n")).alias("text"),
        *[F.col(f"message.{c}").alias(c) for c in keep],
    )


def mail_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the mailboxes with its conversation, its turn in it and its own text."""
    found = link_quotes(read_table(spark, folder, "messages"), keep=["sender"])
    return found.select("conversation_id", "turn", "message_id", "reply_to", "sender", F.col("text").alias("own_text"))
