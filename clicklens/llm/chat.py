"""Reply trees as training conversations, in DataFrame operations only.

Every message knows the message it answers. Paths from the first message to each
last one are found by self-joins that double their reach each time. The paths of
a tree are ranked by the total score of their messages, and each chosen one
becomes one text.

A turn is written as ``<turn>role``, a line break, its text, ``</turn>`` and a
line break. Where a text itself holds ``<turn`` or ``</turn``, a backslash after
the ``<`` keeps it apart, one more than stood there before, so that reading the
text back restores it exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.common import cut_lineage

_OPEN, _CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    """Keep marks inside ``text`` apart from those of the template."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    plain = F.replace(unescape(role), F.lit("\\\\"), F.lit("\\\0"))
    return F.replace(F.replace(plain, F.lit("\\n"), F.lit("\n")), F.lit("\\\0"), F.lit("\\"))


def as_replies(conversations: DataFrame) -> DataFrame:
    """Conversations with numbered turns as trees without branches: each row
    answers the one before it. Rows of equal turn follow each other by role and
    text, rows without a turn come first, and repeated rows all stay."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("message", F.row_number().over(order).cast("long")).select(
        "conv_id", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("answers"), "role", "text", F.lit(0.0).alias("score")
    )


def _chosen_messages(replies: DataFrame, branches: int) -> DataFrame:
    """``conv_id``, ``branch``, ``message`` and ``place`` (1 is the root) of every
    message on a chosen path.

    Walks only know where they stand, so a message takes the same few bytes however
    deep it lies. The steps of doubling reach are kept and lead from each chosen leaf
    back to all messages before it."""
    nodes = replies.select("conv_id", "message", "answers", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("conv_id", F.col("message").alias("answers"), F.lit(True).alias("there"))
    walks = cut_lineage(
        nodes.join(parents, ["conv_id", "answers"], "left").select(
            "conv_id", "message", F.when(F.col("there"), F.col("answers")).alias("next"), "score", F.lit(1).cast("long").alias("place")
        )
    )
    leaves = nodes.select("conv_id", "message").join(
        nodes.select("conv_id", F.col("answers").alias("message")), ["conv_id", "message"], "left_anti"
    )
    ended, walking = walks.where("next is null"), walks.where("next is not null")
    steps = []
    while not walking.isEmpty():
        steps.append(walking.select("conv_id", "message", "next"))
        ahead = ended.unionByName(walking).select(
            "conv_id", F.col("message").alias("next"), F.col("next").alias("beyond"), F.col("score").alias("more"), F.col("place").alias("before")
        )
        further = cut_lineage(
            walking.join(ahead, ["conv_id", "next"]).select(
                "conv_id", "message", F.col("beyond").alias("next"), (F.col("score") + F.col("more")).alias("score"), (F.col("place") + F.col("before")).alias("place")
            )
        )
        arrived, walking = further.where("next is null"), further.where("next is not null")
        if arrived.isEmpty():
            break  # only circles are left
        ended = ended.unionByName(arrived)
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "message"))
    chosen = ended.join(leaves, ["conv_id", "message"]).withColumn("branch", rank).where(F.col("branch") <= branches)
    chosen = chosen.select("conv_id", "branch", "message", "place")
    for power, step in reversed(list(enumerate(steps))):
        here = F.struct("message", "place")
        there = F.struct(F.col("next").alias("message"), (F.col("place") - (1 << power)).alias("place"))
        chosen = (
            chosen.join(step, ["conv_id", "message"], "left")
            .select("conv_id", "branch", F.explode(F.when(F.col("next").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("at"))
            .select("conv_id", "branch", "at.message", "at.place")
        )
    return chosen


def reply_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every tree: ``conv_id``,
    ``branch`` (1 is the best; the smaller last message wins a tie) and ``path``,
    an array of messages.

    ``replies`` has ``conv_id``, ``message``, ``answers`` and ``score``; message
    numbers are unique in a tree. A message that answers none, or one that is
    missing, is a root. Messages that answer each other in a circle have no root
    and are left out."""
    turns = _chosen_messages(replies, branches).groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(F.struct("place", "message"))).alias("turns"))
    return turns.select("conv_id", "branch", F.col("turns.message").alias("path"))


def format_conversations(replies: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One row per chosen path: ``conv_id``, ``branch``, ``formatted`` and
    ``loss``, the spans (``start`` from 1, ``length``, in characters of
    ``formatted``) of the texts of ``learned_role``. Null roles and texts count
    as empty. Messages without a ``conv_id`` belong to no conversation and are
    left out."""
    turns = _chosen_messages(replies, branches).join(replies.select("conv_id", "message", "role", "text"), ["conv_id", "message"]).select(
        "conv_id", "branch", "place",
        F.concat(F.lit(_OPEN), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"),
    )
    size = F.length("head") + F.length("body") + len(_CLOSE)
    through = F.sum(size).over(Window.partitionBy("conv_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    pieces = turns.withColumn("start", through - len(_CLOSE) - F.length("body") + 1).select(
        "conv_id", "branch", F.struct("place", F.concat("head", "body", F.lit(_CLOSE)).alias("text"), "start", F.length("body").alias("length"), "learned").alias("turn")
    )
    ordered = pieces.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        "conv_id", "branch",
        F.array_join(F.transform("turns", lambda t: t.text), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.learned), lambda t: F.struct(t.start.alias("start"), t.length.alias("length"))).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    inner = F.substring(formatted, F.lit(len(_OPEN) + 1), F.length(formatted) - len(_OPEN) - len(_CLOSE))
    return F.transform(
        F.split(inner, _CLOSE + _OPEN, -1),
        lambda t: F.struct(
            _unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
            unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text"),
        ),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from it:
    turns, learned text (what the loss mask covers) and length."""
    found = format_conversations(as_replies(conversations)).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.array_join(
        F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s.start.cast("int"), s.length.cast("int")))), ""
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return found.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
