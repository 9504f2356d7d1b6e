r"""Format reply trees as conversations with a loss mask.

Messages reply to one another and form trees.  Self-joins that double their
reach each time link every message to its ancestors, so a thread of n messages
takes about log2(n) joins.  They give every root-to-leaf path its mean score;
the best paths of a conversation are chosen and each is formatted as one text::

    <turn user>
    What is Spark?</turn>
    <turn assistant>
    An engine.</turn>

A control string inside a text gets a backslash after its ``<`` (one more if it
has some already), so it never looks like markup and the text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursetrail.session import materialize

END = "</turn>\n"


def escape(text: Column) -> Column:
    """Mark control strings in a text; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def from_turns(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Messages in which every turn replies to the one before it.

    Rows with a null turn come last; equal turns are ordered by role and text,
    and repeated rows stay repeated.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    named = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return (
        named.withColumn("message", F.row_number().over(order).cast("bigint"))
        .withColumn("parent", F.when(F.col("message") > 1, F.col("message") - 1))
        .withColumn("score", F.lit(0.0)).drop("turn")
    )


def choose_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of every conversation.

    ``messages`` has conv_id, message, parent and score.  Returns conv_id, leaf,
    message and place (from 0, the root).  Paths rank by mean score (null: 0),
    then length, then the leaf's smaller id.  A reply to a message that isn't
    there starts a tree of its own; messages that reply to one another in a
    circle are in no path.  A repeated message id counts once.
    """
    nodes = materialize(
        messages.where("conv_id is not null and message is not null").groupBy("conv_id", "message")
        .agg(F.max(F.struct(F.coalesce("score", F.lit(0.0)).cast("double").alias("score"), "parent")).alias("m")).select("conv_id", "message", "m.*"), "chat-messages")
    known = nodes.select("conv_id", F.col("message").alias("parent"), F.lit(True).alias("known"))
    reach = materialize(
        nodes.join(known, ["conv_id", "parent"], "left")
        .select("conv_id", "message", F.when(F.col("known"), F.col("parent")).alias("above"), F.col("score").alias("total"), F.lit(1).cast("bigint").alias("length")), "chat-reach")
    # Messages that have reached their root take no further part, so short threads cost nothing in the passes for long ones.
    rooted, steps, count = reach.where("above is null"), [reach.where("above is not null")], nodes.count()
    while steps[-1].limit(1).count() and 1 << len(steps) - 1 <= count:
        further = rooted.unionByName(steps[-1]).select("conv_id", F.col("message").alias("above"), F.col("above").alias("next"), F.col("total").alias("more"), F.col("length").alias("longer"))
        reach = materialize(
            steps[-1].join(further, ["conv_id", "above"])
            .select("conv_id", "message", F.col("next").alias("above"), (F.col("total") + F.col("more")).alias("total"), (F.col("length") + F.col("longer")).alias("length")), "chat-reach")
        rooted = rooted.unionByName(reach.where("above is null"))
        steps.append(reach.where("above is not null"))
    answered = steps[0].select("conv_id", F.col("above").alias("message")).distinct()
    ranks = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "message")
    ends = (
        rooted.join(answered, ["conv_id", "message"], "left_anti")
        .withColumn("_rank", F.row_number().over(ranks)).where(F.col("_rank") <= branches)
        .select("conv_id", F.col("message").alias("leaf"), "message", (F.col("length") - 1).alias("place"))
    )
    paths = materialize(ends, "chat-paths")
    for k in reversed(range(len(steps))):
        jump = steps[k].select("conv_id", "message", "above")
        above = paths.join(jump, ["conv_id", "message"]).select("conv_id", "leaf", F.col("above").alias("message"), (F.col("place") - (1 << k)).alias("place"))
        paths = paths.unionByName(materialize(above, "chat-paths"))
    return paths


def format_conversations(messages: DataFrame, branches: int = 1, trained_role: str = "assistant") -> DataFrame:
    """One row per chosen path: conv_id, leaf, n_turns, formatted, loss_mask.

    ``messages`` has conv_id, message, parent, role, text and score; other
    columns are ignored.  ``loss_mask`` lists the spans (start, end, in
    characters) of the texts of ``trained_role``.  Null roles and texts are
    empty; messages with a null conversation or id are left out.
    """
    texts = messages.groupBy("conv_id", "message").agg(F.max_by(F.struct("role", "text"), F.struct(F.coalesce("score", F.lit(0.0)).cast("double"), "parent")).alias("m"))
    turns = choose_paths(messages, branches).join(texts.select("conv_id", "message", "m.*"), ["conv_id", "message"])
    head = F.concat(F.lit("<turn "), F.url_encode(F.coalesce("role", F.lit(""))), F.lit(">\n"))
    before = Window.partitionBy("conv_id", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        turns.withColumns({"_head": head, "_body": escape(F.col("text"))})
        .withColumn("_turn", F.concat("_head", "_body", F.lit(END)))
        .withColumn("_start", F.coalesce(F.sum(F.length("_turn")).over(before), F.lit(0)) + F.length("_head"))
        .withColumn("_span", F.when(F.col("role") == trained_role, F.struct(F.col("_start").alias("start"), (F.col("_start") + F.length("_body")).alias("end"))))
    )
    return (
        placed.groupBy("conv_id", "leaf")
        .agg(F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("place", "_turn"))).alias("_turns"), F.array_sort(F.collect_list("_span")).alias("loss_mask"))
        .select("conv_id", "leaf", "n_turns", F.array_join(F.col("_turns._turn"), "").alias("formatted"), "loss_mask")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        F.url_decode(F.substring(F.substring_index(part, ">\n", 1), 7, 1 << 30)).alias("role"),
        unescape(F.substr(part, F.length(F.substring_index(part, ">\n", 1)) + 3)).alias("text")))


def trained_text(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, restored and joined."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
