"""Reply trees as training conversations: the best branches of each tree, in a marked-up text.

Paths from root to leaf come from self-joins that double their reach each time, so a thread of a
thousand replies takes ten of them. Only the branches that rank best are then written out, one row
a message.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Control strings of common chat templates inside
roles and texts get a backslash after their first character, and one more if they have some, so
they can neither end a turn nor be lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkharvest.llm.session import prepare
from linkharvest.session import cut_lineage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: what follows the first character of <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` paths from root to leaf with the highest mean ``score`` of each tree.

    ``messages`` has ``id`` (unique), ``parent`` and ``score``. Returns ``root, leaf, id, back``, a
    row for each message of each path, ``back`` counting from 0 at the leaf. Ties go to the longer
    path, then the smaller leaf. A message whose parent is null or missing is a root; a null score
    counts as 0; messages that reply to each other in a ring have no root and are left out.
    """
    spark = messages.sparkSession
    nodes = messages.select("id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("sum"))
    known = nodes.select(F.col("id").alias("parent"), F.col("id").alias("up"))
    jump = nodes.join(known, "parent", "left").select("id", "up", F.col("id").alias("top"), "sum", F.lit(1).cast("long").alias("n"))
    jumps = [cut_lineage(jump, spark, "reply_jumps")]
    limit = jumps[0].count().bit_length() + 1
    while len(jumps) <= limit and not jumps[-1].where("up is not null").isEmpty():
        far = jumps[-1].select(
            F.col("id").alias("up"), F.col("up").alias("up2"), F.col("top").alias("top2"), F.col("sum").alias("sum2"), F.col("n").alias("n2")
        )
        jump = jumps[-1].join(far, "up", "left").select(
            "id", F.col("up2").alias("up"), F.coalesce("top2", "top").alias("top"),
            (F.col("sum") + F.coalesce("sum2", F.lit(0.0))).alias("sum"), (F.col("n") + F.coalesce("n2", F.lit(0))).alias("n"),
        )
        jumps.append(cut_lineage(jump, spark, "reply_jumps"))
    leaves = jumps[-1].where("up is null").join(jumps[0].select(F.col("up").alias("id")), "id", "left_anti")
    rank = F.row_number().over(Window.partitionBy("top").orderBy((-F.col("sum") / F.col("n")), -F.col("n"), "id"))
    leaves = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
    paths = leaves.select(F.col("top").alias("root"), F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("back"))
    for k in range(len(jumps) - 2, -1, -1):
        step = jumps[k].where("up is not null").select("id", "up")
        further = paths.join(step, "id").select("root", "leaf", F.col("up").alias("id"), (F.col("back") + 2**k).alias("back"))
        paths = cut_lineage(paths.unionByName(further), spark, "reply_paths")
    return paths


def format_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``root, leaf, formatted, loss``: each of the :func:`best_branches` as one text.

    ``messages`` also has ``role`` and ``text``; null counts as empty. ``loss`` lists where the
    texts of role ``assistant`` lie in ``formatted``: ``start`` (from 1) and ``length`` in characters.
    """
    prepare(messages.sparkSession)
    content = messages.select("id", "role", escape(F.coalesce("role", F.lit(""))).alias("marked"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = best_branches(messages, branches).join(content, "id")
    turns = turns.withColumn("turn", F.concat(F.lit(TURN), "marked", F.lit(TEXT), "text", F.lit(END)))
    order = Window.partitionBy("leaf").orderBy(F.desc("back"))
    end = F.sum(F.length("turn")).over(order)
    size = F.length("text")
    span = F.when(F.col("role") == "assistant", F.struct((end - len(END) - size + 1).cast("int").alias("start"), size.alias("length")))
    turns = turns.withColumn("span", span)
    rows = F.array_sort(F.collect_list(F.struct((-F.col("back")).alias("at"), "turn", "span")))
    return turns.groupBy("root", "leaf").agg(rows.alias("turns")).select(
        "root", "leaf", F.array_join("turns.turn", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``role, text``."""
    parts = F.split(formatted, r"<\|end\|>")
    turns = F.slice(parts, 1, F.size(parts) - 1)

    def read(turn: Column) -> Column:
        both = F.split(F.substring(turn, len(TURN) + 1, 2**31 - 1), r"<\|text\|>")
        return F.struct(unescape(both[0]).alias("role"), unescape(both[1]).alias("text"))

    return F.transform(turns, read)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss, lambda s: unescape(formatted.substr(s["start"], s["length"]))), "")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Each conversation (``conv_id, turn, role, text``) as a tree with one branch: every row
    answers the row before it. Rows of one turn follow each other by role and text, null turns
    come first, and rows without a ``conv_id`` form one conversation."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("n"))
    name = lambda n: F.struct(F.col("conv_id"), n.alias("n"))
    return rows.select(name(F.col("n")).alias("id"), F.when(F.col("n") > 1, name(F.col("n") - 1)).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats every conversation and reports what its formatted text holds when read back: the
    number of turns, a hash of roles and texts, length and hash of the text under the loss mask."""
    threads = format_threads(thread_messages(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return threads.withColumns({"turns": read_turns(F.col("formatted")), "lost": read_loss(F.col("formatted"), F.col("loss"))}).select(
        F.col("root.conv_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("lost").cast("long").alias("loss_chars"), F.sha2(F.col("lost").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
