"""Reply trees formatted as conversations, with DataFrame functions only.

Messages know the message they answer.  Iterated self-joins double how far up each join
reaches, so the paths from all leaves to their roots take as many joins as the logarithm of
the deepest one.  The best-scored branches of each tree become one text each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geoenrich.llm.blocks import stored

BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, so that a text can't hold the template's marks.

    ``<`` with any number of backslashes before ``|`` gets one more, which ``unescape`` takes
    away again.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Rows (tree, leaf, up, node): messages on the best branches, ``up`` steps above the leaf.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``.  A branch ranks by the mean
    score of its messages, then by the smaller leaf.
    """
    nodes = stored(messages.select("tree", "node", "parent", "score"), "chats")
    parents = nodes.select("tree", F.col("node").alias("parent"))
    # A message whose parent is missing begins a branch of its own.
    jump = nodes.where("parent is not null").join(parents, ["tree", "parent"]).select("tree", F.col("node").alias("low"), F.col("parent").alias("high"))
    jumps = []
    while True:
        jump = stored(jump, "chats")
        if jump.isEmpty():
            break
        jumps.append(jump)
        further = jump.select("tree", F.col("low").alias("high"), F.col("high").alias("top"))
        jump = jump.join(further, ["tree", "high"]).select("tree", "low", F.col("top").alias("high"))
    found = nodes.select("tree", "node")
    if jumps:
        found = found.join(jumps[0].select("tree", F.col("high").alias("node")), ["tree", "node"], "left_anti")
    found = found.select("tree", F.col("node").alias("leaf"), F.lit(0).alias("up"), "node")
    for i, jump in reversed(list(enumerate(jumps))):
        above = found.join(jump.withColumnRenamed("low", "node"), ["tree", "node"])
        found = stored(found.unionByName(above.select("tree", "leaf", (F.col("up") + (1 << i)).alias("up"), F.col("high").alias("node"))), "chats")
    means = found.join(nodes, ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
    ranked = means.withColumn("place", F.row_number().over(W.partitionBy("tree").orderBy(F.desc_nulls_last("mean"), "leaf")))
    return found.join(ranked.where(F.col("place") <= branches).select("tree", "leaf"), ["tree", "leaf"])


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Rows (tree, leaf, ``formatted``, ``loss``): one conversation per chosen branch.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (null for roots),
    ``role``, ``text`` and ``score``.  ``loss`` lists where the assistant's texts begin in
    ``formatted`` and how long they are, in characters.  Null texts and roles are empty.
    Repeated nodes repeat their branch's turn.  Other columns are ignored.
    """
    turns = messages.select(
        "tree", "node", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    rows = paths(messages, branches).join(turns, ["tree", "node"])
    head = F.concat(F.lit(BEGIN), F.col("role"), F.lit("\n"))
    rows = rows.withColumns({"head": F.char_length(head), "size": F.char_length("text"), "turn": F.concat(head, "text", F.lit(END))})
    before = W.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(W.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0)) + F.col("head"))
    learnt = F.when(F.col("role") == "assistant", F.struct("at", "size"))
    held = rows.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("order"), "at", "turn"))).alias("turns"),
        F.array_sort(F.collect_list(learnt)).alias("loss"),
    )
    return held.select("tree", "leaf", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, unescaped."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.char_length(part) - F.char_length(role) - 1 - len(END)
        return F.struct(role.alias("role"), unescape(F.substr(part, F.char_length(role) + 2, size)).alias("text"))

    parts = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def conversation_trees(turns: DataFrame) -> DataFrame:
    """Messages of ``turns(conv_id, turn, role, text)``, each answering the one before it.

    Rows are ordered by turn, null first; equal turns by role and text.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    parent = F.when(F.col("node") > 1, F.col("node") - 1)
    return rows.select(F.col("conv_id").alias("tree"), "node", parent.alias("parent"), "role", "text", F.lit(1.0).alias("score"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and read the result back: turns, text under the loss mask, sizes."""
    held = format_reply_trees(conversation_trees(turns)).withColumn("turns", read_turns(F.col("formatted")))
    loss = F.array_join(F.transform("loss", lambda s: unescape(F.substr("formatted", (s["at"] + 1).cast("int"), s["size"]))), "")
    held = held.withColumn("learnt", loss)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return held.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
