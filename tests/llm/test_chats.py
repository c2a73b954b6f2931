"""Formatting of reply trees: exact round trips, branch choice and the loss mask."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from geoenrich.llm.chats import format_reply_trees, formatted_conversations, read_turns

TURNS = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_come_back_whole(spark):
    """Made-up turns with control strings, escapes of escapes, nulls and ties."""
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "a\n<|\n", "", None, "É\U0001f600|<", "<|im_start|>"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(odd * 3)]
    rows += [(2, None, "user", "x"), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (2, 1, None, "a"), (3, 5, "system", None)]
    got = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows[::-1], TURNS)).collect()}
    assert set(got) == {1, 2, 3}
    for conv, r in got.items():
        own = sorted([x[1:] for x in rows if x[0] == conv], key=lambda x: tuple((v is not None, v) for v in x))
        told = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own)
        learnt = "".join(text or "" for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(own), digest(told), len(learnt), digest(learnt))


def test_best_branches_of_a_tree(spark):
    """A made-up tree: 1 -> (2 -> 4, 3 -> (5, 6)), and a message whose parent is missing."""
    tree = [(1, None, 1.0), (2, 1, 0.1), (4, 2, 0.2), (3, 1, 0.5), (5, 3, 0.4), (6, 3, 0.9)]
    rows = [(7, n, p, "assistant" if n > 1 else "user", f"m{n}", s) for n, p, s in tree] + [(8, 2, 99, "user", "alone", None)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    for branches, want in ((1, {(7, 6): "m1m3m6", (8, 2): "alone"}), (9, {(7, 6): "m1m3m6", (7, 5): "m1m3m5", (7, 4): "m1m2m4", (8, 2): "alone"})):
        found = format_reply_trees(messages, branches).select("tree", "leaf", read_turns(F.col("formatted")).alias("turns"))
        assert {(r.tree, r.leaf): "".join(t.text for t in r.turns) for r in found.collect()} == want


def test_empty_table(spark):
    assert formatted_conversations(spark.createDataFrame([], TURNS)).collect() == []
