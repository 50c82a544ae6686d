"""Turns trees of replies into conversations: enumerate root-to-leaf paths, keep the best, format each.

A formatted turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Control strings inside roles and texts are broken up by a backslash after their
first character, and a backslash is doubled, so the turns can be read back exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import written

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of a control string, of this template or of other common ones.
CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|/?SYS>|</?SYS>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def as_replies(rows: DataFrame, *, tree_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Linear conversations as trees with one branch: ``(tree, node, parent, role, text, score)``.

    Turns with equal or null numbers are ordered by role and text, null numbers first.
    """
    place = F.row_number().over(Window.partitionBy(tree_col).orderBy(order_col, role_col, text_col)).cast("long")
    return rows.select(F.col(tree_col).alias("tree"), place.alias("node"), F.nullif(place - 1, F.lit(0).cast("long")).alias("parent"), F.col(role_col).alias("role"), F.col(text_col).alias("text"), F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, *, branches: int = 1) -> DataFrame:
    """The messages on each tree's best root-to-leaf paths: ``(tree, leaf, rank, place, role, text)``.

    ``messages`` has ``(tree, node, parent, role, text, score)``; other columns are ignored. A path's
    score is the mean of its messages' scores, null counting as 0; ties go to the smaller
    leaf. ``branches`` paths are kept per tree, or all there are. A message without parent, or whose
    parent is missing, is a root. Replies in a circle have no root and are left out, and so is
    a message without node. Repeated rows of a node count once.

    Paths grow by joins with ancestors 1, 2, 4, ... steps up, so a path of d messages takes log2(d) rounds.
    """
    nodes = written(messages.select("tree", "node", "parent", "role", "text", F.coalesce("score", F.lit(0.0)).alias("score")).where("node is not null").dropDuplicates(["tree", "node"]), "messages")
    links = nodes.where("parent is not null").select("tree", "node", F.col("parent").alias("up"))
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))

    def same(tree: str, node: str) -> Column:
        return F.col("t").eqNullSafe(F.col(tree)) & (F.col("n") == F.col(node))

    up = written(links.join(known, same("tree", "up"), "left_semi"), "replies")
    parents = up.select(F.col("tree").alias("t"), F.col("up").alias("n")).distinct()
    paths = nodes.join(parents, same("tree", "node"), "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))
    for step in range(math.ceil(math.log2(nodes.count() + 1)) + 1):
        if up.isEmpty():
            break
        jump = up.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("up").alias("to"))
        higher = paths.join(jump, same("tree", "node")).select("tree", "leaf", F.col("to").alias("node"), (F.col("above") + (1 << step)).alias("above"))
        paths = written(paths.union(higher), "paths")
        up = written(up.join(jump, same("tree", "up")).select("tree", "node", F.col("to").alias("up")), "replies")
    else:  # what still has an ancestor so far up hangs on a circle
        paths = paths.join(up.select(F.col("tree").alias("t"), F.col("node").alias("n")), same("tree", "leaf"), "left_anti")

    scores = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"), "score")
    ranked = paths.join(scores, same("tree", "node")).groupBy("tree", "leaf").agg(F.avg("score").alias("mean"), F.max("above").alias("length"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf"))).where(F.col("rank") <= branches)
    chosen = ranked.select(F.col("tree").alias("t"), F.col("leaf").alias("n"), "rank", "length")
    chosen = paths.join(chosen, same("tree", "leaf")).select("tree", "leaf", "rank", "node", (F.col("length") - F.col("above")).alias("place"))
    texts = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text")
    return chosen.join(texts, same("tree", "node")).select("tree", "leaf", "rank", "place", "role", "text")


def formatted(paths: DataFrame) -> DataFrame:
    """One conversation per path: ``(tree, leaf, rank, formatted, loss)``.

    ``loss`` lists the assistant's texts as (start, length) in characters of ``formatted``, from 1.
    A null role or text is written as an empty one.
    """
    head = F.concat(F.lit(BEGIN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n")), F.lit("\n"))
    turns = paths.select("tree", "leaf", "rank", "place", (F.col("role") == "assistant").alias("learned"), head.alias("head"), escaped(F.col("text")).alias("body"))
    whole = F.length("head") + F.length("body") + len(END)
    before = F.coalesce(F.sum(whole).over(Window.partitionBy("tree", "leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    span = F.struct((before + F.length("head") + 1).cast("int").alias("start"), F.length("body").alias("length"))
    turns = turns.withColumn("span", F.when(F.col("learned"), span))
    turn = F.struct("place", F.concat("head", "body", F.lit(END)).alias("turn"), "span")
    return turns.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "tree", "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss")
    )


def turns(text: Column) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != "")
    pattern = r"(?s)^<\|im_start\|>((?:\\.|[^\\\n])*+)\n(.*)$"
    return F.transform(parts, lambda part: F.struct(unescaped(F.regexp_extract(part, pattern, 1)).alias("role"), unescaped(F.regexp_extract(part, pattern, 2)).alias("text")))


def learned_text(text: Column, loss: Column) -> Column:
    """The assistant's texts under the loss mask, one after the other."""
    return unescaped(F.array_join(F.transform(loss, lambda s: F.substring(text, s["start"], s["length"])), ""))
