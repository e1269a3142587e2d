"""Reply trees as training conversations: paths, their ranking, a chat template and its reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barscope.llm.tables import stored

#: Marks of the template: each turn is TURN role TEXT text END.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: one backslash more stands between a ``<`` and its ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def as_reply_chain(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as a tree in which each turn answers the one before.

    Equal turns are ordered by role, then text. Returns conv_id, node, parent, role, text, score.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    return turns.select("conv_id", node.alias("node"), "role", "text").select(
        "conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"),
    )


def _paths(nodes: DataFrame) -> DataFrame:
    """(conv_id, leaf, node, height): every node on the way from each leaf up to its root.

    Each round joins what it has with links that reach twice as far as the last ones, so
    the number of rounds is the logarithm of the longest path.
    """
    up = nodes.where("parent is not null").select("conv_id", "node", F.col("parent").alias("above"))
    leaves = nodes.join(up.select("conv_id", F.col("above").alias("node")).distinct(), ["conv_id", "node"], "left_anti")
    paths = leaves.select("conv_id", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height"))
    step, n = 1, nodes.count()
    while not up.isEmpty():
        if step > n:
            raise ValueError("replies form a circle")
        further = paths.join(up, ["conv_id", "node"]).select(
            "conv_id", "leaf", F.col("above").alias("node"), (F.col("height") + step).alias("height")
        )
        paths = stored(paths.union(further), "reply-paths")
        onward = up.select("conv_id", F.col("node").alias("above"), F.col("above").alias("top"))
        up = stored(up.join(onward, ["conv_id", "above"]).select("conv_id", "node", F.col("top").alias("above")), "reply-links")
        step *= 2
    return paths


def formatted_conversations(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The best paths through reply trees, each formatted as one conversation.

    ``nodes`` has conv_id, node (unique in its conversation), parent (null at a root), role, text and
    score. A branch runs from a root to a leaf; branches of a conversation are ranked by the
    mean score of their nodes, then by leaf, and the first ``branches`` are formatted.

    Returns conv_id, leaf, rank, n_turns, formatted and loss_mask: (start, length) of each
    assistant text in ``formatted``, in characters from 0. Null roles, texts and scores count
    as empty or 0, and nodes without a conv_id form one conversation.
    Control strings inside texts are escaped and can be restored (``read_turns``).
    Raises ValueError if replies form a circle.
    """
    # in a struct, a null conv_id equals another one
    nodes = stored(nodes.select(F.struct("conv_id").alias("conv_id"), "node", "parent", "role", "text", "score"), "reply-nodes")
    paths = _paths(nodes.select("conv_id", "node", "parent"))
    scores = paths.join(nodes.select("conv_id", "node", "score"), ["conv_id", "node"])
    scores = scores.groupBy("conv_id", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("mean"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("mean"), "leaf"))
    chosen = scores.select("conv_id", "leaf", rank.alias("rank")).where(F.col("rank") <= branches)

    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(TURN), escaped(role), F.lit(TEXT))
    turns = paths.join(chosen, ["conv_id", "leaf"]).join(nodes, ["conv_id", "node"]).select(
        "conv_id", "leaf", "rank", "height", (role == "assistant").alias("learned"), head.alias("head"), text.alias("body")
    )
    down = Window.partitionBy("conv_id", "leaf").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("body") + len(END)
    start = F.sum(size.cast("long")).over(down) - F.length("body") - len(END)
    piece = F.struct(
        (-F.col("height")).alias("order"), F.concat("head", "body", F.lit(END)).alias("piece"),
        F.when(F.col("learned"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))).alias("span"),
    )
    whole = turns.select("conv_id", "leaf", "rank", piece.alias("p")).groupBy("conv_id", "leaf", "rank")
    return whole.agg(F.sort_array(F.collect_list("p")).alias("p")).select(
        "conv_id.conv_id", "leaf", "rank", F.size("p").cast("long").alias("n_turns"),
        F.array_join("p.piece", "").alias("formatted"),
        F.filter("p.span", lambda s: s.isNotNull()).alias("loss_mask"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before escaping."""
    parts = F.split(formatted, r"<\|turn\|>")

    def turn(part: Column) -> Column:
        fields = F.split(part, r"<\|(text|end)\|>")
        return F.struct(unescaped(fields[0]).alias("role"), unescaped(fields[1]).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts) - 1), turn)


def learned_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts that ``loss_mask`` covers, as they were before escaping."""
    return F.transform(loss_mask, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int"))))
