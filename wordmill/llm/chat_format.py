"""Chat training texts from reply trees.

A reply tree holds several answers to a message, each with answers of its own;
every way from the root to a leaf is one conversation.  The best-scored
branches of each tree are written in a chat template, cut into segments that
tell a trainer what to learn from.

Trees may be deep, so ways are not walked turn by turn.  Joining the table of
ancestors with itself doubles the distance it spans: a few self-joins give
every message its score from the root on, and the same tables, used from the
widest down, list the messages above a chosen leaf.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordmill.llm.common import shared_copy


class ChatTemplate(NamedTuple):
    """``start role middle text end`` for each turn.

    ``controls`` are strings that mean something to a tokenizer or another
    template.  Within a role or text they get a backslash after their first
    character, and so do strings that only differ from them by such
    backslashes, which makes it reversible.  The three marks must be among them.
    """

    start: str = "<|start|>"
    middle: str = "<|message|>"
    end: str = "<|end|>"
    controls: tuple[str, ...] = ("<|start|>", "<|message|>", "<|end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

    def _parts(self) -> tuple[str, str]:
        first = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        return f"([{first}])", "(" + "|".join(re.escape(c[1:]) for c in self.controls) + ")"

    def escape(self, text: Column) -> Column:
        first, rest = self._parts()
        return F.regexp_replace(text, rf"{first}(\\*){rest}", r"$1$2\\$3")

    def unescape(self, text: Column) -> Column:
        first, rest = self._parts()
        return F.regexp_replace(text, rf"{first}(\\*)\\{rest}", "$1$2$3")

    def turns(self, formatted: Column) -> Column:
        """The array of (role, text) that a formatted text was made from."""
        pieces = F.split(formatted, re.escape(self.start), -1)

        def turn(piece: Column) -> Column:
            halves = F.split(piece, re.escape(self.middle), 2)
            text = F.substring_index(halves[1], self.end, 1)
            return F.struct(self.unescape(halves[0]).alias("role"), self.unescape(text).alias("text"))

        return F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def _spans(links: DataFrame) -> list[DataFrame]:
    """Tables (tree, node, above, score): the message 1, 2, 4, ... replies up and the score gained on the way.

    Only messages that have one so far up are in a table.  The last table is
    empty, unless replies run in a loop; it then has the messages that never
    reach a root.
    """
    spans = [shared_copy(links.where(F.col("above").isNotNull()))]
    n = spans[0].count()
    while 1 << len(spans) <= 2 * n and not spans[-1].isEmpty():
        one = spans[-1]
        up = one.select("tree", F.col("node").alias("above"), F.col("above").alias("further"), F.col("score").alias("more"))
        joined = one.join(up, ["tree", "above"])
        spans.append(shared_copy(joined.select("tree", "node", F.col("further").alias("above"), (F.col("score") + F.col("more")).alias("score"))))
    return spans


def _ways(links: DataFrame, spans: list[DataFrame]) -> DataFrame:
    """(tree, leaf, replies, score) for every leaf: how many replies lead to it, and their mean score."""
    inner = links.select("tree", F.col("above").alias("node")).where(F.col("node").isNotNull()).distinct()
    leaves = links.join(inner, ["tree", "node"], "left_anti").join(spans[-1], ["tree", "node"], "left_anti")
    ways = leaves.select(
        "tree", F.col("node").alias("leaf"), F.col("node").alias("top"), F.lit(0).cast("long").alias("replies"), F.lit(0.0).alias("gained")
    )
    for k, span in reversed(list(enumerate(spans[:-1]))):
        up = span.select("tree", F.col("node").alias("top"), F.col("above").alias("next"), F.col("score").alias("more"))
        ways = ways.join(up, ["tree", "top"], "left").select(
            "tree",
            "leaf",
            F.coalesce("next", "top").alias("top"),
            (F.col("replies") + F.when(F.col("next").isNotNull(), 1 << k).otherwise(0)).alias("replies"),
            (F.col("gained") + F.coalesce("more", F.lit(0.0))).alias("gained"),
        )
    return ways.select("tree", "leaf", "replies", (F.col("gained") / F.greatest("replies", F.lit(1))).alias("score"))


def format_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate(), branches: int = 1, learn: tuple[str, ...] = ("assistant",)
) -> DataFrame:
    """Rows (tree, leaf, branch, score, segments): the best ``branches`` ways through each tree, formatted.

    ``messages`` has the columns tree, node (a number unique in its tree),
    above (the node replied to, null for a root), role, text and score.  A
    way's score is the mean score of its replies; ties go to the smaller leaf.
    ``segments`` is an array of (text, learn): joined they are the formatted
    conversation, and those with ``learn`` hold the text of one turn by a role
    in ``learn`` each.

    A null role or text is empty, a null score is 0.  Rows without a tree or
    node are left out, as are messages that reply in a loop.  A reply to a
    message that doesn't exist starts a conversation.  Of rows that repeat a
    node the least by (above, score, role, text) stays.  Other columns are
    ignored; an empty table gives no rows.
    """
    known = messages.where(F.col("tree").isNotNull() & F.col("node").isNotNull()).select(
        "tree",
        "node",
        F.struct(
            "above", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ).alias("m"),
    )
    known = known.groupBy("tree", "node").agg(F.min("m").alias("m")).select("tree", "node", "m.*")
    links = shared_copy(known.select("tree", "node", "above", "score"))
    spans = _spans(links)
    order = Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf")
    ways = _ways(links, spans).withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    path = shared_copy(ways).select("tree", F.col("leaf").alias("node"), F.col("replies").alias("place"), "leaf", "branch", "score")
    for k, span in reversed(list(enumerate(spans[:-1]))):
        # each message found so far stays and adds the one 2^k replies up, if there is one
        both = path.join(span.select("tree", "node", "above"), ["tree", "node"], "left")
        here, up = F.struct("node", "place"), F.struct(F.col("above").alias("node"), (F.col("place") - (1 << k)).alias("place"))
        steps = F.when(F.col("above").isNull(), F.array(here)).otherwise(F.array(here, up))
        path = both.select("tree", "leaf", "branch", "score", F.inline(steps))

    turns = known.drop("above", "score").join(path, ["tree", "node"])
    formatted = turns.groupBy("tree", "leaf", "branch", "score").agg(F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.start), template.escape(turn["role"]), F.lit(template.middle))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("learn")),
            F.struct(template.escape(turn["text"]).alias("text"), turn["role"].isin(*learn).alias("learn")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("learn")),
        )

    return formatted.select("tree", "leaf", "branch", "score", F.flatten(F.transform("turns", segments)).alias("segments"))
