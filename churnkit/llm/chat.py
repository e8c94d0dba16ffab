"""Training conversations from reply trees.

Replies point at the message they answer.  Self-joins double the distance that each
message looks upwards, so a tree takes as many rounds as its depth has binary digits.
They give every branch its length and score; the best branches of a tree are then
followed back to the root by the same jumps, and each becomes one conversation.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.common import stage

# A turn is "### role", a line end, the text and "</turn>" with a line end.  Backslashes and
# whatever looks like one of these marks get a backslash in front.
MARKS = re.compile(r"\\|#(?=##)|<(?=/turn>)")
ROLE_MARKS = re.compile(MARKS.pattern + r"|\n")
TURN = re.compile(r"### ((?:[^\\\n]|\\.)*)\n((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.DOTALL)
FORMATTED = "tree_id long, leaf_id long, text string, loss array<struct<start: long, length: long>>"
READ = ("tree_id long, leaf_id long, turns array<struct<role: string, text: string>>, loss_text string, "
        "formatted_chars long")


def chain_turns(rows: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees with one branch.

    Turns of the same number are ordered by role and text; repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
                       "role", "text").select(
        "tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(None).cast("double").alias("score"))


def best_branches(spark: SparkSession, messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on each tree's ``branches`` best root-to-leaf paths.

    A path's score is the mean of its messages' (null counts as zero); of equal ones the
    longer path and then the smaller leaf id wins.  Returns ``tree_id``, ``leaf_id``, ``message_id``
    and ``depth`` (0 at the root).
    """
    links = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = links.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    # up: the message so far up; steps and total cover the messages passed on the way.
    node = stage(spark, links.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), F.lit(1).cast("long").alias("steps"),
        F.col("score").alias("total")), "reply-links")
    leaves = node.select("tree_id", "message_id").join(
        node.select("tree_id", F.col("up").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    jumps, longest = [], node.count()
    # A message that has reached its root is done; only the others go on looking.
    done, active = node.filter("up is null"), node.filter("up is not null")
    while not active.isEmpty() and 2 ** len(jumps) <= longest:
        jumps.append(active.select("tree_id", "message_id", "up"))
        above = done.union(active).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("higher"),
            F.col("steps").alias("more"), F.col("total").alias("rest"))
        node = stage(spark, active.join(above, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("higher").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
            (F.col("total") + F.col("rest")).alias("total")), "reply-links")
        done, active = done.union(node.filter("up is null")), node.filter("up is not null")

    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "message_id")
    # Messages that answer each other in a circle are never done and have no root.
    path = (done.join(leaves, ["tree_id", "message_id"], "left_semi")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= branches)
            .select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", (F.col("steps") - 1).alias("depth")))
    for distance, jump in reversed([(2 ** i, jump) for i, jump in enumerate(jumps)]):
        # Each message stays and adds the one it jumps to, if any.
        both = F.array(F.struct("message_id", "depth"),
                       F.struct(F.col("up").alias("message_id"), (F.col("depth") - distance).alias("depth")))
        path = (path.join(jump, ["tree_id", "message_id"], "left")
                .select("tree_id", "leaf_id", F.explode(both).alias("at"))
                .select("tree_id", "leaf_id", "at.message_id", "at.depth").filter("message_id is not null"))
    return path


def _single_messages(spark: SparkSession, messages: DataFrame) -> DataFrame:
    keys, rest = ["tree_id", "message_id"], ["parent_id", "role", "text", "score"]
    if messages.groupBy(*keys).count().filter("count > 1").isEmpty():
        return messages
    return stage(spark, messages.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("kept")).select(*keys, "kept.*"),
                 "single-messages")


def format_branches(spark: SparkSession, messages: DataFrame, branches: int = 1,
                    learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format the best branches of reply trees, one conversation in each row.

    ``messages``: ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text``, ``score``; an answer to an
    unknown message starts a path, and rows without a tree or message id are left out.  Of rows with
    the same tree and message id one counts: that of the smallest parent, then role, text and score.  Returns
    ``tree_id``, ``leaf_id``, ``text`` and ``loss``: the spans of ``text`` (start and length in code
    points) that hold the texts of the roles in ``learn_from``.  Null roles and texts are empty.
    """
    messages = _single_messages(spark, messages)
    path = best_branches(spark, messages, branches)
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (path.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
             .groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")))

    def write(batches):
        for batch in batches:
            texts, spans = [], []
            for turns in batch["turns"]:
                parts, size, loss = [], 0, []
                for turn in turns:
                    head = "### " + ROLE_MARKS.sub(r"\\\g<0>", turn["role"]) + "\n"
                    text = MARKS.sub(r"\\\g<0>", turn["text"])
                    if turn["role"] in learn_from:
                        loss.append({"start": size + len(head), "length": len(text)})
                    parts += [head, text, "</turn>\n"]
                    size += len(head) + len(text) + len("</turn>\n")
                texts.append("".join(parts))
                spans.append(loss)
            yield pd.DataFrame({"tree_id": batch["tree_id"], "leaf_id": batch["leaf_id"], "text": texts, "loss": spans})

    return turns.mapInPandas(write, FORMATTED)


def read_formatted(formatted: DataFrame) -> DataFrame:
    """Turn formatted conversations back into ``turns``, with the unescaped text under the loss mask."""
    def plain(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read(batches):
        for batch in batches:
            yield pd.DataFrame({
                "tree_id": batch["tree_id"], "leaf_id": batch["leaf_id"],
                "turns": [[{"role": plain(role), "text": plain(text)} for role, text in TURN.findall(whole)]
                          for whole in batch["text"]],
                "loss_text": ["".join(plain(whole[s["start"]:s["start"] + s["length"]]) for s in loss)
                              for whole, loss in zip(batch["text"], batch["loss"])],
                "formatted_chars": [len(whole) for whole in batch["text"]]})

    return formatted.mapInPandas(read, READ)
