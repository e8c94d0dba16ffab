"""Branches of random reply trees, made up for the test, against a plain search."""

from __future__ import annotations

import random

import pytest

from churnkit.llm import chat

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def _branches(messages: dict, count: int) -> list[list[tuple]]:
    """The best root-to-leaf paths of one tree, by walking up from every leaf."""
    parents = {parent for parent, *_ in messages.values()}
    paths = []
    for leaf in messages.keys() - parents:
        path, at = [], leaf
        while at in messages:
            path.append(at)
            at = messages[at][0]
        mean = sum(messages[m][3] or 0.0 for m in path) / len(path)
        paths.append((-mean, -len(path), leaf, path[::-1]))
    return [path for *_, path in sorted(paths)[:count]]


@pytest.mark.parametrize("repeats", [1, 2])
def test_best_branches_of_random_trees(spark, repeats):
    rng, trees = random.Random(11), {}
    for tree in range(40):
        size = rng.randint(1, 25)
        trees[tree] = {m: (rng.choice([None, 999, *range(m)]) if m else None, rng.choice(["user", "assistant", "a\nb"]),
                           rng.choice(["", "### x", "</turn>\n", "\\", "plain"]) + str(m), rng.choice([None, 0.5, 1.0, 2.0]))
                       for m in range(size)}
    rows = [(tree, m, *rest) for tree, messages in trees.items() for m, rest in messages.items()] * repeats
    got = {}
    for r in chat.read_formatted(chat.format_branches(spark, spark.createDataFrame(rows, SCHEMA), 2)).collect():
        got.setdefault(r.tree_id, {})[r.leaf_id] = ([(t.role, t.text) for t in r.turns], r.loss_text)
    for tree, messages in trees.items():
        want = {path[-1]: ([messages[m][1:3] for m in path],
                           "".join(messages[m][2] for m in path if messages[m][1] == "assistant"))
                for path in _branches(messages, 2)}
        assert got[tree] == want
