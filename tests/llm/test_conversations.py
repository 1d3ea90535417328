"""The prefix tree of small conversations against one built turn by turn."""

import hashlib
import random
import re

from dispensary.llm.conversations import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node string"


def plain(conversations):
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        inside, below = members[node], children.get(node, [])
        leaves[node] = sum(leaves[x] for x in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(inside) - 1) * words + sum(saved[x] for x in below)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(inside), len(node), parent, len(inside), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def tree(turns, ids=None):
    return sorted((tuple(row)[:8] for row in prefix_tree(turns, ids).collect()), key=repr)


def test_equals_a_tree_built_turn_by_turn(spark):
    # Conversations made up for the test: few different turns, so that most openings are shared.
    rng = random.Random(3)
    turns = [("user", "hello  there"), ("assistant", "yes"), ("user", ""), ("", "a b\tc")]
    conversations = {c: [rng.choice(turns[: 2 + c % 3]) for _ in range(rng.choice([1, 2, 3, 6]))] for c in range(400)}
    conversations |= {c: [turns[0]] for c in range(400, 3000)}  # one conversation many times
    conversations[5000] = [turns[0]] * 500
    conversations |= {6000: [], 6001: []}
    rows = [(c, t, *turn, "x") for c, v in conversations.items() for t, turn in enumerate(v)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 6000, None]], "conv_id long")
    assert tree(spark.createDataFrame(rows, SCHEMA), ids) == plain(conversations)


def test_null_values_and_repeated_turns(spark):
    rows = [(1, None, None, "a", "x"), (1, 0, "user", None, "x"), (1, 0, "user", None, "x"), (2, 3, "", "a", "x"), (None, 0, "user", "b", "x")]
    want = plain({1: [("", "a"), ("user", ""), ("user", "")], 2: [("", "a")]})
    assert tree(spark.createDataFrame(rows, SCHEMA)) == want


def test_no_conversations(spark):
    assert tree(spark.createDataFrame([], SCHEMA)) == []
