"""The conversation trie against plain dictionaries, on made-up chat turns."""

import random
from hashlib import sha256

import pytest

from fleetlake.llm import prefix_trie as pt
from fleetlake.llm.jobs import listed_ids


def made_up_chats(seed):
    """Chats over few different turns, so many start alike; some are equal, one is long, one id has no turn."""
    pick = random.Random(seed)
    chats = {i: [(pick.choice("ua"), "x" * pick.randrange(3)) for _ in range(pick.randrange(1, 6))] for i in range(300)}
    chats[400], chats[401] = [("u", "again")] * 150, [("u", "again")] * 149 + [("a", "end")]
    return chats | {i: [("u", "copy")] for i in range(500, 560)} | {700: []}


def plain_trie(chats):
    members, children = {}, {}
    for i, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below, n = children.get(node, []), len(members[node])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (n - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(i) for i in members[node] if len(chats[i]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, n, len(below), leaves[node], saved[node],
                  sha256(ends.encode()).hexdigest() if ends else None))
    return rows


@pytest.mark.parametrize("together", [1000, 20, 1])
def test_trie_equals_plain_dictionaries(spark, monkeypatch, together):
    monkeypatch.setattr(pt, "TOGETHER", together)  # from all in one task to all by levels
    chats = made_up_chats(together)
    if together == 1:
        del chats[400], chats[401]  # 149 levels otherwise
    rows = [(i, at or None, role, text or None, "x") for i, turns in chats.items() for at, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "u", "nobody's", "x")], "conv_id long, turn long, role string, text string, node string")
    nodes, ends = pt.prefix_trie(turns, spark.createDataFrame([(i,) for i in chats], "conv_id long"))
    found = nodes.join(listed_ids(ends, "node", "conv_id"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ids_sha256").collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == plain_trie(chats)


def test_no_conversations_have_no_trie(spark):
    nodes, ends = pt.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == ends.count() == 0
