"""Trie of conversation prefixes: which conversations start alike, for how long, and what sharing saves.

The trie is peeled from its tips.  At each depth the conversations that end there
meet the nodes left over from one turn deeper, their last turn taken off; equal
prefixes become one node, which adds up what lies below it.  So each node is found
and summed in one visit.

A node is known by a hash of its whole prefix.  Where few conversations share a
prefix, all below it is peeled in one task.  Nearer to the root, where one prefix may
belong to any number of conversations, each depth is one aggregation that starts
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import batch_of, stored

HASH = 16
"""Bytes of a prefix hash."""

TOGETHER = 1_000
"""Most different conversations below one prefix that a task peels at once."""

PATHS = pa.schema([("conv_id", pa.int64()), ("node", pa.binary()), ("path", pa.binary()), ("chars", pa.list_(pa.int64()))])

NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_chars", pa.int64()), ("path", pa.binary()), ("chars", pa.list_(pa.int64()))])

NODE_TYPES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
              "n_leaves long, saved_chars long, path binary, chars array<long>")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, order_col: str = "turn") -> DataFrame:
    """One row per conversation: ``conv_id``, its last ``node``, its ``path`` of prefix hashes and the length of each text.

    Only hashes and lengths of turns are shuffled.  ``conversations`` names ids that may have no turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col(order_col).alias("at"), F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text).cast("binary"))).alias("hash"),
                    F.length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                                     F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def chain(batches):
        for batch in batches:
            found = []
            for conv_id, hashes, chars in zip(*(c.to_pylist() for c in batch.columns)):
                steps, last = [], b""
                for h in hashes:
                    last = blake2b(last + h, digest_size=HASH).digest()
                    steps.append(last)
                found.append((conv_id, last, b"".join(steps), chars))
            if found:
                yield batch_of(PATHS, list(zip(*found)))

    return whole.select("conv_id", "turns.hash", "turns.chars").mapInArrow(
        chain, "conv_id long, node binary, path binary, chars array<long>")


def peel(ended: Iterable[tuple[bytes, list[int], int, int]], top: int) -> Iterator[tuple]:
    """All nodes deeper than ``top`` turns over some conversations, as rows of ``NODES``.

    ``ended`` holds path, text lengths, number and smallest id of equal conversations.
    Nodes of depth ``top + 1`` keep their path, since their parents are found elsewhere.
    """
    by_length: dict[int, list] = {}
    for path, chars, n, least in ended:
        by_length.setdefault(len(chars), []).append([path, chars, n, least, 0, 0, 0])

    def row(node: list, depth: int, parent_least: int | None) -> tuple:
        path, chars, n, least, children, leaves, saved = node
        at = HASH * depth
        kept = (path[:at], chars[:depth]) if depth == top + 1 else (None, None)
        return (path[at - HASH:at], path[max(0, at - 2 * HASH):at - HASH], depth, least, parent_least, n, children, leaves, saved, *kept)

    deeper: list[list] = []
    for depth in range(max(by_length, default=top), top, -1):
        at = HASH * depth
        here = {node[0][at - HASH:at]: node for node in by_length.get(depth, ())}
        for child in deeper:
            node = here.setdefault(child[0][at - HASH:at], [child[0], child[1], 0, child[3], 0, 0, 0])
            node[2] += child[2]
            node[3] = min(node[3], child[3])
            node[4] += 1
            node[5] += child[5]
            node[6] += child[6]
        for child in deeper:
            yield row(child, depth + 1, here[child[0][at - HASH:at]][3])
        for node in here.values():
            node[5] = node[5] or 1
            node[6] += (node[2] - 1) * node[1][depth - 1]
        deeper = list(here.values())
    for node in deeper:
        yield row(node, top + 1, None)


def crowded_depth(paths: DataFrame) -> int:
    """The greatest depth at which more than ``TOGETHER`` different conversations share a prefix."""
    starts = F.transform(F.sequence(F.lit(1), F.size("chars")), lambda d: F.substring("path", (d - 1) * HASH + 1, F.lit(HASH)))
    prefixes = paths.where(F.size("chars") > 0).select(F.posexplode(starts).alias("depth", "node"))
    shared = prefixes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.first("depth").alias("depth"))
    deepest = shared.where(F.col("n") > TOGETHER).agg(F.max("depth")).first()[0]
    return 0 if deepest is None else deepest + 1


def peel_in_tasks(paths: DataFrame, top: int) -> DataFrame:
    """The nodes deeper than ``top`` turns; conversations with the same first ``top + 1`` turns share a task."""
    def nodes(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        held = []
        for _, group in groupby(rows, lambda r: r[0]):
            for found in peel((r[1:] for r in group), top):
                held.append(found)
                if len(held) == 5000:
                    yield batch_of(NODES, list(zip(*held)))
                    held = []
        if held:
            yield batch_of(NODES, list(zip(*held)))

    cut = F.substring("path", F.lit(HASH * top + 1), F.lit(HASH)).alias("cut")
    return (paths.where(F.size("chars") > top).select(cut, "path", "chars", "n_convs", "conv_id").repartition("cut")
            .sortWithinPartitions("cut").mapInArrow(nodes, NODE_TYPES))


def peel_level(ended: DataFrame, deeper: DataFrame, depth: int) -> DataFrame:
    """The nodes of one depth, from conversations that end there and the nodes one turn deeper."""
    here = ended.where(F.size("chars") == depth).select("node", "path", "chars", "n_convs", "conv_id", *(
        F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_chars")))
    stripped = deeper.select(
        F.col("parent").alias("node"), F.substring("path", F.lit(1), F.lit(HASH * depth)).alias("path"),
        F.slice("chars", 1, depth).alias("chars"), "n_convs", "conv_id", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_chars")
    merged = here.unionByName(stripped).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")),
        F.first("path").alias("path"), F.first("chars").alias("chars"))
    last = F.get("chars", F.lit(depth - 1)) if depth else F.lit(0)
    parent = F.substring("path", F.lit(HASH * (depth - 2) + 1), F.lit(HASH)) if depth > 1 else F.lit(b"")
    return merged.select(
        "node", parent.alias("parent"), F.lit(depth).cast("long").alias("depth"), "conv_id", F.lit(None).cast("long").alias("parent_conv_id"),
        "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_chars") + (F.col("n_convs") - 1) * last).alias("saved_chars"), "path", "chars")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, order_col: str = "turn") -> tuple[DataFrame, DataFrame]:
    """The trie over all conversations, and where each of them ends in it.

    ``turns`` has ``conv_id``, ``order_col`` (null comes first), ``role`` and ``text`` (null counts as
    empty); turns with one place in the order follow a hash of their content.  Rows without a
    ``conv_id`` belong to no conversation.  ``conversations`` may name further ids; those
    without turns end at the root.

    The first table has one row per node, a distinct sequence of first turns: ``node`` (its hash,
    empty for the root), ``conv_id`` (the smallest id of its conversations), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (in its subtree) and
    ``saved_chars``: the characters of last turns that its subtree stores once in place of once per
    conversation.  The second has ``conv_id`` and ``node`` for every conversation.  Without
    conversations both are empty.
    """
    paths = stored(conversation_paths(turns, conversations, order_col), "conversation-paths")
    ended = stored(paths.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                             F.first("path").alias("path"), F.first("chars").alias("chars")), "conversations")
    top = crowded_depth(ended)
    deep = stored(peel_in_tasks(ended, top), "deep-nodes")
    levels = [deep.where(F.col("depth") == top + 1)]
    for depth in range(top, -1, -1):
        levels.append(stored(peel_level(ended, levels[-1], depth), f"nodes-{depth}"))
    kept = [c for c in NODES.names if c not in ("parent", "path", "chars")]
    root, nodes = levels[-1], [levels[-1].select(*kept), deep.where(F.col("depth") > top + 1).select(*kept)]
    for level, above in zip(levels, levels[1:]):
        level = level.drop("parent_conv_id")
        if above is root:  # one row, the parent of all nodes of depth 1
            named = level.crossJoin(root.select(F.col("conv_id").alias("parent_conv_id")))
        else:
            named = level.join(above.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
        nodes.append(named.select(*kept))
    trie = nodes[0]
    for part in nodes[1:]:
        trie = trie.unionByName(part)
    return trie, paths.select("conv_id", "node")
