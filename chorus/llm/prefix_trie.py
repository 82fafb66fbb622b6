"""The trie of conversation beginnings, with what a cache of shared prefixes would save.

Each distinct sequence of first turns is a node.  Members, children and savings of a node
itself come from plain aggregates; sums over whole subtrees come from shards.  A shard writes
its part of the trie as balanced parentheses: an opening one per node, a closing one behind
its subtree, and a pair of its own at the end of each path.  The least excess of blocks of
parentheses finds the closing one, so a subtree is a range: the pairs in it are its leaves,
and cumulative savings at its ends give what it saves.  Nodes near the root stand in several
shards; adding up their parts merges these shared spines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.operators.scans import lay_out, running
from chorus.session import stored

# Parentheses per block, turns per piece of a long conversation, and turns of a shard besides its last path.
BLOCK, PIECE, SHARD = 64, 256, 1 << 17


def find_close(excess: np.ndarray, opens: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """Place of the closing parenthesis for each opening one.

    ``excess`` says how many parentheses are open behind each place.  Blocks whose least
    excess is too high are passed over.
    """
    blocks = np.pad(excess, (0, -len(excess) % block), "edge").reshape(-1, block)
    least = blocks.min(axis=1)
    close = np.zeros(len(opens), np.int64)
    want, start, left = excess[opens] - 1, opens + 1, np.arange(len(opens))
    while len(left):
        own = start // block
        seen = np.flatnonzero(least[own] <= want[left])
        fits = (blocks[own[seen]] <= want[left[seen], None]) & (np.arange(block) >= start[seen, None] % block)
        hit = fits.any(axis=1)
        close[left[seen[hit]]] = own[seen[hit]] * block + fits[hit].argmax(axis=1)
        going = np.ones(len(left), bool)
        going[seen[hit]] = False
        start, left = (own[going] + 1) * block, left[going]
    return close


def subtree_sums(paths: list[list], savings: list[list[int]], tails: list[int]) -> tuple[list, np.ndarray, np.ndarray]:
    """The nodes of sorted paths, with the number of paths through each and the savings in its subtree.

    ``savings`` has a number per node of a path; what several paths say of a node adds up.
    ``tails`` has what follows each path's last node.
    """
    nodes, node_savings, opens, steps, ends, stack, before = [], [], [], [], [], [], []
    for path, saved, tail in zip(paths, savings, tails):
        common = next((i for i, (x, y) in enumerate(zip(path, before)) if x != y), min(len(path), len(before)))
        steps += [-1] * (len(before) - common)
        del stack[common:]
        for node, amount in zip(stack, saved):
            node_savings[node] += amount
        new = len(path) - common
        stack += range(len(nodes), len(nodes) + new)
        opens += range(len(steps), len(steps) + new)
        nodes += path[common:]
        node_savings += saved[common:]
        ends.append(len(steps) + new)
        steps += [1] * (new + 1) + [-1]
        before = path
    steps += [-1] * len(before)
    opens = np.array(opens, np.int64)
    close = find_close(np.cumsum(steps), opens)
    # Row 0: pairs at path ends up to each place; row 1: savings.
    sums = np.zeros((2, len(steps) + 1), np.int64)
    sums[0, np.array(ends) + 1] = 1
    sums[1, np.array(ends) + 1] = tails
    sums[1, opens + 1] = node_savings
    leaves, saved = np.cumsum(sums, axis=1)[:, close] - np.cumsum(sums, axis=1)[:, opens]
    return nodes, leaves, saved


def _sum_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard = np.cumsum(batch.column(0).value_lengths().to_numpy()) // SHARD
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(shard)]):
            first, second, savings, tails = (c.to_pylist() for c in batch.slice(start, end - start).columns)
            nodes, leaves, saved = subtree_sums([list(zip(*keys)) for keys in zip(first, second)], savings, tails)
            a, b = np.array(nodes, np.int64).T
            yield pa.RecordBatch.from_pydict({"a": a, "b": b, "n_leaves": leaves, "saved": saved})


def _digest_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per node over the ids of its rows, which arrive in order; only the hash is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) == node:
                digest.update(b",%d" % conv_id)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("a", "b", "ends_sha256"), zip(*done))))
    if node:
        yield pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends_sha256": [digest.hexdigest()]})


def prefix_rows(turns: DataFrame, conversations: DataFrame, size: Column) -> DataFrame:
    """[conv_id, depth, a, b, up_a, up_b, size]: a row for the root and each turn of each conversation.

    ``a`` and ``b`` name the turns so far: each turn has a hash of its place and content, and
    all up to here are combined.  ``up_a`` and ``up_b`` name the turns before.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("told"), "turn", F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"),
    )
    roots = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().withColumns(
        {"told": F.lit(0), "turn": F.lit(None).cast(turns.schema["turn"].dataType), "x": F.lit(0).cast("long"), "y": F.lit(0).cast("long"), "size": F.lit(0).cast("long")}
    )
    laid = lay_out(roots.unionByName(told), ["conv_id"], ["told", "turn", "x", "y"])
    placed = running(laid, ["conv_id"], place=("sum", F.lit(1))).withColumns(
        {"own_a": F.xxhash64("place", "x", "y"), "own_b": F.xxhash64("y", "x", "place")}
    )
    named = running(placed, ["conv_id"], a=("xor", F.col("own_a")), b=("xor", F.col("own_b")))
    return named.select(
        "conv_id", (F.col("place") - 1).alias("depth"), "a", "b",
        F.when(F.col("told") == 1, F.col("a").bitwiseXOR(F.col("own_a"))).alias("up_a"),
        F.when(F.col("told") == 1, F.col("b").bitwiseXOR(F.col("own_b"))).alias("up_b"), "size",
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the root (no turns) included.

    ``turns`` has [conv_id, turn, role, text].  Turns of a conversation are taken by ``turn``,
    null first; those with equal numbers in an order that only depends on their content.  Null
    roles and texts count as empty, and repeated rows as turns of their own.  Rows without a
    conversation's id are left out.  ``conversations`` names those that count, if some have no
    turns.  ``size`` is a turn's length, by default the characters of its text.

    Returns [conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256]: the smallest member, the number of turns, the parent's smallest member,
    members, children, childless nodes of the subtree, the sizes that all members of its nodes
    but one each repeat, and a hash over the ids of members without further turns, in order.
    An empty table has no nodes.
    """
    size = F.length("text") if size is None else size
    rows = stored(prefix_rows(turns, turns if conversations is None else conversations, size))
    nodes = rows.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("size").alias("size"),
    )
    children = nodes.groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # One path per leaf covers the trie.  What a node saves is told by one of its paths.
    paths = rows.join(nodes.where("n_children = 0").select("conv_id"), "conv_id", "left_semi").select("conv_id", "depth", "a", "b")
    tellers = paths.groupBy("a", "b").agg(F.min("conv_id").alias("teller")).join(
        nodes.select("a", "b", ((F.col("n_convs") - 1) * F.col("size")).alias("saves")), ["a", "b"]
    )
    told = F.when(F.col("teller") == F.col("conv_id"), F.col("saves")).otherwise(0)
    # A long path is cut into pieces; a piece carries what the later ones save.
    pieces = paths.join(tellers, ["a", "b"]).groupBy("conv_id", F.floor(F.col("depth") / PIECE).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", told.alias("saves")))).alias("path"), F.sum(told).alias("all")
    )
    later = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(1, Window.unboundedFollowing)
    pieces = pieces.withColumn("tail", F.coalesce(F.sum("all").over(later), F.lit(0)))
    # Paths that begin alike come together, but as many tasks as needed share them.
    second = F.coalesce(F.try_element_at("path.a", F.lit(2)), F.lit(0))
    shards = pieces.repartitionByRange(second, "conv_id").select("path.a", "path.b", "path.saves", "tail").sortWithinPartitions("a", "b")
    sums = shards.mapInArrow(_sum_shards, "a long, b long, n_leaves long, saved long").groupBy("a", "b").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )

    ends = rows.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("end")).select("end.a", "end.b", "conv_id")
    digests = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_digest_members, "a long, b long, ends_sha256 string")
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, ["a", "b"]).join(digests, ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
