"""The trie of all conversation prefixes, with what sharing each prefix saves.

A node is a distinct sequence of first turns.  Its digest combines the hashes
of its turns and their places, so all prefixes of a conversation are found in
one pass over it.  Equal conversations count as one with a weight from there on.

Nodes are dealt to shards by whole subtrees.  A shard numbers its digests with
a minimal perfect hash, whose slots also hold the digest to tell strangers
apart.  Counts then lie in flat arrays, and the sums over subtrees are built
from the deepest nodes upwards by the slots of their parents.  Subtrees too
large for a shard are entered: their upper nodes, few by construction, form
the crown, which is added up last from the totals of the shards.

* Null roles and texts are empty.  Turns follow their number, null first; turns
  that share a number follow a hash of their content, repeated ones included.
* A conversation is followed by one task, however long.
* The root belongs to every conversation, also to those without turns.
* An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.llm.words import mix
from somnus.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARD_NODES = 10_000
#: Ids of conversations that end at one node are joined in ranges of so many.
ID_RANGE = 10_000
DIGEST = ["node_a", "node_b"]
PARENT = ["parent_a", "parent_b"]


class NodeTable:
    """A minimal perfect hash of distinct digests: slots from 0 to their number less one."""

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.empty_like(digests)
        used, left = 0, digests
        while len(left):
            place = self._place(left, len(self.levels), size := len(left) + len(left) // 4 + 1)
            alone = np.bincount(place, minlength=size) == 1
            slot = used + np.cumsum(alone) - 1
            self.levels.append((alone, slot))
            self.digests[slot[place[alone[place]]]] = left[alone[place]]
            used, left = used + int(alone.sum()), left[~alone[place]]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        a, b = digests.view(np.uint64).T
        return (mix(a ^ mix(b + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for those that aren't in the table."""
        found = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._place(digests[open_], level, len(alone))
            found[open_[alone[place]]] = slot[place[alone[place]]]
            open_ = open_[~alone[place]]
        known = found >= 0
        known[known] = (self.digests[found[known]] == digests[known]).all(axis=1)
        return np.where(known, found, -1)


def _subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """``nodes`` with their parent's conversation and, added to what they bring, the sums of their subtrees."""
    digests = np.ascontiguousarray(nodes[DIGEST].to_numpy(np.int64))
    table = NodeTable(digests)
    slot, parent = table.slots(digests), table.slots(np.ascontiguousarray(nodes[PARENT].to_numpy(np.int64)))
    parent[nodes["depth"] == 0] = -1
    flat = {c: np.zeros(len(nodes), np.int64) for c in ("conv_id", "n_children", "n_leaves", "saved_tokens")}
    for column, values in flat.items():
        values[slot] = nodes[column]
    flat["saved_tokens"][slot] += ((nodes["n_convs"] - 1) * nodes["words"]).to_numpy()
    np.add.at(flat["n_children"], parent[parent >= 0], 1)
    flat["n_leaves"][flat["n_children"] == 0] = 1
    depth = nodes["depth"].to_numpy()
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        inner = level[parent[level] >= 0]
        for column in ("n_leaves", "saved_tokens"):
            np.add.at(flat[column], parent[inner], flat[column][slot[inner]])
    parent_conv = pd.Series(flat["conv_id"][parent], dtype="Int64").where(parent >= 0)
    return nodes.drop(columns="words").assign(parent_conv_id=parent_conv.array, **{c: v[slot] for c, v in flat.items()})


def prefix_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node_a, node_b, parent_a, parent_b, words, last``: every prefix of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = [F.xxhash64(F.lit(salt), role, text).alias(name) for salt, name in ((1, "a"), (2, "b"))]
    narrow = turns.select("conv_id", "turn", *content, F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "a", "b")
    placed = narrow.withColumn("depth", F.row_number().over(in_order).cast("long"))
    for name in ("a", "b"):
        placed = placed.withColumn(f"node_{name}", F.bit_xor(F.xxhash64(name, "depth")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    for name in ("a", "b"):
        placed = placed.withColumn(f"parent_{name}", F.lag(f"node_{name}", 1, 0).over(in_order))
    return placed.select("conv_id", "depth", *DIGEST, *PARENT, "words", F.lead("depth").over(in_order).isNull().alias("last"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """``node_a, node_b, ends_sha256``: SHA-256 of the ascending ids of the conversations that end at a node.

    Ids are joined in ranges first, so a node at which very many end is hashed
    as a stream of few strings.
    """
    ranges = ends.groupBy(*DIGEST, F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
    joined = ranges.agg(F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["node_a"], batch["node_b"], batch["ids"], strict=True):
                if node == (a, b):
                    state.update(b",")
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=[*DIGEST, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*DIGEST, "ends_sha256"])

    ordered = joined.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "range").select(*DIGEST, "ids")
    return ordered.mapInPandas(digest, "node_a long, node_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` (``conv_id``) names conversations that may have no turns.
    ``conv_id`` is the smallest conversation with the prefix, ``parent_conv_id``
    that of the prefix without its last turn; ``n_convs`` counts conversations,
    ``n_children`` next turns.  ``n_leaves`` and ``saved_tokens`` cover the
    subtree: nodes without next turn, and the words that would be encoded again
    without sharing.  ``ends_sha256`` tells which conversations end here.
    """
    prefixes = materialize(prefix_digests(turns), "prefixes")
    ends = prefixes.where("last").select("conv_id", "depth", *DIGEST)
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", *DIGEST)]))
    ends = materialize(ends, "ends")
    distinct = ends.groupBy(*DIGEST, "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    distinct = materialize(distinct.select("conv_id", "copies", F.col("depth").alias("length")), "distinct")
    rows = materialize(prefixes.join(distinct, "conv_id"), "rows")

    size = rows.agg(F.count("*"), F.coalesce(F.max("depth"), F.lit(0))).first()
    # With this bound a crown, at most depth * rows / bound nodes, fits a shard too.
    most = max(shard_nodes, math.isqrt(size[0] * size[1]) + 1)
    weights = rows.groupBy(*DIGEST).agg(F.sum(F.col("length") - F.col("depth") + 1).alias("below"))
    heavy = materialize(weights.where(F.col("below") > most).select(*DIGEST, F.lit(True).alias("heavy")), "heavy")
    top = F.min(F.when(F.col("heavy").isNull(), F.struct("depth", *DIGEST))).over(Window.partitionBy("conv_id"))
    rows = rows.join(heavy, DIGEST, "left").withColumn("top", F.when(F.col("heavy").isNull(), top))
    nodes = rows.groupBy(*DIGEST).agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("copies").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", *PARENT, "words", "top")],
    )
    nodes = materialize(nodes.withColumn("shard", F.pmod(F.xxhash64("top"), F.lit(1 + size[0] // most))), "nodes")

    results = "conv_id long, n_convs long, depth long, node_a long, node_b long, parent_a long, parent_b long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long"
    columns = ["conv_id", "n_convs", "depth", *DIGEST, *PARENT, "words"]
    sums = ["n_children", "n_leaves", "saved_tokens"]
    dealt = nodes.where("top is not null").select("shard", *columns, *[F.lit(0).cast("long").alias(c) for c in sums])
    add_up = lambda rows: _subtree_sums(rows.drop(columns="shard"))[[c.split()[0] for c in results.split(", ")]]
    below = materialize(dealt.groupBy("shard").applyInPandas(add_up, results), "subtrees")

    root = distinct.agg(F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs")).where("n_convs > 0")
    root = root.select("*", *[F.lit(0).cast("long").alias(c) for c in columns[2:]])
    crown = nodes.where("top is null").select(*columns).unionByName(root)
    tops = below.where("parent_conv_id is null").groupBy(*PARENT)
    brought = tops.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    brought = brought.withColumnsRenamed(dict(zip(PARENT, DIGEST, strict=True)))
    crown = crown.join(brought, DIGEST, "left").fillna(0, sums).select(F.lit(0).alias("shard"), *columns, *sums)
    crown = materialize(crown.groupBy("shard").applyInPandas(add_up, results), "crown")

    parents = crown.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("above"))
    below = below.join(parents, PARENT, "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    found = below.drop("above").unionByName(crown).join(_end_digests(ends), DIGEST, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", *sums,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
