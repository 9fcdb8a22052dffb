"""Nearest neighbours by descent over a graph of neighbours.

Every vector has a list of near vectors.  First lists come from leaves of
random hyperplane trees.  A descent round then compares the members of every
list with each other: neighbours of one vector are likely neighbours.  Rounds
go on until they hardly change a list.

Some queries are compared with every vector, which tells how many true
neighbours the lists hold.  Vectors without structure have no short way to
their neighbours; then every query is compared with all vectors.  Its list
tells how near others must be, so few come back.

* Vectors that are null, zero, of another length than most, or that hold null
  or non-finite components take no part.
* Ids must be unique; ties go to the smaller id.  Equal vectors are one node of
  the graph and separate neighbours in the result.
* An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.session import materialize

#: A neighbour: its similarity with the sign turned (so near ones sort first), and its id.
FOUND = "array<struct<cost:double,id:long>>"
BLOCK_VECTORS = 4000
#: Vectors whose members are compared in one call.
GROUPED_VECTORS = 4000
#: About so many members of an overfull leaf are in all of its chunks and link them.
SHARED = 16
IDS = "array<long>"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``id, vector, part`` of the rows whose vector can be compared."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    known = materialize(known.select("id", F.col("vector").cast("array<double>"), "part"), "vectors")
    lengths = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return known.where(F.size("vector") == (lengths["n"] if lengths else 0))


def _found(costs: str = "costs", others: str = "others") -> Column:
    return F.arrays_zip(costs, others).cast(FOUND)


def _merged(keep: int):
    """A function of costs and ids that gives the ``keep`` nearest, each id once."""

    @F.pandas_udf("costs array<double>, others array<long>")
    def merge(costs: pd.Series, others: pd.Series) -> pd.DataFrame:
        merged = []
        for cost, other in zip(costs, others, strict=True):
            other, at = np.unique(other, return_index=True)
            best = np.argsort(cost[at], kind="stable")[:keep]
            merged.append((cost[at][best], other[best]))
        return pd.DataFrame(merged, columns=["costs", "others"])

    return merge


def tree_leaves(vectors: DataFrame, trees: int, bits: int, seed: int = 0) -> DataFrame:
    """``id, part, leaf``: every vector once for each tree of ``bits`` random hyperplanes."""

    @F.pandas_udf("array<long>")
    def leaves(batch: pd.Series) -> pd.Series:
        if batch.empty:
            return batch
        x = np.stack(batch.to_list())
        planes = np.random.default_rng(seed).normal(size=(trees, x.shape[1], bits))
        codes = ((x @ planes) > 0) @ (1 << np.arange(bits)) + (np.arange(trees) << 32)[:, None]
        return pd.Series(list(codes.T))

    return materialize(vectors.select("id", "part", F.explode(leaves("vector")).alias("leaf")), "leaves")


def leaf_lists(vectors: DataFrame, keep: int, trees: int, leaf: int, seed: int = 0) -> DataFrame:
    """``id`` and ``found``: the nearest vectors in the same leaf of any tree and the same part.

    Overfull leaves are cut into chunks, in every tree another way.
    """
    bits = max(0, round(math.log2(max(1, vectors.count()) / leaf)))
    coded = tree_leaves(vectors, trees, bits, seed)
    sizes = coded.groupBy("part", "leaf").agg(F.count("*").alias("members"), F.ceil(F.count("*") / (2 * leaf)).alias("chunks"))
    sizes = sizes.withColumnRenamed("part", "_part")
    placed = coded.join(sizes, ["leaf"]).where(F.col("part").eqNullSafe(F.col("_part")))
    drawn = F.xxhash64("id", "leaf")
    shared = F.pmod(F.xxhash64(drawn), "members") < SHARED
    chunks = F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array(F.pmod(drawn, "chunks")))
    placed = placed.select("id", "part", "leaf", F.explode(chunks).alias("chunk"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids = np.stack(rows["vector"].to_list()), rows["id"].to_numpy()
        cost = -(x @ x.T)
        np.fill_diagonal(cost, np.inf)
        k = min(keep, len(ids) - 1)
        near = np.argpartition(cost, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
        costs = np.take_along_axis(cost, near, axis=1)
        return pd.DataFrame({"id": ids, "costs": list(costs), "others": list(ids[near])})

    members = placed.join(vectors.select("id", F.col("vector").cast("array<float>")), "id")
    lists = members.groupBy("part", "leaf", "chunk").applyInPandas(compare, "id long, costs array<double>, others array<long>")
    all_trees = [F.flatten(F.collect_list(c)).alias(c) for c in ("costs", "others")]
    merged = lists.groupBy("id").agg(*all_trees).select("id", _merged(keep)("costs", "others").alias("m"))
    return merged.select("id", _found("m.costs", "m.others").alias("found"))


def descend(graph: DataFrame, vectors: DataFrame, width: int, keep: int) -> DataFrame:
    """``graph`` (``id, found, opened``) after one round of descent.

    Every vector brings together its best ``width`` members that it hasn't
    opened yet.  They are compared with each other and with it, and each takes
    in what is nearer than the last member of its own list.
    """
    graph = graph.withColumn("next", F.slice(F.array_except("found.id", "opened"), 1, width))
    last = F.when(F.size("found") >= keep, F.element_at("found.cost", -1)).otherwise(float("inf"))
    known = vectors.select("id", F.col("vector").cast("array<float>")).join(graph.select("id", last.alias("last")), "id")
    groups = 1 + vectors.count() // GROUPED_VECTORS
    met = graph.where(F.size("next") > 0).select(F.col("id").alias("node"), F.explode(F.array_append("next", F.col("id"))).alias("id"))
    met = met.join(known, "id").withColumn("group", F.pmod(F.xxhash64("node"), F.lit(groups)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        ids, last, x = rows["id"].to_numpy(), rows["last"].to_numpy(), np.stack(rows["vector"].to_list())
        _, first, members = np.unique(rows["node"], return_index=True, return_counts=True)
        nearer = []
        for n in np.unique(members):  # all groups of one size at once
            at = first[members == n][:, None] + np.arange(n)
            cost = -(x[at] @ x[at].transpose(0, 2, 1))
            cost[:, np.arange(n), np.arange(n)] = np.inf
            group, one, two = np.nonzero(cost < last[at][:, :, None])
            nearer.append(pd.DataFrame({"id": ids[at[group, one]], "cost": cost[group, one, two], "other": ids[at[group, two]]}))
        return pd.concat(nearer).drop_duplicates(["id", "other"])

    new = met.groupBy("group").applyInPandas(compare, "id long, cost double, other long")
    new = new.groupBy("id").agg(F.collect_list("cost").alias("costs"), F.collect_list("other").alias("others"))
    both = [F.concat(old, F.coalesce(c, F.array().cast(kind))) for old, c, kind in (("found.cost", "costs", "array<double>"), ("found.id", "others", IDS))]
    merged = graph.join(new, "id", "left").select("id", _merged(keep)(*both).alias("m"), F.concat("opened", "next").alias("opened"))
    return materialize(merged.select("id", _found("m.costs", "m.others").alias("found"), "opened"), "graph")


def neighbour_graph(vectors: DataFrame, keep: int = 24, trees: int = 8, leaf: int = 1600, settled: float = 0.1) -> DataFrame:
    """``id`` and ``found``, about the ``keep`` nearest vectors of every vector.

    Descent ends with the round that renews at most a share ``settled`` of all
    list members.
    """
    graph = materialize(leaf_lists(vectors, keep, trees, leaf).withColumn("opened", F.array().cast(IDS)), "graph")
    while True:
        better = descend(graph, vectors, width=8, keep=keep)
        both = better.join(graph.select("id", F.col("found.id").alias("before")), "id")
        renewed = both.agg(F.try_divide(F.sum(F.size(F.array_except("found.id", "before"))), F.sum(F.size("found")))).first()[0]
        graph = better
        if (renewed or 0) <= settled:
            return graph.select("id", "found")


def compare_with_all(queries: DataFrame, vectors: DataFrame, nearest: int) -> DataFrame:
    """``id`` and ``found``, the true ``nearest`` vectors of each of the ``queries``.

    The queries are held in memory, so they must be few.
    """
    asked = queries.select("id", "vector").toPandas()

    def compare(batches):
        ids = asked["id"].to_numpy()
        best, others = np.full((len(ids), nearest), np.inf), np.full((len(ids), nearest), -1)
        for batch in batches:
            if len(ids):
                new = batch["id"].to_numpy()
                costs = -(np.stack(asked["vector"].to_list()) @ np.stack(batch["vector"].to_list()).T)
                costs[ids[:, None] == new] = np.inf
                costs, near = np.hstack([best, costs]), np.hstack([others, np.broadcast_to(new, costs.shape)])
                at = np.argpartition(costs, nearest - 1, axis=1)[:, :nearest]
                best, others = np.take_along_axis(costs, at, axis=1), np.take_along_axis(near, at, axis=1)
        if len(ids):
            yield pd.DataFrame({"id": ids, "costs": list(best), "others": list(others)})

    found = vectors.select("id", "vector").mapInPandas(compare, "id long, costs array<double>, others array<long>")
    found = found.groupBy("id").agg(F.flatten(F.collect_list(_found())).alias("found"))
    known = F.filter("found", lambda hit: hit["cost"] < float("inf"))
    return found.select("id", F.slice(F.array_sort(known), 1, nearest).alias("found"))


def _packed(vectors: DataFrame, rows: int, known: Column) -> DataFrame:
    """Blocks of about ``rows`` vectors: ``ids``, ``x``, ``last`` and ``known`` as bytes."""
    blocks = 1 + vectors.count() // rows
    placed = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), "id", "vector", "last", known.alias("known"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        x, known = (np.stack(rows[c].to_list()).tobytes() for c in ("vector", "known"))
        return pd.DataFrame({"ids": [rows["id"].to_numpy().tobytes()], "x": [x], "last": [rows["last"].to_numpy().tobytes()], "known": [known]})

    return materialize(placed.groupBy("block").applyInPandas(pack, "ids binary, x binary, last binary, known binary"), "blocks")


def missed_neighbours(lists: DataFrame, vectors: DataFrame, nearest: int) -> DataFrame:
    """``id`` and ``found``: what is nearer than the last of ``nearest`` members of a list, but not in it.

    ``lists`` holds ``id, vector, found``.  Blocks of them meet all blocks of
    vectors.  Blocks are read, not shuffled, and only hits are kept.
    """
    last = F.when(F.size("found") >= nearest, F.element_at("found.cost", nearest)).otherwise(float("inf"))
    known = F.slice(F.concat(F.array("id"), F.col("found.id"), F.array_repeat("id", nearest)), 1, nearest + 1)
    asked = _packed(lists.withColumn("last", last), BLOCK_VECTORS // 2, known)
    held = _packed(vectors.withColumn("last", F.lit(0.0)), BLOCK_VECTORS, F.array().cast(IDS)).select(F.col("ids").alias("others"), F.col("x").alias("y"))

    def compare(pair):
        ids, others = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["others"], np.int64)
        x, y = np.frombuffer(pair["x"]).reshape(len(ids), -1), np.frombuffer(pair["y"]).reshape(len(others), -1)
        known = np.frombuffer(pair["known"], np.int64).reshape(len(ids), -1)
        costs = -(x @ y.T)
        asks, at = np.nonzero(costs <= np.frombuffer(pair["last"])[:, None])
        new = (known[asks] != others[at][:, None]).all(axis=1)
        asks, at = asks[new], at[new]
        order = np.lexsort([at, costs[asks, at], asks])  # others ascend, so ties go to the smaller id
        asks, at = asks[order], at[order]
        best = np.arange(len(asks)) - np.searchsorted(asks, asks) < nearest
        asks, at = asks[best], at[best]
        return zip(ids[asks].tolist(), costs[asks, at].tolist(), others[at].tolist(), strict=True)

    # Plain rows reach Python a few at a time, Arrow's by thousands whatever their size.
    hits = vectors.sparkSession.createDataFrame(asked.crossJoin(held).rdd.flatMap(compare), "id long, cost double, other long", verifySchema=False)
    return hits.groupBy("id").agg(F.collect_list(F.struct("cost", F.col("other").alias("id"))).cast(FOUND).alias("found"))


def search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, nearest: int, recall: float = 0.95, audited: int = 200) -> DataFrame:
    """``id`` and ``found``, the ``nearest`` vectors found for each indexed query ``id``.

    The graph's lists are the answer if ``audited`` of the queries have a share
    ``recall`` of their true neighbours there.  Otherwise all queries are
    compared with all vectors for what their lists lack.
    """
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(audited)
    true = compare_with_all(sample, vectors, nearest).where(F.size("found") > 0)
    true = true.select("id", F.size("found").alias("n"), F.element_at("found.cost", -1).alias("last"))
    queries = queries.select("id", "vector")
    listed = queries.join(graph, "id").select("id", "vector", F.explode("found.id").alias("other"))
    listed = listed.join(vectors.select(F.col("id").alias("other"), F.col("vector").alias("y")), "other")
    product = F.aggregate(F.zip_with("vector", "y", lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    exact = listed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct((-product).alias("cost"), F.col("other").alias("id")))).cast(FOUND).alias("found"))
    lists = queries.join(exact, "id", "left").withColumn("found", F.coalesce("found", F.array().cast(FOUND)))
    lists = materialize(lists, "lists")
    near = F.filter(F.slice("found", 1, nearest), lambda hit: hit["cost"] <= F.col("last") + 1e-9)
    reached = lists.join(true, "id").agg(F.sum(F.size(near)) / F.sum("n")).first()[0]
    if reached is not None and reached < recall:
        missed = missed_neighbours(lists, vectors, nearest).withColumnRenamed("found", "missed")
        both = F.array_sort(F.concat("found", F.coalesce("missed", F.array().cast(FOUND))))
        lists = materialize(lists.join(missed, "id", "left").select("id", both.alias("found")), "lists")
    return lists.select("id", F.slice("found", 1, nearest).alias("found"))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, nearest: int) -> DataFrame:
    """``id, rank, other, score``: the ``nearest`` of ``vectors`` (``id, vector, part``) for the ``queries`` among them, by inner product."""
    vectors = usable_vectors(vectors)
    distinct = vectors.groupBy("part", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct")
    nodes = distinct.select("id", "vector", "part")
    asked = vectors.join(queries.select("id"), "id", "left_semi").select(F.col("id").alias("query"), "part", "vector")
    asked = materialize(asked.join(distinct, ["part", "vector"]).select("query", "id", "vector"), "queries")

    graph = neighbour_graph(nodes, keep=max(24, nearest))
    found = search(asked.select("id", "vector").dropDuplicates(["id"]), graph, nodes, nearest)

    # A query may be one of several copies, which are its neighbours too.
    itself = F.struct(-F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x).alias("cost"), "id")
    hits = asked.join(found, "id", "left").select("query", F.explode(F.array_append(F.coalesce("found", F.array().cast(FOUND)), itself.cast("struct<cost:double,id:long>"))).alias("hit"))
    repeated = materialize(distinct.where("copies > 1").select("part", "vector", F.col("id").alias("first")), "repeated")
    order = F.row_number().over(Window.partitionBy("first").orderBy("id"))
    copies = vectors.join(repeated, ["part", "vector"]).select("first", "id").withColumn("at", order).where(F.col("at") <= nearest + 1)
    copies = materialize(copies.where("id <> first").groupBy("first").agg(F.collect_list("id").alias("ids")), "copies")
    members = F.explode(F.array_append(F.coalesce("ids", F.array().cast(IDS)), F.col("hit.id"))).alias("other")
    each = hits.join(copies, F.col("hit.id") == F.col("first"), "left").select("query", F.col("hit.cost").alias("cost"), members)
    rank = F.row_number().over(Window.partitionBy("query").orderBy("cost", "other"))
    ranked = each.where("query <> other").withColumn("rank", rank).where(F.col("rank") <= nearest)
    return ranked.select(F.col("query").alias("id"), "rank", "other", (-F.col("cost")).alias("score"))
