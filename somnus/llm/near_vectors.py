"""Groups of nearly equal vectors.

Equal vectors are one vector with a weight.  Leaves of random hyperplane trees
bring near vectors together: two vectors at an angle ``a`` share a leaf of
``b`` planes with a chance of ``(1 - a / pi) ** b``, whatever the data, so the
number of trees follows from the share of links that may be missed.  A leaf
tells which of its members are linked directly or through others; no list of
neighbours is kept that a tight group could fill.

Overfull leaves are first cut into chunks, in every tree another way, which
joins large groups at the cost of their size.  Then the chunks are compared
with each other, except for members already known to be in one group.

The groups are compared exactly in blocks for the number of links.  An audit
compares some vectors with all others and asks for more trees if links are missing.

* Vectors that can't be compared (see ``neighbours``) and those without a
  label link with nothing and are kept.
* Ids must be unique and are returned once for each row; ties play no part.
* An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.llm.blocks import block_pairs, joining_links
from somnus.llm.components import connected_components
from somnus.llm.neighbours import tree_leaves, usable_vectors
from somnus.session import materialize

BLOCK = 1000
#: Error of single precision that the first links may have.
SLACK = 1e-4


def near_groups(vectors: DataFrame, threshold: float = 0.98, leaf: int = 800, missed: float = 1e-4) -> DataFrame:
    """``id, n_links, component_id`` of every row of ``vectors`` (``id, vector, label``).

    Only vectors with the same label are compared, by cosine.  ``missed`` is
    the chance that a link of just the threshold, with no other way between
    its two vectors, isn't found.
    """
    usable = usable_vectors(vectors.where("label is not null").select("id", "vector", F.col("label").alias("part")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    unit = materialize(usable.withColumn("_length", length).select("id", F.transform("vector", lambda x: x / F.col("_length")).alias("vector"), "part"), "unit")
    distinct = materialize(unit.groupBy("part", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    clusters = _clusters(distinct, threshold - SLACK, leaf, missed)
    members = block_pairs(clusters, BLOCK).join(distinct.select("id", "vector", "copies"), "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids, block = np.stack(rows["vector"].to_list()), rows["id"].to_numpy(), rows["block"].to_numpy()
        linked = x @ x.T >= threshold
        pair = rows["pair"].iloc[0]
        counted = linked & (block[:, None] != block) if pair["i"] != pair["j"] else linked & ~np.eye(len(ids), dtype=bool)
        to = dict(joining_links(ids, linked))
        return pd.DataFrame({"id": ids, "n": counted @ rows["copies"].to_numpy(), "to": [to.get(i, i) for i in ids.tolist()]})

    links = materialize(members.groupBy("component", "pair").applyInPandas(compare, "id long, n long, to long"), "links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    repeated = distinct.where("copies > 1").select("part", "vector", F.col("id").alias("first"), (F.col("copies") - 1).alias("others"))
    copies = unit.join(materialize(repeated, "repeated"), ["part", "vector"]).select("id", "first", "others")
    rows = materialize(vectors.select("id").join(copies, "id", "left").withColumn("first", F.coalesce("first", "id")), "rows")
    found = rows.join(counts.withColumnRenamed("id", "first"), "first", "left").join(components.withColumnRenamed("id", "first"), "first", "left")
    n_links = F.coalesce("n", F.lit(0)) + F.coalesce("others", F.lit(0))
    return found.select("id", n_links.alias("n_links"), F.coalesce("component", "first").alias("component_id"))


def _clusters(vectors: DataFrame, threshold: float, leaf: int, missed: float) -> DataFrame:
    """``id`` and ``component`` of the vectors that links of at least ``threshold`` join."""
    largest = vectors.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, round(math.log2(largest / leaf)))
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** bits
    trees = math.ceil(math.log(missed) / math.log1p(-together)) if together < 1 else 1
    coded = tree_leaves(vectors, trees, bits)
    sizes = materialize(coded.groupBy("part", "leaf").agg(F.ceil(F.count("*") / (2 * leaf)).alias("chunks")), "sizes")
    placed = materialize(coded.join(sizes, ["part", "leaf"]), "placed")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, ids = np.stack(rows["vector"].to_list()).astype(np.float32), rows["id"].to_numpy()
        linked = x @ x.T >= threshold
        some = np.flatnonzero(linked.sum(axis=1) > 1)
        joined = joining_links(ids[some], linked[np.ix_(some, some)]) if len(some) else []
        return pd.DataFrame(np.array(joined, np.int64).reshape(-1, 2), columns=["a", "b"])

    def links(members: DataFrame, *place: str) -> DataFrame:
        return materialize(members.join(vectors.select("id", "vector"), "id").groupBy(*place).applyInPandas(compare, "a long, b long"), "links")

    chunk = F.pmod(F.xxhash64("id", "leaf"), "chunks").alias("chunk")
    inside = links(placed.select("id", "part", "leaf", chunk), "part", "leaf", "chunk")
    overfull = placed.where("chunks > 1")
    if not overfull.take(1):
        return connected_components(inside)
    across = links(_across(overfull, connected_components(inside)), "part", "leaf", "pair")
    return connected_components(inside.unionByName(across))


def _across(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, part, leaf, pair``: members once for each block of their leaf that may hold new links for them.

    A group with more than a block of members in a leaf has its own blocks
    there, which aren't compared with each other.
    """
    own = F.coalesce("component", "id").alias("group")
    known = materialize(members.join(groups, "id", "left").select("id", "part", "leaf", own), "known")
    large = known.groupBy("part", "leaf", "group").count().where(F.col("count") > BLOCK).select("part", "leaf", "group", F.lit(True).alias("large"))
    known = known.join(materialize(large, "large"), ["part", "leaf", "group"], "left").withColumn("large", F.coalesce("large", F.lit(False)))
    known = materialize(known.withColumn("group", F.when(F.col("large"), F.col("group")).otherwise(0)), "known")
    sizes = materialize(known.groupBy("part", "leaf", "large", "group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "sizes")
    numbered = sizes.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = materialize(numbered.groupBy("part", "leaf").agg(F.collect_list(F.struct("large", "group", "k")).alias("others")), "blocks")
    block = F.struct("large", "group", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("k")).alias("block")
    placed = known.join(sizes, ["part", "leaf", "large", "group"]).select("id", "part", "leaf", block).join(others, ["part", "leaf"])
    new = F.filter("others", lambda o: ~(o["large"] & F.col("block.large") & (o["group"] == F.col("block.group"))))
    pair = F.transform(new, lambda o: F.struct(F.least("block", o).alias("i"), F.greatest("block", o).alias("j")))
    return placed.select("id", "part", "leaf", F.explode(pair).alias("pair"))


def audited_groups(vectors: DataFrame, threshold: float = 0.98, leaf: int = 800, missed: float = 1e-4, audited: int = 200) -> DataFrame:
    """``near_groups`` after an audit: ``audited`` vectors are compared with all others.

    If one of them lacks a link, the groups are formed again with a chance of
    missing links that is a hundredth of the last.
    """
    queries = vectors.select("id").orderBy(F.xxhash64("id"), "id").limit(audited)
    while True:
        groups = materialize(near_groups(vectors, threshold, leaf, missed), "groups")
        if not audit_links(vectors, groups, queries, threshold + 1e-9).where("n_links < n_true").take(1):
            return groups
        missed /= 100


def audit_links(vectors: DataFrame, groups: DataFrame, queries: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``id, n_links, n_true`` of the ``queries`` (``id``): links in ``groups``, and those found by comparing with every vector.

    The queries are held in memory, so they must be few; the time grows with
    the number of vectors only.
    """
    usable = usable_vectors(vectors.where("label is not null").select("id", "vector", F.col("label").alias("part")))
    unit = lambda x: (x := np.stack(x.to_list())) / np.linalg.norm(x, axis=1)[:, None]
    asked = usable.join(queries.select("id"), "id").toPandas()
    asked = {part: (rows["id"].to_numpy(), unit(rows["vector"])) for part, rows in asked.groupby("part")}

    def count(batches):
        for batch in batches:
            for part, rows in batch.groupby("part"):
                if part in asked:
                    ids, x = asked[part]
                    yield pd.DataFrame({"id": ids, "n": (x @ unit(rows["vector"]).T >= threshold).sum(axis=1)})

    true = usable.mapInPandas(count, "id long, n long").groupBy("id").agg((F.sum("n") - 1).alias("n_true"))
    return groups.join(true, "id").select("id", "n_links", "n_true")
