"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, of every linked id.

    ``links`` holds ids ``a`` and ``b``.  Every round passes the smallest known
    id on to the neighbours, then follows it to that id's own smallest, which
    halves the way that is left.  All inputs of a join are written tables, so
    that Spark can split the links of a node that has very many.
    """
    way = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    both = links.where("a <> b").select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("way"))  # reads links once
    edges = materialize(both.select("way.*").distinct(), "links")
    labels = materialize(edges.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        heard = edges.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("component"))
        least = materialize(labels.unionByName(heard).groupBy("id").agg(F.min("component").alias("component"), (F.min("component") < F.max("component")).alias("changed")), "labels")
        if not least.where("changed").take(1):
            return labels
        further = least.select(F.col("id").alias("component"), F.col("component").alias("further"))
        labels = materialize(least.join(further, "component", "left").select("id", F.coalesce("further", "component").alias("component")), "labels")
