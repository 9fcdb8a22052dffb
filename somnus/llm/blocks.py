"""Compare all members of each cluster with each other, in blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.session import materialize


def block_pairs(clusters: DataFrame, block_rows: int) -> DataFrame:
    """``component, pair, block, id``: every member once for each block it is to be compared with.

    ``clusters`` holds ``id`` and ``component``.  A cluster is cut into blocks
    of about ``block_rows`` members; ``pair`` names two of them (or one twice),
    ``block`` the member's own.  Small clusters have one block and one pair.
    """
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    placed = materialize(clusters.join(materialize(blocks, "blocks"), "component"), "clusters")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.transform(others, lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")))
    return placed.select("component", F.explode(pairs).alias("pair"), "block", "id")


def joining_links(ids: np.ndarray, similar: np.ndarray) -> list[tuple[int, int]]:
    """At most one link for each id, which together join all ids that ``similar`` connects."""
    np.fill_diagonal(similar, True)
    label = np.arange(len(ids))
    while True:
        least = np.where(similar, label, len(ids)).min(axis=1)
        least = np.minimum(least, least[least])
        if (least == label).all():
            return [(int(ids[i]), int(ids[j])) for i, j in enumerate(label) if i != j]
        label = least
