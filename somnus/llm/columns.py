"""Results beside a table's own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_results(rows: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """``rows`` with the fields ``names`` of ``result``; they replace columns of the same name."""
    both = rows.select(F.struct("*").alias("row"), result.alias("found"))
    own = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in names]
    return both.select(*own, *[F.col("found")[name].alias(name) for name in names])
