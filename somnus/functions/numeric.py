"""Numeric rules that must match the stored data exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes null, so that aggregates skip it as pandas does."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def half_even_long(col: Column) -> Column:
    """Round half to even and return a long (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(col, 0).cast("long")
