"""Array expressions over one nested recording row.

A recording stores its stage annotations as two parallel arrays: onsets in
seconds (``annot_time``) and stage codes (``annot_stage``).  The label of
second ``t`` is found by run-length decoding those arrays in array order:
pair ``i`` (except the last) contributes its stage ``max(0, onset[i+1] -
onset[i])`` times, and the runs are concatenated from second 0, whatever the
first onset is.  Nothing is sorted; the last pair only ends the run before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnus.schema import CHANNEL_COLUMNS

_INT_MAX = 2147483647


def pair_count(time: str = "annot_time", stage: str = "annot_stage") -> Column:
    """Number of (stage, onset) pairs: the shorter of the two arrays."""
    return F.least(F.size(time), F.size(stage))


def label_array(
    time: str = "annot_time",
    stage: str = "annot_stage",
    cap: Column | None = None,
) -> Column:
    """One stage label per second, from second 0.

    ``cap`` bounds each run; callers that only need the first ``n`` labels pass
    ``n`` so that a corrupt, huge onset gap cannot blow up the array.
    """
    m = pair_count(time, stage)
    times = F.col(time)

    def run(s: Column, i: Column) -> Column:
        length = F.greatest(times[i + 1] - times[i], F.lit(0))
        length = F.least(length, cap if cap is not None else F.lit(_INT_MAX))
        return F.array_repeat(s, length.cast("int"))

    return F.flatten(F.transform(F.slice(stage, 1, F.greatest(m - 1, F.lit(0))), run))


def shortest_length(*arrays: str | Column) -> Column:
    """Shortest length among the given arrays (the seven channels by default)."""
    cols = arrays or CHANNEL_COLUMNS
    return F.least(*[F.size(c) for c in cols])


def label_count(time: str = "annot_time", stage: str = "annot_stage") -> Column:
    """Length of ``label_array`` without building it."""
    m = pair_count(time, stage)
    times = F.col(time)
    gaps = F.transform(
        F.slice(time, 1, F.greatest(m - 1, F.lit(0))),
        lambda x, i: F.greatest(times[i + 1] - x, F.lit(0)),
    )
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)
