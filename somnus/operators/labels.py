"""Stage annotations of nested recordings, in tall form: pairs, runs and seconds.

Runs stay rows until something needs single seconds, so figures over a night
cost as much as its annotations, not its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.functions.labels import pair_count
from somnus.operators.validation import ROW_KEY

PIECE_SECONDS = 1 << 16


def _keys(rows: DataFrame) -> list[str]:
    return ["recording_id"] + ([ROW_KEY] if ROW_KEY in rows.columns else [])


def zip_annotations(rows: DataFrame) -> DataFrame:
    """One row per (stage, onset) pair, in array order, cut to the shorter array."""
    m = pair_count()
    return rows.select(
        *_keys(rows),
        F.posexplode(F.slice("annot_time", 1, m)).alias("pos", "onset"),
        "annot_stage",
    ).select(*_keys(rows), "pos", "onset", F.col("annot_stage")[F.col("pos")].alias("stage"))


def annotation_durations(rows: DataFrame) -> DataFrame:
    """Each pair with its run length: next onset minus its own (null for the last)."""
    m = pair_count()
    return rows.select(
        *_keys(rows),
        m.alias("_m"),
        "annot_time",
        "annot_stage",
        F.posexplode(F.slice("annot_time", 1, m)).alias("pos", "onset"),
    ).select(
        *_keys(rows),
        "pos",
        "onset",
        F.col("annot_stage")[F.col("pos")].alias("stage"),
        F.when(F.col("pos") < F.col("_m") - 1, F.col("annot_time")[F.col("pos") + 1] - F.col("onset")).alias(
            "run_seconds"
        ),
    )


def stage_runs(rows: DataFrame) -> DataFrame:
    """Runs of labelled seconds, in order: first second ``start``, length ``seconds`` and ``stage``.

    A run ends where the next annotation begins; empty and negative ones, and
    the last annotation, label nothing.
    """
    runs = annotation_durations(rows).where(F.col("run_seconds") > 0)
    before = Window.partitionBy(*_keys(rows)).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("run_seconds").over(before), F.lit(0).cast("long"))
    return runs.select(*_keys(rows), start.alias("start"), F.col("run_seconds").alias("seconds"), "stage")


def expand_stage_runs(rows: DataFrame) -> DataFrame:
    """One row per labelled second t = 0, 1, 2 ... with its stage.

    Long runs are expanded piece by piece, so a corrupt onset gives many rows
    but never one huge array.
    """
    pieces = F.sequence(F.lit(0).cast("long"), F.col("seconds") - 1, F.lit(PIECE_SECONDS).cast("long"))
    cut = stage_runs(rows).select(*_keys(rows), "start", "seconds", "stage", F.explode(pieces).alias("_from"))
    last = F.least(F.col("_from") + PIECE_SECONDS, F.col("seconds")) - 1
    seconds = F.explode(F.sequence(F.col("start") + F.col("_from"), F.col("start") + last))
    return cut.select(*_keys(rows), seconds.alias("t"), "stage")
