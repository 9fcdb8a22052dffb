"""Study-wide stages for recordings that number their stages per night, and sleep figures built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.functions.ids import recording_id
from somnus.operators.labels import stage_runs

WAKE = 0
SLEEP = (1, 2, 3, 4, 5)  # stages 1 to 4 and REM


def study_codes(texts: DataFrame, codebook: DataFrame) -> DataFrame:
    """``recording_id, stage, study_stage``: what each night's own codes mean study-wide.

    ``texts`` names the text behind every code of a night, ``codebook`` the
    study-wide code of every text, letter by letter.  Codes without a text, with
    different ones, or with one that the codebook lacks are left out.
    """
    distinct = texts.select(recording_id().alias("recording_id"), F.col("annot_stage").alias("stage"), "description").distinct()
    clear = distinct.groupBy("recording_id", "stage").agg(F.count("*").alias("n"), F.min("description").alias("description"))
    book = codebook.select("description", F.col("stage_code").cast("long").alias("study_stage"))
    return clear.where("n = 1").join(F.broadcast(book), "description").select("recording_id", "stage", "study_stage")


def with_study_stages(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``rows`` with their ``stage`` made study-wide; rows whose code has no such stage are left out."""
    return rows.join(codes, ["recording_id", "stage"]).withColumn("stage", F.col("study_stage")).select(*rows.columns)


def sleep_architecture(recordings: DataFrame, codes: DataFrame) -> DataFrame:
    """Minutes in every stage, minutes until sleep, and the share of sleep, per recording.

    Movement and unscored seconds count as labelled only.  A night with a
    labelled second of unknown stage has its labelled minutes and nothing else.
    """
    keys = [c for c in stage_runs(recordings).columns if c not in ("start", "seconds", "stage")]
    runs = stage_runs(recordings).join(codes, ["recording_id", "stage"], "left")
    asleep = F.col("study_stage").isin(*SLEEP)
    minutes = {"wake_min": WAKE, "stage1_min": 1, "stage2_min": 2, "stage3_min": 3, "stage4_min": 4, "rem_min": 5}
    nights = runs.groupBy(*keys).agg(
        F.sum("seconds").alias("labelled"),
        F.bool_and(F.col("study_stage").isNotNull()).alias("known"),
        F.min(F.when(asleep, F.col("start"))).alias("onset"),
        F.sum(F.when(asleep, F.col("seconds")).otherwise(0)).alias("asleep"),
        *[F.sum(F.when(F.col("study_stage") == stage, F.col("seconds")).otherwise(0)).alias(name) for name, stage in minutes.items()],
    )
    # Recordings without any labelled second have a row too.
    every = recordings.select(*keys).join(nights, keys, "left")
    known = F.coalesce("known", F.lit(True))
    return every.select(
        *keys,
        (F.coalesce("labelled", F.lit(0)) / 60).alias("labelled_min"),
        *[F.when(known, F.coalesce(name, F.lit(0)) / 60).alias(name) for name in minutes],
        F.when(known, F.col("onset") / 60).alias("sleep_onset_latency_min"),
        F.when(known, F.col("asleep") / F.col("labelled")).alias("sleep_efficiency"),
    )
