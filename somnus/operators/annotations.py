"""From hypnogram annotations to per-recording stage events.

Annotations are attached to the signal file their hypnogram is paired
with, cropped to the recording (``L`` = records x record seconds), cleared
of artefact markers (texts starting 'bad' or 'edge', any case) and turned
into sample positions at 100 Hz, rounded half to even.  Stage codes are
either the per-night ranks of the sorted distinct texts (as existing
recordings store them) or study-wide codes from a codebook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.functions.numeric import half_even_long
from somnus.schema import DECIMATION_RATE


def crop_annotations(annotations: DataFrame, pairs: DataFrame, signal_headers: DataFrame) -> DataFrame:
    """Annotations of each paired, complete signal file, cropped to its length.

    ``annotations``: path, pos, onset_s, duration_s, description (hypnograms);
    ``pairs``: psg_path, hypnogram_path; ``signal_headers``: path,
    n_records, record_seconds, complete (signal files).
    """
    lengths = signal_headers.where("complete").select(
        F.col("path").alias("psg_path"), (F.col("n_records") * F.col("record_seconds")).alias("_L")
    )
    paired = pairs.where(F.col("hypnogram_path").isNotNull()).select("psg_path", "hypnogram_path").join(lengths, "psg_path")
    joined = annotations.join(paired, annotations["path"] == paired["hypnogram_path"])
    duration = F.coalesce(F.col("duration_s"), F.lit(0.0))
    end = F.col("onset_s") + duration
    kept = joined.where((F.col("onset_s") <= F.col("_L")) & (end >= 0))
    onset = F.greatest(F.col("onset_s"), F.lit(0.0))
    return kept.select(
        "psg_path",
        "pos",
        onset.alias("onset_s"),
        (F.least(end, F.col("_L")) - onset).alias("duration_s"),
        "description",
    )


def is_artefact(description: str = "description") -> F.Column:
    lowered = F.lower(F.col(description))
    return lowered.startswith("bad") | lowered.startswith("edge")


def annotations_to_events(cropped: DataFrame, rate: int = DECIMATION_RATE) -> DataFrame:
    """Stage events at sample positions; artefact annotations are skipped."""
    return cropped.where(~is_artefact()).select(
        "psg_path",
        "pos",
        "description",
        "onset_s",
        half_even_long(F.col("onset_s") * rate).alias("onset_sample"),
    )


def rescale_onsets(events: DataFrame, rate: int = DECIMATION_RATE) -> DataFrame:
    """Whole seconds of each event's sample position, rounded half to even."""
    return events.select("psg_path", "pos", half_even_long(F.col("onset_sample") / rate).alias("annot_time"))


def encode_stage_labels(events: DataFrame) -> DataFrame:
    """Per signal file, its distinct texts sorted by code point, numbered from 1."""
    texts = events.groupBy("psg_path").agg(F.array_sort(F.collect_set("description")).alias("_texts"))
    return texts.select("psg_path", F.posexplode("_texts").alias("_i", "description")).select(
        "psg_path", "description", (F.col("_i") + 1).cast("long").alias("code")
    )


def encode_stage_codebook(events: DataFrame, codebook: DataFrame) -> DataFrame:
    """Events with the study-wide code of their exact text (null when unknown).

    The codebook is a fixed dimension table of a few rows, so it is broadcast.
    """
    book = codebook.select("description", "stage_code", "aasm_stage")
    return events.join(F.broadcast(book), "description", "left").select(
        "psg_path", "pos", "description", "stage_code", "aasm_stage"
    )


def annotation_arrays(events: DataFrame, codebook: DataFrame | None = None, rate: int = DECIMATION_RATE) -> DataFrame:
    """Per signal file: ``annot_time`` and ``annot_stage`` in onset order (ties: file order).

    Without a codebook a stage is the rank of its text among the file's
    sorted distinct texts; with one, its study-wide code, and texts the
    codebook lacks are dropped.  One aggregation per file.
    """
    if codebook is not None:
        book = codebook.select("description", F.col("stage_code").cast("long").alias("_code"))
        events = events.join(F.broadcast(book), "description")
    else:
        events = events.withColumn("_code", F.lit(None).cast("long"))
    grouped = events.groupBy("psg_path").agg(
        F.array_sort(F.collect_list(F.struct("onset_s", "pos", "onset_sample", "description", "_code"))).alias("_e")
    )
    texts = F.array_sort(F.array_distinct(F.transform("_e", lambda e: e["description"])))
    stage = (
        (lambda e: F.array_position(F.col("_texts"), e["description"]))
        if codebook is None
        else (lambda e: e["_code"])
    )
    return grouped.withColumn("_texts", texts).select(
        "psg_path",
        F.transform("_e", lambda e: half_even_long(e["onset_sample"] / rate)).alias("annot_time"),
        F.transform("_e", stage).alias("annot_stage"),
    )


def annotation_text_inventory(annotations: DataFrame, codebook: DataFrame) -> DataFrame:
    """Every distinct annotation text: counts, codebook membership, artefact flag."""
    per_text = annotations.groupBy("description").agg(
        F.count(F.lit(1)).alias("n_annotations"), F.count_distinct("path").alias("n_files")
    )
    book = codebook.select("description", F.lit(True).alias("_known"))
    return per_text.join(F.broadcast(book), "description", "left").select(
        "description",
        "n_annotations",
        "n_files",
        F.coalesce("_known", F.lit(False)).alias("in_codebook"),
        is_artefact().alias("artefact"),
    )
