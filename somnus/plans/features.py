"""Feature jobs over nested 1 Hz recordings (the ``night_recordings`` table).

The flagship, ``epoch_features``, turns every recording of a study into its
epoch feature table in one job: decide which rows are usable (a narrow
aggregation), expand labels and cut epochs on each recording row, and
compute the 28 statistics in one aggregation.  The other jobs expose the
intermediate steps and reports built from the same pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnus.functions.ids import file_number
from somnus.operators import epochs as E
from somnus.operators import features as FT
from somnus.operators import labels as L
from somnus.operators import quality as Q
from somnus.operators import stages as ST
from somnus.operators import validation as V
from somnus.operators.classify import scored_epochs
from somnus.schema import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS
from somnus.session import materialize, run_folder, table_path
from somnus.sources.folders import read_json_folder
from somnus.sources.outputs import replace_output
from somnus.sources.recordings import read_recordings, scan_json_recordings
from somnus.sources.sinks import read_features_csv, write_features_csv


def recordings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_recordings(spark, table_path(tables_dir, "night_recordings"))


# --- library entry points (DataFrame in, DataFrame out) ---------------------


def epoch_features(recordings: DataFrame) -> DataFrame:
    """Epoch feature table of every valid recording (one copy each)."""
    clean = V.clean_recordings(recordings)
    return clean.finish(FT.feature_table(E.prepare(clean.rows)))


def unique_recordings_features(recordings: DataFrame) -> DataFrame:
    """Features of recordings whose ids are unique by construction (no copies)."""
    rows = V.with_recording_id(recordings)
    return FT.feature_table(E.prepare(rows))


def prepared_step(recordings: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a step over the prepared, clean recordings."""
    clean = V.clean_recordings(recordings)
    return clean.finish(step(E.prepare(clean.rows)))


def clean_step(recordings: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a step over the clean recording rows."""
    clean = V.clean_recordings(recordings)
    return clean.finish(step(clean.rows))


def first_files(recordings: DataFrame, number_of_file: int = 3) -> DataFrame:
    """The one record each of files ``file_1.json`` ... ``file_<n>.json`` that is read.

    Each such file contributes its record with the smallest subject, then
    night; a file whose first place is tied by differing rows contributes
    nothing.  At most ``number_of_file`` ids per folder are chosen.
    """
    k = file_number("file_path")
    selected = recordings.where(k.between(1, number_of_file))
    firsts = V.first_record_per_file(selected).where("first_unique").select("file_path", "subject", "night")
    return selected.join(firsts, ["file_path", "subject", "night"], "left_semi")


def with_file_index(features: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``index``: the row's position within its file.

    Rows of a file are ordered by subject, night (as text), then interval.
    A file can hold many recordings (one shared results file holds a large
    share of a study), so the index is not computed by sorting each file:
    a file's recordings get offsets from a running sum over the small
    per-recording counts, and positions are then numbered per recording.
    """
    parts = features.withColumn("_parts", F.split("recording_id", r"\|")).select(
        "*",
        F.regexp_extract("recording_id", r"^(.*)\|[^|]*\|[^|]*$", 1).alias("file_path"),
        F.element_at("_parts", -2).alias("_subject"),
        F.element_at("_parts", -1).alias("_night"),
    ).drop("_parts")
    counts = parts.groupBy("file_path", "_subject", "_night", "recording_id").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_subject", "_night").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("recording_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("recording_id").orderBy("interval")
    return (
        parts.join(offsets, "recording_id")
        .withColumn("index", (F.col("_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_offset", "_subject", "_night")
    )


# --- jobs (spark, tables_dir) -----------------------------------------------


def features_to(features: DataFrame, output: str) -> DataFrame:
    """Write a feature table as CSV in ``output``, replacing earlier runs, and read it back."""
    write_features_csv(features.select(*FEATURE_COLUMNS), f"{output}/features_csv")
    return read_features_csv(features.sparkSession, f"{output}/features_csv")


def features_from_folder(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Epoch features of all JSON recording files below the folder ``root``, written to ``output``.

    Choosing the copies to use and computing the features each pass over all
    recordings, so the parsed ones are kept on the executors' disks until the
    features are written: parsing their text costs more than anything else here.
    """
    recordings = read_json_folder(spark, root).persist(StorageLevel.DISK_ONLY)
    try:
        return features_to(epoch_features(recordings), output)
    finally:
        recordings.unpersist()


def epoch_features_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Epoch features of the whole study, written as CSV and read back."""
    return features_to(epoch_features(recordings_table(spark, tables_dir)), output or run_folder(spark, "epoch_features"))


def preprocess_first_files_job(spark: SparkSession, tables_dir: str, number_of_file: int = 3) -> DataFrame:
    """Features of the first ``number_of_file`` numbered files, one record per file."""
    chosen = first_files(recordings_table(spark, tables_dir), number_of_file)
    return features_to(epoch_features(chosen), run_folder(spark, "preprocess_first_files"))


def export_features_csv_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Features with a per-file index, written as one CSV data set in file order.

    The CSV leads with the index under an empty header, followed by the 32
    published columns; files follow their number K of ``file_K.json``.
    """
    output = output or run_folder(spark, "export_features_csv")
    features = materialize(epoch_features(recordings_table(spark, tables_dir)), "features")
    table = with_file_index(features).select("file_path", "index", *FEATURE_TABLE_COLUMNS)
    stored = spark.read.parquet(replace_output(table, f"{output}/table"))
    ordered = stored.orderBy(file_number("file_path").asc_nulls_last(), "file_path", "index")
    published = ordered.select(F.col("index").alias(""), *FEATURE_TABLE_COLUMNS)
    replace_output(published, f"{output}/features_csv", "csv", header="true", emptyValue="")
    return stored


def epoch_features_unique_nights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with each night counted once, whichever files deliver it."""
    rows = recordings_table(spark, tables_dir)
    chosen = V.dedupe_recordings(rows).select("recording_id")
    return epoch_features(rows).join(chosen, "recording_id", "left_semi")


def scan_json_recordings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_json_recordings(recordings_table(spark, tables_dir))


def validate_recordings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defects of every recording, written as a table and read back."""
    out = f"{run_folder(spark, 'validate_recordings')}/problems"
    V.validate_recordings(recordings_table(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def dedupe_recordings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.dedupe_recordings(recordings_table(spark, tables_dir))


def first_record_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.first_record_per_file(recordings_table(spark, tables_dir))


def duplicate_nights_across_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.duplicate_nights_across_files(recordings_table(spark, tables_dir))


def zip_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_step(recordings_table(spark, tables_dir), L.zip_annotations)


def annotation_durations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_step(recordings_table(spark, tables_dir), L.annotation_durations)


def expand_stage_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_step(recordings_table(spark, tables_dir), L.expand_stage_runs)


def labelled_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.labelled_samples)


def trim_edge_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.trim_edge_samples)


def assign_epochs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.assign_epochs)


def epoch_row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.epoch_row_count)


def epoch_distinct_stages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.epoch_distinct_stages)


def find_mixed_epochs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.find_mixed_epochs)


def find_short_epochs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.find_short_epochs)


def drop_mixed_epochs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.drop_mixed_epochs)


def drop_short_epochs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.drop_short_epochs)


def epoch_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.epoch_audit)


def epoch_loss_by_stage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_step(recordings_table(spark, tables_dir), E.epoch_loss_by_stage)


def _statistic_job(statistic: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return prepared_step(recordings_table(spark, tables_dir), lambda p: FT.single_statistic(p, statistic))

    job.__name__ = f"epoch_{statistic}_job"
    job.__doc__ = f"The {statistic} of every channel over every kept epoch."
    return job


epoch_mean_job = _statistic_job("mean")
epoch_std_job = _statistic_job("std")
epoch_max_job = _statistic_job("max")
epoch_min_job = _statistic_job("min")


def recording_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.recording_quality_report(recordings_table(spark, tables_dir))


def channel_night_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_step(recordings_table(spark, tables_dir), Q.channel_night_summary)


def approx_night_medians_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_step(recordings_table(spark, tables_dir), Q.approx_night_medians)


def approx_channel_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = V.clean_recordings(recordings_table(spark, tables_dir))
    rows = clean.rows if clean.chosen is None else clean.rows.join(
        clean.chosen, ["recording_id", V.ROW_KEY], "left_semi"
    )
    return Q.approx_channel_quantiles(rows.drop(V.ROW_KEY))


def features_by_subject_night_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.features_by_subject_night(epoch_features(recordings_table(spark, tables_dir)))


def study_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the codes of every recording mean study-wide, from the delivered texts and the codebook."""
    texts, codebook = (spark.read.parquet(table_path(tables_dir, name)) for name in ("night_stage_texts", "stage_codebook"))
    return materialize(ST.study_codes(texts, codebook), "study_codes")


def study_stage_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch features whose stages mean the same in every night."""
    return ST.with_study_stages(epoch_features(recordings_table(spark, tables_dir)), study_codes(spark, tables_dir))


def epoch_features_by_codebook_json_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Epoch features of nested recordings with study-wide stages, written as CSV and read back."""
    return features_to(study_stage_features(spark, tables_dir), output or run_folder(spark, "epoch_features_by_codebook"))


def night_standardized_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored epochs with every statistic standardized within its night; nights delivered twice count once."""
    chosen = materialize(V.dedupe_recordings(recordings_table(spark, tables_dir)).select("recording_id"), "nights")
    features = scored_epochs(study_stage_features(spark, tables_dir)).join(chosen, "recording_id", "left_semi")
    return FT.standardize_nights(features).select(*FEATURE_COLUMNS)


def sleep_architecture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per stage, sleep onset latency and sleep efficiency of every recording."""
    codes = study_codes(spark, tables_dir)
    return clean_step(recordings_table(spark, tables_dir), lambda rows: ST.sleep_architecture(rows, codes))


def stage_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each night's transition counts between stages of consecutive kept epochs."""
    return prepared_step(recordings_table(spark, tables_dir), E.stage_transitions)
