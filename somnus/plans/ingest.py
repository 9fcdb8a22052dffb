"""Jobs over raw EDF study files (the ``edf_files`` table).

``ingest_recordings`` turns a study into nested 1 Hz recordings, one row
per paired signal file: signal files are decoded where they are read (no
join or shuffle before decoding; only a row-local name test), hypnograms
are decoded with SQL, and the two meet in one join on the signal path after
both have been reduced.  ``edf_to_epoch_features`` feeds those recordings
straight into the feature pipeline, in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnus.operators import annotations as A
from somnus.operators import epochs as E
from somnus.operators.agreement import scorer_agreement
from somnus.operators.labels import stage_runs
from somnus.operators.spectrum import band_power
from somnus.operators.validation import with_recording_id
from somnus.schema import CHANNELS, FEATURE_COLUMNS, INGEST_COLUMNS, STUDY_PREFIX
from somnus.session import materialize, run_folder, small_side, table_path, wide_rows_reader
from somnus.sources import catalog as C
from somnus.sources import edf as D
from somnus.sources.folders import read_edf_folder
from somnus.sources.outputs import replace_output
from somnus.sources.recordings import read_ingested_json, write_recordings_json
from somnus.sources.sinks import read_features_csv, write_features_csv


def study_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_rows_reader(spark).parquet(table_path(tables_dir, "edf_files"))


def stage_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "stage_codebook"))


# --- library entry points ------------------------------------------------------


def catalog_of(files: DataFrame, prefix: str = STUDY_PREFIX) -> DataFrame:
    return C.scan_recording_files(files.select("path"), prefix)


def narrow_headers(files: DataFrame) -> DataFrame:
    """Headers of all files without their contents, written once for every later use."""
    columns = ("path", "length", "expected_length", "n_records", "record_seconds", "complete")
    return materialize(D.file_headers(files).select(*columns), "headers")


def signal_file_headers(files: DataFrame, prefix: str = STUDY_PREFIX) -> DataFrame:
    return D.file_headers(files.where(C.is_study_file(C.PSG, prefix=prefix)))


def hypnogram_annotations(files: DataFrame, prefix: str = STUDY_PREFIX) -> DataFrame:
    return D.scan_annotations(D.file_headers(files.where(C.is_study_file(C.HYPNOGRAM, prefix=prefix))))


def _channel(label: str) -> F.Column:
    return F.get(F.filter("channels", lambda c: c["channel"] == label), 0)["values"]


def ingest_recordings(
    files: DataFrame,
    codebook: DataFrame | None = None,
    signal_paths: DataFrame | None = None,
    lengths: DataFrame | None = None,
    prefix: str = STUDY_PREFIX,
) -> DataFrame:
    """Nested 1 Hz recordings of every paired, complete signal file of the study ``prefix``.

    ``codebook`` switches stage codes from per-night ranks to study-wide
    codes; ``signal_paths`` (a list of paths, broadcast when small)
    restricts which signal files are decoded; ``lengths`` (``narrow_headers``)
    spares reading the contents for the recording lengths.
    """
    pairs = C.pair_recording_files(catalog_of(files, prefix), prefix).where(F.col("hypnogram_path").isNotNull())
    signals = files.where(C.is_study_file(C.PSG, prefix=prefix))
    if signal_paths is not None:
        side = small_side(signal_paths.select("path"), "signal_paths")
        signals = signals.join(side, "path", "left_semi")
        pairs = pairs.join(side.withColumnRenamed("path", "psg_path"), "psg_path", "left_semi")
    headers = D.file_headers(signals)
    decoded = D.decode_seconds(headers)
    # Recording lengths come from the headers (SQL), so the samples are
    # decoded once, in the final join.
    if lengths is None:
        lengths = headers
    lengths = lengths.select("path", "n_records", "record_seconds", "complete")
    cropped = A.crop_annotations(hypnogram_annotations(files, prefix), pairs, lengths)
    arrays = A.annotation_arrays(A.annotations_to_events(cropped), codebook)
    # The labelling side (a few KB per night) is broadcast to the decoded signals
    # when small enough; otherwise both are shuffled on the signal path.
    side = small_side(
        pairs.join(arrays, "psg_path", "left").select("psg_path", "Subject", "Night", "annot_time", "annot_stage"),
        "labelling",
    )
    empty = F.array().cast("array<bigint>")
    return (
        decoded.join(side, decoded["path"] == side["psg_path"])
        .select(
            F.col("psg_path").alias("file_path"),
            F.col("Subject").alias("subject"),
            F.col("Night").alias("night"),
            *[_channel(c.label).alias(c.column) for c in CHANNELS],
            F.coalesce("annot_time", empty).alias("annot_time"),
            F.coalesce("annot_stage", empty).alias("annot_stage"),
        )
    )


def validate_edf_files(files: DataFrame, headers: DataFrame | None = None, prefix: str = STUDY_PREFIX) -> DataFrame:
    """One row per file and problem that keeps it out of the ingest."""
    listing = files.select("path")
    headers = narrow_headers(files) if headers is None else headers
    catalog = catalog_of(files, prefix)
    pairs = C.pair_recording_files(catalog, prefix)
    not_edf = listing.join(headers, "path", "left_anti").select("path", F.lit("not_edf").alias("problem"))
    sized = headers.select(
        "path",
        F.when(F.col("length") < F.col("expected_length"), F.lit("truncated"))
        .when(F.col("length") > F.col("expected_length"), F.lit("oversized"))
        .alias("problem"),
    ).where(F.col("problem").isNotNull())
    unmatched = listing.join(catalog, "path", "left_anti").select("path", F.lit("unmatched_name").alias("problem"))
    lonely = C.unpaired_files(catalog, pairs).select(
        "path", F.when(F.col("kind") == C.PSG, F.lit("no_hypnogram")).otherwise(F.lit("unused_hypnogram")).alias("problem")
    )
    return not_edf.unionByName(sized).unionByName(unmatched).unionByName(lonely)


def signal_file_problems(files: DataFrame, headers: DataFrame | None = None, prefix: str = STUDY_PREFIX) -> DataFrame:
    """Signal files that give no recording, with the reason (unpaired or malformed)."""
    problems = validate_edf_files(files, headers, prefix)
    return problems.where(C.is_study_file(C.PSG, prefix=prefix) & F.col("problem").isin("no_hypnogram", "truncated", "oversized", "not_edf"))


# --- jobs (spark, tables_dir) ------------------------------------------------------


def scan_recording_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(study_files(spark, tables_dir))


def count_recording_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.count_recording_files(catalog_of(study_files(spark, tables_dir)))


def parse_recording_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_recording_id(study_files(spark, tables_dir).select("path"))


def pair_recording_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.pair_recording_files(catalog_of(study_files(spark, tables_dir)))


def unpaired_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    catalog = catalog_of(study_files(spark, tables_dir))
    return C.unpaired_files(catalog, C.pair_recording_files(catalog))


def limit_recordings_job(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return C.limit_recordings(catalog_of(study_files(spark, tables_dir)), n)


def edf_file_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.file_headers(study_files(spark, tables_dir)).select(*D.HEADER_COLUMNS)


def edf_signal_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.signal_headers(D.file_headers(study_files(spark, tables_dir)))


def validate_edf_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list, written as its own table apart from the ingest input."""
    folder = run_folder(spark, "validate_edf_files")
    validate_edf_files(study_files(spark, tables_dir)).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def scan_edf_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hypnogram_annotations(study_files(spark, tables_dir))


def scan_edf_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decode_records(signal_file_headers(study_files(spark, tables_dir)))


def decimate_signal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.decimate(D.decode_records(signal_file_headers(study_files(spark, tables_dir))))


def crop_annotations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = study_files(spark, tables_dir)
    pairs = C.pair_recording_files(catalog_of(files))
    lengths = signal_file_headers(files).select("path", "n_records", "record_seconds", "complete")
    return A.crop_annotations(hypnogram_annotations(files), pairs, lengths)


def annotations_to_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crop_annotations_job(spark, tables_dir).transform(A.annotations_to_events).drop("onset_s")


def encode_stage_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.encode_stage_labels(crop_annotations_job(spark, tables_dir).transform(A.annotations_to_events))


def encode_stage_codebook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = crop_annotations_job(spark, tables_dir).transform(A.annotations_to_events)
    return A.encode_stage_codebook(events, stage_codebook(spark, tables_dir))


def rescale_onsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rescale_onsets(crop_annotations_job(spark, tables_dir).transform(A.annotations_to_events))


def annotation_text_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    annotations = hypnogram_annotations(study_files(spark, tables_dir))
    return A.annotation_text_inventory(annotations, stage_codebook(spark, tables_dir))


def ingest_to(files: DataFrame, output: str, prefix: str = STUDY_PREFIX, signal_paths: DataFrame | None = None) -> DataFrame:
    """Ingest ``files`` into ``output``, replacing what earlier runs left there, and read the recordings back.

    ``output/recordings`` holds the recordings as JSON Lines,
    ``output/signal_file_problems`` the unpaired and malformed signal files.
    """
    spark = files.sparkSession
    headers = narrow_headers(files)
    problems = signal_file_problems(files, headers, prefix)
    if signal_paths is not None:
        problems = problems.join(signal_paths, "path", "left_semi")
    replace_output(problems, f"{output}/signal_file_problems")
    recordings = ingest_recordings(files, signal_paths=signal_paths, lengths=headers, prefix=prefix)
    write_recordings_json(recordings, f"{output}/recordings")
    return read_ingested_json(spark, f"{output}/recordings").select(*INGEST_COLUMNS)


def ingest_folder(spark: SparkSession, root: str, output: str, prefix: str = STUDY_PREFIX) -> DataFrame:
    """Ingest the EDF files of study ``prefix`` below the folder ``root`` into ``output`` (see ``ingest_to``)."""
    return ingest_to(read_edf_folder(spark, root), output, prefix)


def ingest_edf_study_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Nested recordings of the whole study, written as JSON Lines and read back."""
    return ingest_to(study_files(spark, tables_dir), output or run_folder(spark, "ingest_edf_study"))


def ingest_first_psg_files_job(spark: SparkSession, tables_dir: str, limit: int = 2) -> DataFrame:
    """Recordings of the ``limit`` signal files with the smallest paths only."""
    files = study_files(spark, tables_dir)
    chosen = C.limit_recordings(catalog_of(files), limit).select("path")
    return ingest_to(files, run_folder(spark, "ingest_first_psg_files"), signal_paths=chosen)


def edf_features(files: DataFrame, codebook: DataFrame | None = None, lengths: DataFrame | None = None) -> DataFrame:
    """Epoch features straight from EDF files (recording ids are unique per file)."""
    from somnus.plans.features import unique_recordings_features

    return unique_recordings_features(ingest_recordings(files, codebook, lengths=lengths))


def edf_features_to(files: DataFrame, output: str, codebook: DataFrame | None = None) -> DataFrame:
    """Epoch features of EDF ``files`` as CSV in ``output``, replacing earlier runs, and read back."""
    headers = narrow_headers(files)
    replace_output(signal_file_problems(files, headers), f"{output}/signal_file_problems")
    write_features_csv(edf_features(files, codebook, headers).select(*FEATURE_COLUMNS), f"{output}/features_csv")
    return read_features_csv(files.sparkSession, f"{output}/features_csv")


def edf_to_epoch_features_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Raw EDF files to the epoch feature table in one job, written as CSV."""
    return edf_features_to(study_files(spark, tables_dir), output or run_folder(spark, "edf_to_epoch_features"))


def edf_epoch_features_global_stage_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """As ``edf_to_epoch_features`` with study-wide stage codes from the codebook."""
    output = output or run_folder(spark, "edf_epoch_features_global_stage")
    return edf_features_to(study_files(spark, tables_dir), output, stage_codebook(spark, tables_dir))


def stage_epochs(files: DataFrame, codebook: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """``path, recording_id, interval, stage``: every kept epoch of the study, without its features."""
    prepared = E.prepare(with_recording_id(ingest_recordings(files, codebook, lengths=lengths)), carry=("file_path",))
    epochs = prepared.select(F.col("file_path").alias("path"), "recording_id", F.inline("epochs"))
    return epochs.where("status = 'kept'").select("path", "recording_id", "interval", "stage")


def eeg_band_power_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta to beta power of both EEG channels in every labelled epoch, from the full-rate signals."""
    files = study_files(spark, tables_dir)
    return band_power(signal_file_headers(files), stage_epochs(files, stage_codebook(spark, tables_dir)))


def scorer_agreement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of every two hypnograms of one night, second by second."""
    files = study_files(spark, tables_dir)
    headers = signal_file_headers(files).select("path", "n_records", "record_seconds", "complete").where("complete")
    matches = C.matching_hypnograms(catalog_of(files)).where(F.col("hypnogram_path").isNotNull())
    matches = materialize(matches.join(headers.withColumnRenamed("path", "psg_path"), "psg_path"), "hypnograms")
    # Every hypnogram is cropped and coded as if it were the only one of its signal file.
    scoring = F.struct("psg_path", "hypnogram_path")
    alone = matches.select(scoring.alias("psg_path"), "hypnogram_path")
    lengths = matches.select(scoring.alias("path"), "n_records", "record_seconds", "complete")
    events = A.annotations_to_events(A.crop_annotations(hypnogram_annotations(files), alone, lengths))
    coded = A.annotation_arrays(events, stage_codebook(spark, tables_dir)).withColumnRenamed("psg_path", "recording_id")
    runs = stage_runs(coded).select("recording_id.*", "start", "seconds", "stage")
    return scorer_agreement(matches, materialize(runs, "runs"))


def unscored_recordings(files: DataFrame) -> DataFrame:
    """Complete signal files without hypnogram as nested recordings that hold one stage, 0, throughout."""
    lonely = C.pair_recording_files(catalog_of(files)).where(F.col("hypnogram_path").isNull())
    side = small_side(lonely.select("psg_path", "Subject", "Night"), "unscored")
    decoded = D.decode_seconds(D.file_headers(files.join(side, F.col("path") == F.col("psg_path"), "left_semi")))
    channels = [_channel(c.label).alias(c.column) for c in CHANNELS]
    nested = decoded.join(side, F.col("path") == F.col("psg_path")).select(
        F.col("path").alias("file_path"), F.col("Subject").alias("subject"), F.col("Night").alias("night"), *channels
    )
    seconds = F.greatest(*[F.size(c.column) for c in CHANNELS]).cast("long")
    zero = F.lit(0).cast("long")
    return nested.withColumns({"annot_time": F.array(zero, seconds), "annot_stage": F.array(zero, zero)})


def stage_unscored_nights(files: DataFrame, codebook: DataFrame) -> DataFrame:
    """Predicted stage of every epoch of the nights that nobody scored, learned from all that were."""
    from somnus.operators.classify import FEATURES, fit_stage_classifier, predict_stages
    from somnus.plans.features import unique_recordings_features

    scored = _scored_epochs(files, codebook)
    epochs = materialize(unique_recordings_features(unscored_recordings(files)), "unscored_epochs")
    if scored.isEmpty() or epochs.isEmpty():
        return epochs.select("recording_id", "interval", F.col("stage").alias("predicted")).limit(0)
    predicted = predict_stages(fit_stage_classifier(scored), epochs.fillna(0.0, subset=FEATURES))
    return predicted.select("recording_id", "interval", "predicted")


def stage_unscored_nights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages of all epochs of the study's signal files without hypnogram."""
    return stage_unscored_nights(study_files(spark, tables_dir), stage_codebook(spark, tables_dir))


def union_feature_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features from JSON recordings and from EDF files, stacked with their source."""
    from somnus.operators.features import union_feature_sources
    from somnus.plans.features import epoch_features, recordings_table

    return union_feature_sources(
        {
            "json": epoch_features(recordings_table(spark, tables_dir)),
            "edf": edf_features(study_files(spark, tables_dir)),
        }
    )


def _scored_epochs(files: DataFrame, codebook: DataFrame) -> DataFrame:
    """Epochs to learn from: scored ones, with their features and study-wide stages."""
    from somnus.operators.classify import labelled_epochs

    return materialize(labelled_epochs(edf_features(files, codebook, narrow_headers(files))), "scored_epochs")


def predict_sleep_stages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage predictions for epochs of odd subjects from a forest trained on even ones."""
    from somnus.operators.classify import fit_stage_classifier, predict_stages, split_by_subject

    train, scored = split_by_subject(_scored_epochs(study_files(spark, tables_dir), stage_codebook(spark, tables_dir)))
    if train.isEmpty() or scored.isEmpty():
        return scored.select("recording_id", "interval", "stage", F.col("stage").alias("predicted")).limit(0)
    return predict_stages(fit_stage_classifier(train), scored)


def train_stage_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest on every labelled epoch, save it, and report feature importances."""
    from somnus.operators.classify import feature_importances, fit_stage_classifier

    epochs = _scored_epochs(study_files(spark, tables_dir), stage_codebook(spark, tables_dir))
    model = fit_stage_classifier(epochs)
    model.write().save(f"{run_folder(spark, 'stage_classifier')}/model")
    return feature_importances(model, spark)
