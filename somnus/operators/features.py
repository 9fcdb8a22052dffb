"""Channel statistics of kept epochs: the epoch feature table.

All 28 statistics come from one aggregation keyed by recording and epoch.
Seconds of epochs that are not kept are dropped before it (their status is
known on the recording row), and all seconds of an epoch come from one
input row, so map-side partial aggregation collapses each epoch before the
single shuffle.  NaN is turned into null first: aggregates then skip both,
as the statistics are defined over non-null, non-NaN values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.functions.numeric import nan_to_null
from somnus.operators.epochs import keys, trimmed_seconds
from somnus.schema import CHANNELS, FEATURE_COLUMNS, STATISTICS, feature_name, stat_columns

_AGGREGATES = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "max": F.max,
    "min": F.min,
}


def kept_seconds(prepared: DataFrame) -> DataFrame:
    """Seconds of kept epochs with their channel values (NaN as null)."""
    seconds = trimmed_seconds(prepared, "Subject", "Night", *[c.column for c in CHANNELS], status="kept")
    return seconds.select(
        *keys(prepared),
        "interval",
        "stage",
        "Subject",
        "Night",
        *[nan_to_null(F.get(c.column, F.col("t"))).alias(c.sample) for c in CHANNELS],
    )


def epoch_statistics(prepared: DataFrame, statistics: tuple[str, ...] = STATISTICS) -> DataFrame:
    """One row per kept epoch with the requested statistics of every channel."""
    seconds = kept_seconds(prepared)
    aggs = [
        _AGGREGATES[s](c.sample).alias(feature_name(c, s)) for s in statistics for c in CHANNELS
    ]
    return seconds.groupBy(*keys(prepared), "interval").agg(
        F.min("stage").alias("stage"),
        F.min("Subject").alias("Subject"),
        F.min("Night").alias("Night"),
        *aggs,
    )


def feature_table(prepared: DataFrame) -> DataFrame:
    """The epoch feature table: recording_id and the 32 published columns."""
    stats = epoch_statistics(prepared)
    extra = [ROW for ROW in keys(prepared) if ROW != "recording_id"]
    return stats.select(*FEATURE_COLUMNS, *extra)


def single_statistic(prepared: DataFrame, statistic: str) -> DataFrame:
    """Kept epochs with one statistic of every channel, plus stage and ids."""
    stats = epoch_statistics(prepared, (statistic,))
    extra = [k for k in keys(prepared) if k != "recording_id"]
    return stats.select(
        "recording_id",
        "interval",
        "stage",
        "Subject",
        "Night",
        *[feature_name(c, statistic) for c in CHANNELS],
        *extra,
    )


def standardize_nights(features: DataFrame) -> DataFrame:
    """Every statistic less its recording's mean, divided by its recording's standard deviation.

    Nulls are left out of both.  A statistic with fewer than two values in a
    recording, or with equal ones only, becomes null there.
    """
    night = Window.partitionBy("recording_id")

    def standard(name: str) -> Column:
        spread = F.when(F.min(name).over(night) < F.max(name).over(night), F.stddev_samp(name).over(night))
        return ((F.col(name) - F.avg(name).over(night)) / spread).alias(name)

    statistics = {name for s in STATISTICS for name in stat_columns(s)}
    return features.select(*[standard(c) if c in statistics else c for c in features.columns])


def features_by_subject_night(features: DataFrame) -> DataFrame:
    """Per (Subject, Night): recordings, files and kept epochs in a feature table."""
    per_recording = features.groupBy("Subject", "Night", "recording_id").agg(F.count(F.lit(1)).alias("epochs"))
    per_recording = per_recording.withColumn(
        "file_path", F.regexp_extract("recording_id", r"^([^|]*)\|", 1)
    )
    return per_recording.groupBy("Subject", "Night").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.count_distinct("file_path").alias("n_files"),
        F.sum("epochs").cast("long").alias("kept_epochs"),
    )


def union_feature_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Stack feature tables by column name with a ``source`` column; duplicates kept."""
    out = None
    for name, df in sources.items():
        tagged = df.select(F.lit(name).alias("source"), *FEATURE_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out
