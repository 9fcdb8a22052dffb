"""Names and schemas shared by every job.

A recording has seven signals.  Each signal has four names: its EDF label,
its column in the nested recordings table, its column in the per-second
sample table, and the prefix of its feature columns.  The feature prefix of
the second EEG channel is ``eeg_Pz_Ox`` (sic); existing feature tables use
that spelling, so it is kept.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import types as T


class Channel(NamedTuple):
    label: str  # EDF signal label
    column: str  # column of the nested recordings table
    sample: str  # column of the per-second sample table
    prefix: str  # prefix of the feature columns


# The seven signals of a sleep-cassette recording, in feature-table order.
CHANNELS: tuple[Channel, ...] = (
    Channel("EEG Fpz-Cz", "eeg_fpz_cz", "eeg_Fpz_Cz", "eeg_Fpz"),
    Channel("EEG Pz-Oz", "eeg_pz_oz", "eeg_Pz_Oz", "eeg_Pz_Ox"),
    Channel("EMG submental", "emg_submental", "EMG_submental", "EMG_submental"),
    Channel("EOG horizontal", "eog_horizontal", "EOG_horizontal", "EOG_horizontal"),
    Channel("Event marker", "event_marker", "Event_marker", "Event_marker"),
    Channel("Resp oro-nasal", "resp_oro_nasal", "Resp_oro_nasal", "Resp_oro_nasal"),
    Channel("Temp rectal", "temp_rectal", "Temp_rectal", "Temp_rectal"),
)

CHANNEL_COLUMNS = tuple(c.column for c in CHANNELS)
STATISTICS = ("mean", "std", "max", "min")

EPOCH_SECONDS = 30  # samples per epoch at 1 Hz
DECIMATION_RATE = 100  # top sampling rate; onsets are stored in its samples
STUDY_PREFIX = "SC4"  # sleep-cassette file names; "ST7" is the telemetry study

_DOUBLES = T.ArrayType(T.DoubleType())
_LONGS = T.ArrayType(T.LongType())

# Nested 1 Hz recording as delivered in recording files (JSON or Parquet).
RECORDING_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("subject", T.StringType()),
        T.StructField("night", T.StringType()),
        *[T.StructField(c, _DOUBLES) for c in CHANNEL_COLUMNS],
        T.StructField("annot_time", _LONGS),
        T.StructField("annot_stage", _LONGS),
    ]
)

# Fields of one record, without the file columns the reader adds.
RECORD_FIELDS = ("subject", "night", *CHANNEL_COLUMNS, "annot_time", "annot_stage")

# Columns of an ingested recording (ingest output, keyed by file_path).
INGEST_COLUMNS = ("file_path", *RECORD_FIELDS)


def feature_name(channel: Channel, statistic: str) -> str:
    return f"{channel.prefix}_{statistic}"


def stat_columns(statistic: str) -> list[str]:
    return [feature_name(c, statistic) for c in CHANNELS]


# The 32 feature columns in their published order.
FEATURE_TABLE_COLUMNS: tuple[str, ...] = (
    "interval",
    "stage",
    *stat_columns("mean"),
    "Night",
    "Subject",
    *stat_columns("std"),
    *stat_columns("max"),
    *stat_columns("min"),
)

# The epoch feature table: the recording id, then the 32 published columns.
FEATURE_COLUMNS: tuple[str, ...] = ("recording_id", *FEATURE_TABLE_COLUMNS)

FEATURE_SCHEMA = T.StructType(
    [T.StructField("recording_id", T.StringType())]
    + [
        T.StructField(
            name,
            T.LongType()
            if name in ("interval", "stage")
            else T.IntegerType()
            if name in ("Night", "Subject")
            else T.DoubleType(),
        )
        for name in FEATURE_TABLE_COLUMNS
    ]
)

INGEST_SCHEMA = T.StructType(
    [f for f in RECORDING_SCHEMA.fields if f.name not in ("file_modified",)]
)
