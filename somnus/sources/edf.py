"""EDF and EDF+ study files decoded as Spark jobs.

An EDF file is a 256-byte ASCII header, 256 header bytes per signal (stored
field by field across signals), then data records holding each signal's
samples in turn as little-endian int16.  Physical values are
``(d - dmin) * (pmax - pmin) / (dmax - dmin) + pmin``.  EDF+ hypnograms keep
their annotations in an ``EDF Annotations`` signal as time-stamped lists:
``+onset[\\x15duration]\\x14text\\x14...\\x00``.

Headers and annotations are text, so they are decoded with Spark SQL string
and binary functions on each file row.  Samples are binary integers, which
Spark SQL cannot unpack, so they are decoded with NumPy inside
``mapInArrow``: each task decodes the files of its partition, and the
one-value-per-second reduction happens there, before any row leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors run the decoder without this package installed: ship its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANNOTATION_LABEL = "EDF Annotations"
_TEXT = "ISO-8859-1"

# Fixed header: (name, byte offset, width).
_FILE_FIELDS = (
    ("version", 0, 8),
    ("patient", 8, 80),
    ("recording", 88, 80),
    ("start_date", 168, 8),
    ("start_time", 176, 8),
    ("header_size", 184, 8),
    ("reserved", 192, 44),
    ("record_count", 236, 8),
    ("record_duration", 244, 8),
    ("signal_count", 252, 4),
)

# Per-signal header fields, in storage order, with their widths.
_SIGNAL_FIELDS = (
    ("label", 16),
    ("transducer", 80),
    ("unit", 8),
    ("physical_min", 8),
    ("physical_max", 8),
    ("digital_min", 8),
    ("digital_max", 8),
    ("prefilter", 80),
    ("samples_per_record", 8),
    ("reserved", 32),
)


def _text(start: Column | int, width: int, content: str = "content") -> Column:
    """ASCII field at 0-based ``start``, trailing spaces removed."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    return F.rtrim(F.decode(F.substring(F.col(content), start_col + 1, F.lit(width)), _TEXT))


def _number(text: Column, kind: str) -> Column:
    return F.trim(text).try_cast(kind)


_HEAD = "_head"  # the header bytes of a file, cut out of its content once


def _field(name: str) -> Column:
    for field, start, width in _FILE_FIELDS:
        if field == name:
            return _text(start, width, _HEAD)
    raise KeyError(name)


def _signal_field(index: Column, n_signals: Column, name: str) -> Column:
    offset = F.lit(256)
    for field, width in _SIGNAL_FIELDS:
        if field == name:
            return _text(offset + _preceding(n_signals, name) + index * width, width, _HEAD)
    raise KeyError(name)


def _preceding(n_signals: Column, name: str) -> Column:
    total = 0
    for field, width in _SIGNAL_FIELDS:
        if field == name:
            break
        total += width
    return n_signals * total


def _signal_table(n_signals: Column) -> Column:
    """Array of per-signal header structs of one file row."""

    def signal(_: Column, i: Column) -> Column:
        return F.struct(
            i.alias("signal_index"),
            _signal_field(i, n_signals, "label").alias("label"),
            _signal_field(i, n_signals, "transducer").alias("transducer"),
            _signal_field(i, n_signals, "unit").alias("unit"),
            _signal_field(i, n_signals, "prefilter").alias("prefilter"),
            _number(_signal_field(i, n_signals, "physical_min"), "double").alias("physical_min"),
            _number(_signal_field(i, n_signals, "physical_max"), "double").alias("physical_max"),
            _number(_signal_field(i, n_signals, "digital_min"), "int").alias("digital_min"),
            _number(_signal_field(i, n_signals, "digital_max"), "int").alias("digital_max"),
            _number(_signal_field(i, n_signals, "samples_per_record"), "int").alias("samples_per_record"),
        )

    return F.transform(F.array_repeat(F.lit(0), n_signals), signal)


def _start(date: Column, time: Column) -> Column:
    day, month, year = (F.split(date, r"\.")[i].try_cast("int") for i in range(3))
    hour, minute, second = (F.split(time, r"\.")[i].try_cast("int") for i in range(3))
    year = F.when(year >= 85, year + 1900).otherwise(year + 2000)
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)


def file_headers(files: DataFrame) -> DataFrame:
    """Decoded fixed header of every file that has one (see module notes).

    Keeps ``content`` and adds ``signals``, the per-signal header table, so
    that later steps never parse headers again.
    """
    size = F.coalesce(F.col("length"), F.octet_length("content")) if "length" in files.columns else F.octet_length("content")
    # Reading a binary column copies it, so the header bytes (fixed part plus
    # 256 bytes per signal) are cut out once and every field is parsed from
    # that small copy; the optimizer keeps this projection because the
    # column is referenced many times.
    signal_count = F.trim(F.decode(F.substring("content", 253, 4), _TEXT)).try_cast("int")
    head_length = F.lit(256) + F.greatest(F.coalesce(signal_count, F.lit(0)), F.lit(0)) * 256
    files = files.withColumn(_HEAD, F.substring("content", F.lit(1), head_length))
    decoded = files.select(
        "*",
        size.alias("_size"),
        _field("version").alias("_version"),
        _field("patient").alias("patient"),
        _field("recording").alias("recording"),
        _start(_field("start_date"), _field("start_time")).alias("start"),
        _number(_field("header_size"), "int").alias("header_bytes"),
        _field("reserved").alias("reserved"),
        _number(_field("record_count"), "bigint").alias("n_records"),
        _number(_field("record_duration"), "double").alias("record_seconds"),
        _number(_field("signal_count"), "int").alias("n_signals"),
    )
    is_edf = (
        (F.octet_length("content") >= 256)
        & (F.col("_version") == "0")
        & F.col("header_bytes").isNotNull()
        & F.col("n_records").isNotNull()
        & F.col("record_seconds").isNotNull()
        & F.col("n_signals").isNotNull()
        & (F.col("n_signals") >= 0)
    )
    headers = decoded.where(is_edf).withColumn("signals", _signal_table(F.col("n_signals")))
    per_record = F.aggregate(
        F.transform("signals", lambda s: F.coalesce(s["samples_per_record"].cast("long"), F.lit(0).cast("long"))),
        F.lit(0).cast("long"),
        lambda a, b: a + b,
    )
    return (
        headers.withColumn("record_bytes", per_record * 2)
        .withColumn("expected_length", F.col("header_bytes") + F.col("n_records") * F.col("record_bytes"))
        .withColumn("complete", F.col("_size") == F.col("expected_length"))
        .withColumn("length", F.col("_size"))
        .drop("_size", "_version", _HEAD)
    )


HEADER_COLUMNS = (
    "path",
    "patient",
    "recording",
    "start",
    "header_bytes",
    "reserved",
    "n_records",
    "record_seconds",
    "n_signals",
    "expected_length",
    "complete",
)


def signal_headers(headers: DataFrame) -> DataFrame:
    """One row per signal of every file with a header."""
    signals = headers.select("path", "record_seconds", F.inline("signals"))
    return signals.select(
        "path",
        "signal_index",
        "label",
        "transducer",
        "unit",
        "prefilter",
        "physical_min",
        "physical_max",
        "digital_min",
        "digital_max",
        "samples_per_record",
        F.when(F.col("record_seconds") != 0, F.col("samples_per_record") / F.col("record_seconds")).alias("rate_hz"),
    )


# --- annotations -------------------------------------------------------------


def _annotation_texts(headers: DataFrame) -> DataFrame:
    """Each file's annotation-signal bytes, record by record, as Latin-1 text."""
    labels = F.transform("signals", lambda s: s["label"])
    index = F.array_position(labels, ANNOTATION_LABEL).cast("int")  # 1-based, 0 if none
    spr = F.transform("signals", lambda s: F.coalesce(s["samples_per_record"].cast("long"), F.lit(0).cast("long")))
    before = F.aggregate(F.slice(spr, 1, F.greatest(index - 1, F.lit(0))), F.lit(0).cast("long"), lambda a, b: a + b)
    with_layout = headers.where(index > 0).select(
        "path",
        "content",
        "header_bytes",
        "record_bytes",
        F.greatest(F.col("n_records"), F.lit(0)).cast("int").alias("_records"),
        (before * 2).alias("_offset"),
        (F.coalesce(F.get(spr, index - 1), F.lit(0).cast("long")) * 2).alias("_width"),
    )

    def record_text(_: Column, r: Column) -> Column:
        start = F.col("header_bytes") + r * F.col("record_bytes") + F.col("_offset") + 1
        return F.decode(F.substring(F.col("content"), start.cast("int"), F.col("_width").cast("int")), _TEXT)

    return with_layout.select("path", F.transform(F.array_repeat(F.lit(0), F.col("_records")), record_text).alias("_texts"))


def scan_annotations(headers: DataFrame) -> DataFrame:
    """One row per annotation: path, pos (byte order), onset_s, duration_s, description.

    Exploded in tall form, record by record, list by list, text by text;
    ``pos`` numbers a file's annotations in byte order with a window per
    file (a hypnogram holds a few hundred annotations at most).
    """
    from pyspark.sql import Window

    records = _annotation_texts(headers).select("path", F.posexplode("_texts").alias("_r", "_text"))
    tals = records.select("path", "_r", F.posexplode(F.split("_text", "\x00")).alias("_l", "_tal")).where(
        F.col("_tal") != ""
    )
    parts = tals.select("path", "_r", "_l", F.split("_tal", "\x14").alias("_parts"))
    stamp = F.col("_parts")[0]
    duration_text = F.regexp_extract(stamp, "\x15([+-]?[0-9]*\\.?[0-9]*)", 1)
    stamped = parts.select(
        "path",
        "_r",
        "_l",
        F.regexp_extract(stamp, r"^([+-][0-9]*\.?[0-9]*)", 1).try_cast("double").alias("onset_s"),
        F.when(duration_text != "", duration_text.try_cast("double")).alias("duration_s"),
        F.slice("_parts", 2, F.greatest(F.size("_parts") - 1, F.lit(0))).alias("_texts"),
    )
    texts = stamped.select(
        "path", "_r", "_l", "onset_s", "duration_s", F.posexplode("_texts").alias("_t", "description")
    ).where(F.col("description") != "")
    order = Window.partitionBy("path").orderBy("_r", "_l", "_t")
    return texts.select(
        "path",
        (F.row_number().over(order) - 1).cast("int").alias("pos"),
        "onset_s",
        "duration_s",
        "description",
    )


# --- samples -------------------------------------------------------------------

_SECONDS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("channel", T.StringType()),
            T.StructField("rate_hz", T.DoubleType()),
            T.StructField("values", T.ArrayType(T.DoubleType())),
        ]
    )
)

#: Full-rate samples that leave the decoder in one batch, about.
SAMPLES_AT_ONCE = 1 << 18

_UNIT_SCALE = {"uV": 1e-6, "mV": 1e-3}


def _physical(digital: np.ndarray, sig: dict) -> np.ndarray:
    dmin, dmax = sig["digital_min"], sig["digital_max"]
    pmin, pmax = sig["physical_min"], sig["physical_max"]
    values = (digital.astype(np.float64) - dmin) * (pmax - pmin) / (dmax - dmin) + pmin
    scale = _UNIT_SCALE.get(sig["unit"])
    return values * scale if scale is not None else values


def _signal_blocks(content: bytes, header_bytes: int, n_records: int, signals: list[dict]):
    """Yield (signal header, digital samples of shape records x samples) per signal."""
    spr = [int(s["samples_per_record"] or 0) for s in signals]
    per_record = sum(spr)
    data = np.frombuffer(content, dtype="<i2", count=n_records * per_record, offset=header_bytes)
    records = data.reshape(n_records, per_record)
    offset = 0
    for sig, n in zip(signals, spr):
        yield sig, records[:, offset : offset + n]
        offset += n


def calibrated_signals(file: dict, labels: Iterable[str]) -> Iterator[tuple[str, float, np.ndarray]]:
    """Label, samples per second and all physical values of the first signal with each of ``labels``."""
    left = set(labels)
    for sig, block in _signal_blocks(file["content"], file["header_bytes"], file["n_records"], file["signals"]):
        if sig["label"] in left:
            left.remove(sig["label"])
            yield sig["label"], sig["samples_per_record"] / file["record_seconds"], _physical(block.reshape(-1), sig)


def _seconds_of(values: np.ndarray, per_record: int, record_seconds: float) -> np.ndarray:
    """Samples at whole seconds; sample k is ``k * record_seconds / per_record`` seconds in."""
    k = np.arange(values.shape[0], dtype=np.float64)
    return values[np.mod(k * record_seconds, per_record) == 0]


def single_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the batches one by one; samples take several times the bytes of their file."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _decode_seconds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in single_files(batches):
        out = []
        for sig, block in _signal_blocks(row["content"], row["header_bytes"], row["n_records"], row["signals"]):
            if sig["label"] == ANNOTATION_LABEL or not row["record_seconds"]:
                continue
            rate = sig["samples_per_record"] / row["record_seconds"]
            digital = _seconds_of(block.reshape(-1), sig["samples_per_record"], row["record_seconds"])
            out.append({"channel": sig["label"], "rate_hz": rate, "values": _physical(digital, sig)})
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([row["path"]], pa.string()),
                pa.array([row["n_records"]], pa.int64()),
                pa.array([row["record_seconds"]], pa.float64()),
                pa.array([out], type=_arrow_type(_SECONDS_TYPE)),
            ],
            names=["path", "n_records", "record_seconds", "channels"],
        )


def _arrow_type(spark_type: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(spark_type)


def decode_seconds(headers: DataFrame) -> DataFrame:
    """Every channel of every complete file reduced to one value per second.

    One output row per file: ``path``, its record layout and ``channels``, an
    array of (channel, rate_hz, values) structs.  Rows stay on the task that
    read them.
    """
    source = headers.where("complete AND record_seconds > 0").select(
        "path", "content", "header_bytes", "n_records", "record_seconds", "signals"
    )
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("n_records", T.LongType()),
            T.StructField("record_seconds", T.DoubleType()),
            T.StructField("channels", _SECONDS_TYPE),
        ]
    )
    return source.mapInArrow(_decode_seconds, schema)


_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("rate_hz", T.DoubleType()),
        T.StructField("start_sample", T.LongType()),
        T.StructField("samples", T.ArrayType(T.DoubleType())),
    ]
)


def _decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in single_files(batches):
        for sig, block in _signal_blocks(row["content"], row["header_bytes"], row["n_records"], row["signals"]):
            if sig["label"] == ANNOTATION_LABEL:
                continue
            n = block.shape[1]
            rate = n / row["record_seconds"] if row["record_seconds"] else None
            step = max(1, SAMPLES_AT_ONCE // max(1, n))
            for first in range(0, block.shape[0], step):
                physical = _physical(block[first : first + step], sig)
                count = len(physical)
                cols = {
                    "path": [row["path"]] * count,
                    "channel": [sig["label"]] * count,
                    "rate_hz": [rate] * count,
                    "start_sample": [r * n for r in range(first, first + count)],
                    "samples": list(physical),
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cols[f.name], type=_arrow_type(f.dataType)) for f in _RECORDS_SCHEMA.fields],
                    names=list(_RECORDS_SCHEMA.names),
                )


def decode_records(headers: DataFrame) -> DataFrame:
    """Calibrated full-rate samples: one row per complete file, signal and data record."""
    source = headers.where("complete").select("path", "content", "header_bytes", "n_records", "record_seconds", "signals")
    return source.mapInArrow(_decode_records, _RECORDS_SCHEMA)


def decimate(records: DataFrame) -> DataFrame:
    """One row per path, channel and whole second: the sample at that second.

    Sample k of a channel with rate r is kept when k is a multiple of r and
    belongs to second k / r; no averaging or filtering.  Slow rates have no
    exact binary fraction, so this is decided by the length of a record.
    """
    per_record = F.size("samples")
    indexed = records.select(
        "path",
        "channel",
        per_record.alias("_n"),
        F.round(per_record / F.col("rate_hz"), 6).alias("_seconds"),
        "start_sample",
        F.posexplode("samples").alias("_i", "value"),
    )
    elapsed = (F.col("start_sample") + F.col("_i")) * F.col("_seconds")
    return indexed.where(elapsed % F.col("_n") == 0).select(
        "path", "channel", (elapsed / F.col("_n")).cast("long").alias("t"), "value"
    )
