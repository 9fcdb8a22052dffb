"""Power of the EEG in the frequency bands of sleep scoring, per epoch.

Epochs begin a second after data records do, so an epoch lies in two records.
Each signal file is decoded where it is read, and only the band figures of its
epochs leave the task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.schema import CHANNELS, EPOCH_SECONDS
from somnus.session import small_side
from somnus.sources.edf import calibrated_signals, single_files

# Executors run this without the package installed: ship its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bands in Hz; the upper end belongs to the next band.
BANDS = {"delta": (0.5, 4), "theta": (4, 8), "alpha": (8, 12), "sigma": (12, 16), "beta": (16, 30)}
EEG = {c.label: c.column for c in CHANNELS if c.label.startswith("EEG")}


def epoch_samples(values: np.ndarray, interval: int, rate: float) -> np.ndarray:
    """Samples of epoch ``interval``, which lasts from second 30 k - 29 to 30 k + 1."""
    first = EPOCH_SECONDS * (interval - 1) + 1
    begin, end = (int(np.ceil(round(t * rate, 6))) for t in (first, first + EPOCH_SECONDS))
    return values[begin:end]


def band_shares(samples: np.ndarray, rate: float) -> list[float | None]:
    """Power of each band as a share of all bands together; nothing for a flat signal."""
    n = len(samples)
    if n < 2 or samples.min() == samples.max():
        return [None] * len(BANDS)
    power = np.abs(np.fft.rfft(samples - samples[0])) ** 2
    frequency = np.arange(len(power)) * rate / n
    sums = np.array([power[(frequency >= low) & (frequency < high)].sum() for low, high in BANDS.values()])
    return (sums / sums.sum()).tolist() if sums.sum() > 0 else [None] * len(BANDS)


def _band_power(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "interval", "stage", "channel", *BANDS]
    for file in single_files(batches):
        rows = []
        for label, rate, values in calibrated_signals(file, EEG):
            for epoch in file["epochs"]:
                shares = band_shares(epoch_samples(values, epoch["interval"], rate), rate)
                rows.append((file["path"], epoch["interval"], epoch["stage"], EEG[label], *shares))
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), *[pa.float64()] * len(BANDS)]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def band_power(headers: DataFrame, epochs: DataFrame) -> DataFrame:
    """``recording_id, interval, stage, channel`` and the share of each band, for both EEG channels.

    ``headers`` are decoded signal files, ``epochs`` (``path, recording_id,
    interval, stage``) the epochs wanted.
    """
    per_file = epochs.groupBy("path", "recording_id").agg(F.collect_list(F.struct("interval", "stage")).alias("epochs"))
    per_file = small_side(per_file, "epochs")
    source = headers.where("complete AND record_seconds > 0").join(per_file, "path").select(
        "path", "content", "header_bytes", "n_records", "record_seconds", "signals", "epochs"
    )
    schema = "path string, interval long, stage long, channel string, " + ", ".join(f"{band} double" for band in BANDS)
    found = source.mapInArrow(_band_power, schema)
    return found.join(per_file.select("path", "recording_id"), "path").select("recording_id", "interval", "stage", "channel", *BANDS)
