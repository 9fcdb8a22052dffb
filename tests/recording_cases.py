"""Small recordings built by the tests (made up, not real sleep data)."""

from __future__ import annotations

import datetime as dt

from somnus.schema import CHANNEL_COLUMNS, RECORDING_SCHEMA


def recording(
    annot_time,
    annot_stage,
    n=200,
    file_path="/study/input/file_1.json",
    subject="07",
    night="1",
    lengths=None,
    nulls=(),
    nans=(),
    modified=dt.datetime(2026, 1, 1),
):
    """One row: channel j holds 1000*j + t at second t."""
    row = {"file_path": file_path, "file_modified": modified, "subject": subject, "night": night}
    for j, col in enumerate(CHANNEL_COLUMNS):
        size = (lengths or {}).get(j, n)
        values = [float(1000 * j + t) for t in range(size)]
        for t in nulls:
            if t < size:
                values[t] = None
        for t in nans:
            if t < size:
                values[t] = float("nan")
        row[col] = values
    row["annot_time"] = list(annot_time)
    row["annot_stage"] = list(annot_stage)
    return row


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORDING_SCHEMA)
