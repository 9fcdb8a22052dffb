"""A tiny EDF writer for tests; the recordings it writes are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np


def _field(value, width: int) -> bytes:
    text = str(value).encode("latin-1")
    assert len(text) <= width, (value, width)
    return text.ljust(width, b" ")


def signal(label, digital, unit="uV", pmin=-128.0, pmax=127.9375, dmin=-2048, dmax=2047):
    """``digital``: int array of shape (records, samples per record)."""
    return dict(label=label, unit=unit, pmin=pmin, pmax=pmax, dmin=dmin, dmax=dmax, digital=np.asarray(digital))


def annotation_signal(records: list[bytes], width: int):
    """An EDF Annotations signal; each record's text is zero-padded to ``width`` bytes."""
    rows = []
    for text in records:
        assert len(text) <= width
        rows.append(np.frombuffer(text.ljust(width, b"\x00"), dtype="<i2"))
    return dict(label="EDF Annotations", unit="", pmin=-1.0, pmax=1.0, dmin=-32768, dmax=32767, digital=np.stack(rows))


def edf(signals, record_seconds: float, reserved: str = "", truncate: int = 0) -> bytes:
    n_records = signals[0]["digital"].shape[0]
    ns = len(signals)
    head = b"".join(
        [
            _field("0", 8),
            _field("X X X X", 80),
            _field("Startdate 06-MAY-2026 X X X", 80),
            _field("06.05.26", 8),
            _field("23.16.20", 8),
            _field(256 + 256 * ns, 8),
            _field(reserved, 44),
            _field(n_records, 8),
            _field(record_seconds, 8),
            _field(ns, 4),
        ]
    )
    fields = [
        ("label", 16),
        ("transducer", 80),
        ("unit", 8),
        ("pmin", 8),
        ("pmax", 8),
        ("dmin", 8),
        ("dmax", 8),
        ("prefilter", 80),
        ("spr", 8),
        ("reserved", 32),
    ]
    for name, width in fields:
        for s in signals:
            value = {"transducer": "", "prefilter": "", "reserved": "", "spr": s["digital"].shape[1]}.get(name, s.get(name))
            if isinstance(value, float) and value.is_integer():
                value = int(value)
            head += _field(value, width)
    body = b"".join(
        b"".join(np.asarray(s["digital"][r], dtype="<i2").tobytes() for s in signals) for r in range(n_records)
    )
    data = head + body
    return data[: len(data) - truncate] if truncate else data


def files_frame(spark, files: dict[str, bytes]):
    rows = [(path, dt.datetime(2026, 1, 1), len(content), bytearray(content)) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
