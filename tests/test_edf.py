"""EDF decoding, pairing, cropping and stage coding on literal bytes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnus.operators import annotations as A
from somnus.plans import ingest as I
from somnus.sources import catalog as C
from somnus.sources import edf as D
from tests.edf_bytes import annotation_signal, edf, files_frame, signal


def test_calibration_of_literal_samples(spark):
    # Bytes 00 F8, 00 00, FF 07 are -2048, 0 and 2047.
    digital = np.frombuffer(bytes.fromhex("00F80000FF07"), dtype="<i2").reshape(1, 3)
    files = files_frame(spark, {"/s/SC4001E0-PSG.edf": edf([signal("EEG Fpz-Cz", digital)], 1)})
    rows = D.decode_records(D.file_headers(files)).collect()
    assert len(rows) == 1 and rows[0].rate_hz == 3.0 and rows[0].start_sample == 0
    assert rows[0].samples == pytest.approx([-128e-6, 0.0, 127.9375e-6], abs=1e-15)


def test_headers(spark):
    content = edf([signal("EEG Fpz-Cz", np.zeros((2, 100), dtype=int)), signal("Temp rectal", np.zeros((2, 1), dtype=int), unit="DegC")], 1)
    files = files_frame(spark, {"/s/SC4001E0-PSG.edf": content, "/s/notes.txt": b"made-up note"})
    (h,) = D.file_headers(files).collect()
    assert (h.header_bytes, h.n_records, h.record_seconds, h.n_signals) == (768, 2, 1.0, 2)
    assert h.expected_length == 768 + 2 * 2 * 101 and h.complete
    assert str(h.start) == "2026-05-06 23:16:20"
    sig = D.signal_headers(D.file_headers(files)).orderBy("signal_index").collect()
    assert [(s.label, s.unit, s.samples_per_record, s.rate_hz) for s in sig] == [
        ("EEG Fpz-Cz", "uV", 100, 100.0),
        ("Temp rectal", "DegC", 1, 1.0),
    ]


def test_annotation_lists(spark):
    text = b"+0\x14\x14\x00+0\x1590\x14Sleep stage W\x14\x00"
    hyp = edf([annotation_signal([text], 32)], 0, reserved="EDF+C")
    files = files_frame(spark, {"/s/SC4001EC-Hypnogram.edf": hyp})
    rows = D.scan_annotations(D.file_headers(files)).collect()
    assert [(r.pos, r.onset_s, r.duration_s, r.description) for r in rows] == [(0, 0.0, 90.0, "Sleep stage W")]


def test_decimation_keeps_samples_at_whole_seconds(spark):
    digital = np.arange(250).reshape(2, 125)
    sig = signal("EEG Fpz-Cz", digital, unit="", pmin=-2048, pmax=2047)
    files = files_frame(spark, {"/s/SC4001E0-PSG.edf": edf([sig], 1.25)})
    rows = D.decimate(D.decode_records(D.file_headers(files))).orderBy("t").collect()
    assert [(r.t, r.value) for r in rows] == [(0, 0.0), (1, 100.0), (2, 200.0)]


def test_file_names_and_pairing(spark):
    paths = [
        "/s/SC4001E0-PSG.edf",
        "/s/SC4001EH-Hypnogram.edf",
        "/s/SC4001EC-Hypnogram.edf",
        "/s/SC4011E0-PSG.edf",
        "/SC4991/SC4072E0-PSG.edf",
        "/s/SC4021E0-PSG.EDF",
        "/s/ST7011J0-PSG.edf",
    ]
    files = spark.createDataFrame([(p,) for p in paths], "path string")
    catalog = C.scan_recording_files(files)
    ids = {r.path: (r.Subject, r.Night) for r in catalog.collect()}
    assert ids["/SC4991/SC4072E0-PSG.edf"] == ("07", "2")
    assert "/s/SC4021E0-PSG.EDF" not in ids and "/s/ST7011J0-PSG.edf" not in ids
    pairs = {r.psg_path: r.hypnogram_path for r in C.pair_recording_files(catalog).collect()}
    assert pairs["/s/SC4001E0-PSG.edf"] == "/s/SC4001EC-Hypnogram.edf"
    assert pairs["/s/SC4011E0-PSG.edf"] is None
    unpaired = {(r.path, r.kind) for r in C.unpaired_files(catalog, C.pair_recording_files(catalog)).collect()}
    assert ("/s/SC4001EH-Hypnogram.edf", "Hypnogram") in unpaired and ("/s/SC4011E0-PSG.edf", "PSG") in unpaired
    counts = {r.kind: r.n for r in C.count_recording_files(catalog).collect()}
    assert counts == {"PSG": 3, "Hypnogram": 2}


def test_crop_events_and_ranks(spark):
    ann = spark.createDataFrame(
        [("/s/h", 0, 150.0, 60.0, "Sleep stage 1"), ("/s/h", 1, 180.0, 30.0, "Sleep stage W"),
         ("/s/h", 2, 210.0, 30.0, "Sleep stage 2"), ("/s/h", 3, 1.5, 1.0, "Sleep stage 2"),
         ("/s/h", 4, 3.0, 1.0, "BAD_motion"), ("/s/h", 5, -5.0, 10.0, "EDGE start")],
        "path string, pos int, onset_s double, duration_s double, description string",
    )
    pairs = spark.createDataFrame([("/s/p", "/s/h")], "psg_path string, hypnogram_path string")
    lengths = spark.createDataFrame([("/s/p", 6, 30.0, True)], "path string, n_records long, record_seconds double, complete boolean")
    cropped = {r.pos: (r.onset_s, r.duration_s) for r in A.crop_annotations(ann, pairs, lengths).collect()}
    assert cropped[0] == (150.0, 30.0) and cropped[1] == (180.0, 0.0) and 2 not in cropped
    assert cropped[5] == (0.0, 5.0)
    events = A.annotations_to_events(A.crop_annotations(ann, pairs, lengths))
    samples = {r.pos: r.onset_sample for r in events.collect()}
    assert samples[3] == 150 and 4 not in samples and 5 not in samples
    codes = {r.description: r.code for r in A.encode_stage_labels(events).collect()}
    assert codes == {"Sleep stage 1": 1, "Sleep stage 2": 2, "Sleep stage W": 3}


def test_rescale_rounds_half_to_even(spark):
    events = spark.createDataFrame(
        [("/s/p", i, s) for i, s in enumerate([50, 150, 250, 251])], "psg_path string, pos int, onset_sample long"
    )
    assert [r.annot_time for r in A.rescale_onsets(events).orderBy("pos").collect()] == [0, 2, 2, 3]


def _study(spark, truncate=0):
    seconds = 180
    eeg = signal("EEG Fpz-Cz", (np.arange(seconds * 100) % 2000).reshape(6, 3000))
    temp = signal("Temp rectal", (np.arange(seconds) + 100).reshape(6, 30), unit="DegC", pmin=-2048, pmax=2047)
    psg = edf([eeg, temp], 30, truncate=truncate)
    tal = (b"+0\x14\x14\x00+0\x1560\x14Sleep stage W\x14\x00+60\x1590\x14Sleep stage 2\x14\x00"
           b"+150\x1530\x14Sleep stage W\x14\x00+170\x14bad artefact\x14\x00+180\x1530\x14Sleep stage ?\x14\x00")
    hyp = edf([annotation_signal([tal], 160)], 0, reserved="EDF+C")
    return files_frame(spark, {"/s/c/SC4011E0-PSG.edf": psg, "/s/c/SC4011EC-Hypnogram.edf": hyp})


def test_ingest_end_to_end(spark):
    (rec,) = I.ingest_recordings(_study(spark)).collect()
    assert (rec.file_path, rec.subject, rec.night) == ("/s/c/SC4011E0-PSG.edf", "01", "1")
    assert len(rec.eeg_fpz_cz) == 180 and len(rec.temp_rectal) == 180
    scale = 255.9375 / 4095
    assert rec.eeg_fpz_cz[1] == pytest.approx(((100 + 2048) * scale - 128) * 1e-6)
    assert rec.temp_rectal[5] == pytest.approx(105.0)
    assert rec.eog_horizontal is None
    assert rec.annot_time == [0, 60, 150, 180]
    # Sorted kept texts: 'Sleep stage 2', 'Sleep stage ?', 'Sleep stage W'.
    assert rec.annot_stage == [3, 1, 3, 2]


def test_truncated_signal_file_gives_no_recording(spark):
    # A made-up signal file, cut short on purpose.
    files = _study(spark, truncate=10)
    assert I.ingest_recordings(files).count() == 0
    problems = {(r.path, r.problem) for r in I.validate_edf_files(files).collect()}
    assert ("/s/c/SC4011E0-PSG.edf", "truncated") in problems


def test_global_stage_codes(spark):
    book = spark.createDataFrame(
        [("Sleep stage W", 0, "W", True), ("Sleep stage 2", 2, "N2", True), ("Sleep stage ?", -1, "?", False)],
        "description string, stage_code int, aasm_stage string, is_scored_stage boolean",
    )
    (rec,) = I.ingest_recordings(_study(spark), codebook=book).collect()
    assert rec.annot_stage == [0, 2, 0, -1]


def test_durations_keep_their_sign(spark):
    text = b"+0\x14\x14\x00+0\x15-30\x14Sleep stage W\x14\x00+30\x15+30\x14Sleep stage 1\x14\x00"
    files = files_frame(spark, {"/s/SC4001EC-Hypnogram.edf": edf([annotation_signal([text], 64)], 0, reserved="EDF+C")})
    rows = D.scan_annotations(D.file_headers(files)).orderBy("pos").collect()
    assert [r.duration_s for r in rows] == [-30.0, 30.0]


def test_channels_slower_than_one_hertz_keep_every_sample(spark):
    slow = signal("Temp rectal", np.arange(6).reshape(2, 3), unit="", pmin=-2048, pmax=2047)
    files = D.file_headers(files_frame(spark, {"/s/SC4001E0-PSG.edf": edf([slow], 30)}))
    rows = D.decimate(D.decode_records(files)).orderBy("t").collect()
    assert [(r.t, r.value) for r in rows] == [(10 * k, float(k)) for k in range(6)]
    (file,) = D.decode_seconds(files).collect()
    assert file.channels[0]["values"] == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]


def test_decoder_hands_on_one_piece_of_a_file_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(D, "SAMPLES_AT_ONCE", 40)
    digital = np.arange(100).reshape(10, 10)
    content = edf([signal("EEG Fpz-Cz", digital, unit="", pmin=-2048, pmax=2047)], 1)
    headers = D.file_headers(files_frame(spark, {"/s/SC4001E0-PSG.edf": content, "/s/SC4002E0-PSG.edf": content}))
    files = headers.select("path", "content", "header_bytes", "n_records", "record_seconds", "signals").coalesce(1).toArrow()
    batches = list(D._decode_records(files.combine_chunks().to_batches()))
    assert [b.num_rows for b in batches] == [4, 4, 2] * 2
    rows = [row for b in batches for row in b.to_pylist()]
    assert [r["start_sample"] for r in rows] == [*range(0, 100, 10)] * 2
    assert [x for r in rows for x in r["samples"]] == [float(x) for x in range(100)] * 2
    assert [b.num_rows for b in D._decode_seconds(files.to_batches())] == [1, 1]
