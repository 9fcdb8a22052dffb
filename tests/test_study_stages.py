"""Stage runs, study-wide stages and what is built on them, worked out by hand."""

import math

import pytest

from somnus.operators import features as FT
from somnus.operators import labels as L
from somnus.operators import stages as S
from somnus.operators.validation import with_recording_id
from somnus.plans.features import clean_step
from tests.recording_cases import frame, recording

BOOK = [("Sleep stage W", 0), ("Sleep stage 2", 2), ("Sleep stage R", 5), ("Movement time", 6), ("BAD", -2)]
FILE = "/study/input/file_1.json"


def codes(spark, texts):
    rows = [(FILE, "07", "1", code, text) for code, text in texts]
    texts = spark.createDataFrame(rows, "file_path string, subject string, night string, annot_stage long, description string")
    return S.study_codes(texts, spark.createDataFrame(BOOK, "description string, stage_code int"))


def test_runs_follow_array_order_whatever_the_onsets(spark):
    rows = with_recording_id(frame(spark, [recording([0, 40, 40, 20, 100], [1, 2, 3, 4, 5])]))
    assert [(r.start, r.seconds, r.stage) for r in L.stage_runs(rows).orderBy("start").collect()] == [(0, 40, 1), (40, 80, 4)]
    seconds = L.expand_stage_runs(rows).orderBy("t").collect()
    assert [(r.t, r.stage) for r in seconds] == [(t, 1 if t < 40 else 4) for t in range(120)]


def test_long_runs_are_expanded_in_pieces(spark):
    day = 3 * L.PIECE_SECONDS + 7  # a corrupt onset, days away
    rows = with_recording_id(frame(spark, [recording([0, 5, day], [1, 2, 9])]))
    seconds = L.expand_stage_runs(rows)
    assert seconds.count() == seconds.select("t").distinct().count() == day
    assert seconds.agg({"t": "max"}).first()[0] == day - 1 and seconds.where("stage = 1").count() == 5


def test_codes_need_one_known_text(spark):
    texts = [(1, "Sleep stage W"), (1, "Sleep stage W"), (2, "Sleep stage 2"), (2, "Sleep stage R"), (3, "sleep stage r"), (4, "BAD")]
    assert sorted(tuple(r)[1:] for r in codes(spark, texts).collect()) == [(1, 0), (4, -2)]


def test_architecture_of_a_short_night(spark):
    night = recording([0, 600, 660, 1800], [1, 2, 3, 9])
    meaning = codes(spark, [(1, "Sleep stage W"), (2, "Movement time"), (3, "Sleep stage 2")])
    (row,) = clean_step(frame(spark, [night]), lambda r: S.sleep_architecture(r, meaning)).collect()
    assert (row.labelled_min, row.wake_min, row.stage2_min, row.rem_min) == (30, 10, 19, 0)
    assert row.sleep_onset_latency_min == 11 and row.sleep_efficiency == pytest.approx(0.6333, abs=1e-4)


def test_architecture_without_labels_or_meaning(spark):
    silent = recording([0], [1])
    unknown = recording([0, 60, 120], [1, 2, 9], subject="08")
    waking = recording([0, 60], [1, 9], file_path=FILE, subject="07", night="1")
    meaning = codes(spark, [(1, "Sleep stage W")])
    found = lambda rows: [tuple(r)[1:] for r in clean_step(frame(spark, rows), lambda r: S.sleep_architecture(r, meaning)).collect()]
    assert found([silent]) == [(0, 0, 0, 0, 0, 0, 0, None, None)]
    assert found([unknown]) == [(2, *[None] * 8)]
    assert found([waking]) == [(1, 1, 0, 0, 0, 0, 0, None, 0)]


def test_statistics_are_standardized_within_each_night(spark):
    columns = ["recording_id", "interval", "eeg_Fpz_mean", "eeg_Fpz_std"]
    rows = [("a", 1, 1.0, 0.1), ("a", 2, 3.0, 0.1), ("a", 3, None, 0.1), ("b", 1, 7.0, 1.0), ("b", 2, 100.0, None)]
    rest = [name for s in FT.STATISTICS for name in FT.stat_columns(s) if name not in columns]
    table = spark.createDataFrame(rows, "recording_id string, interval long, eeg_Fpz_mean double, eeg_Fpz_std double")
    table = table.selectExpr("*", *[f"cast(null as double) {name}" for name in rest])
    got = {(r.recording_id, r.interval): (r.eeg_Fpz_mean, r.eeg_Fpz_std) for r in FT.standardize_nights(table).collect()}
    half = pytest.approx(math.sqrt(0.5))
    assert got[("a", 2)] == (half, None) and got[("b", 2)] == (half, None)
    assert got[("a", 3)] == (None, None) and got[("a", 1)][0] == pytest.approx(-math.sqrt(0.5))
