"""Hand-derived epoch cases: labelling, trimming, epoch numbering and filters."""

import math

import pytest

from somnus.plans.features import epoch_features
from tests.recording_cases import frame, recording

CASES = {
    "aligned": (dict(annot_time=[0, 90, 150, 180], annot_stage=[6, 1, 2, 5]), [(1, 6), (2, 6), (4, 1)]),
    "len62": (dict(annot_time=[0, 300], annot_stage=[3, 5], lengths={2: 62}), [(1, 3), (2, 3)]),
    "len61": (dict(annot_time=[0, 300], annot_stage=[3, 5], lengths={2: 61}), [(1, 3)]),
    "offset": (dict(annot_time=[60, 150, 210, 240], annot_stage=[6, 1, 2, 5]), [(1, 6), (2, 6), (4, 1)]),
    "unordered": (dict(annot_time=[0, 40, 40, 20, 100], annot_stage=[1, 2, 3, 4, 5]), [(1, 1), (3, 4)]),
    "same": (dict(annot_time=[0, 45, 100], annot_stage=[2, 2, 5]), [(1, 2), (2, 2), (3, 2)]),
    "ragged": (dict(annot_time=[0, 90, 150, 180], annot_stage=[6, 1]), [(1, 6), (2, 6)]),
    "null": (dict(annot_time=[0, 90, 150, 180], annot_stage=[6, 1, 2, 5], nulls=(1,)), [(1, 6), (2, 6), (4, 1)]),
    "nan": (dict(annot_time=[0, 90, 150, 180], annot_stage=[6, 1, 2, 5], nans=(1,)), [(1, 6), (2, 6), (4, 1)]),
    "single": (dict(annot_time=[0], annot_stage=[1]), []),
    "none": (dict(annot_time=[], annot_stage=[]), []),
}


def _features(spark, rows):
    return sorted(epoch_features(frame(spark, rows)).collect(), key=lambda r: (r.recording_id, r.interval))


@pytest.mark.parametrize("case", sorted(CASES))
def test_kept_epochs(spark, case):
    kwargs, expected = CASES[case]
    got = [(r.interval, r.stage) for r in _features(spark, [recording(**kwargs)])]
    assert got == expected


def test_aligned_statistics(spark):
    rows = _features(spark, [recording([0, 90, 150, 180], [6, 1, 2, 5])])
    by_interval = {r.interval: r for r in rows}
    for interval, mean, high, low in [(1, 15.5, 30, 1), (2, 45.5, 60, 31), (4, 105.5, 120, 91)]:
        r = by_interval[interval]
        assert r.eeg_Fpz_mean == pytest.approx(mean)
        assert r.eeg_Fpz_std == pytest.approx(8.803408, abs=1e-6)
        assert (r.eeg_Fpz_max, r.eeg_Fpz_min) == (high, low)
        # Channel j is shifted by 1000 * j, so swapped columns would show.
        assert r.Temp_rectal_mean == pytest.approx(6000 + mean)
        assert r.eeg_Pz_Ox_min == 1000 + low
    assert (rows[0].Subject, rows[0].Night) == (7, 1)


@pytest.mark.parametrize("gap", ["null", "nan"])
def test_missing_values_are_skipped(spark, gap):
    kwargs = dict(nulls=(1,)) if gap == "null" else dict(nans=(1,))
    r = _features(spark, [recording([0, 90, 150, 180], [6, 1, 2, 5], **kwargs)])[0]
    assert r.interval == 1
    assert r.eeg_Fpz_mean == pytest.approx(16.0)
    assert r.eeg_Fpz_std == pytest.approx(8.514693, abs=1e-6)
    assert (r.eeg_Fpz_max, r.eeg_Fpz_min) == (30, 2)


def test_repeats_count_once_and_copies_in_other_files_stay(spark):
    a = recording([0, 90, 150, 180], [6, 1, 2, 5])
    b = recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/study/input/file_2.json")
    rows = _features(spark, [a, dict(a), b])
    assert len(rows) == 6
    assert {r.recording_id for r in rows} == {
        "/study/input/file_1.json|07|1",
        "/study/input/file_2.json|07|1",
    }


def test_conflicts_bad_ids_and_null_annotations_yield_nothing(spark):
    base = recording([0, 90, 150, 180], [6, 1, 2, 5])
    differing = recording([0, 90, 150, 180], [6, 1, 2, 4])
    bad_id = recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/x/file_3.json", subject="7a")
    null_annotation = recording([0, None, 150, 180], [6, 1, 2, 5], file_path="/x/file_4.json")
    good = recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/x/file_5.json")
    rows = _features(spark, [base, differing, bad_id, null_annotation, good])
    assert {r.recording_id for r in rows} == {"/x/file_5.json|07|1"}


def test_std_needs_two_values(spark):
    nulls = tuple(t for t in range(1, 30))  # only second 30 left in epoch 1
    r = _features(spark, [recording([0, 90, 150, 180], [6, 1, 2, 5], nulls=nulls)])[0]
    assert r.interval == 1 and r.eeg_Fpz_mean == 30 and r.eeg_Fpz_std is None


def test_values_are_not_rounded(spark):
    r = _features(spark, [recording([0, 90, 150, 180], [6, 1, 2, 5])])[0]
    assert not math.isclose(r.eeg_Fpz_std, round(r.eeg_Fpz_std, 6), rel_tol=0, abs_tol=1e-12)
