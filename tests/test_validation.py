"""Recording defects, copies and per-file choices on made-up rows."""

import datetime as dt

from somnus.operators import validation as V
from tests.recording_cases import frame, recording


def _problems(spark, rows):
    out = {}
    for r in V.validate_recordings(frame(spark, rows)).collect():
        out.setdefault(r.recording_id, set()).add(r.problem)
    return out


def test_each_defect_is_reported(spark):
    ok = recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/ok.json")
    rows = [
        ok,
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/rep.json"),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/rep.json"),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/conf.json"),
        recording([0, 90, 150, 180], [6, 1, 2, 4], file_path="/f/conf.json"),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/id.json", subject="x7"),
        recording([0, None, 150, 180], [6, 1, 2, 5], file_path="/f/nullann.json"),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/ragged.json", lengths={3: 150}),
        recording([0, 90, 150, 180], [6, 1], file_path="/f/raggedann.json"),
        recording([0, 90, 80, 180], [6, 1, 2, 5], file_path="/f/unsorted.json"),
        recording([30, 90, 150, 180], [6, 1, 2, 5], file_path="/f/late.json"),
        recording([0], [6], file_path="/f/few.json"),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/nulls.json", nulls=(4,)),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/nans.json", nans=(4,)),
    ]
    got = _problems(spark, rows)
    expected = {
        "rep": {"repeated_row"},
        "conf": {"conflicting_rows"},
        "id": {"bad_id"},
        "nullann": {"null_annotation"},
        "ragged": {"ragged_channels"},
        "raggedann": {"ragged_annotations"},
        "unsorted": {"unsorted_onsets"},
        "late": {"late_first_onset"},
        "few": {"few_annotations"},
        "nulls": {"null_values"},
        "nans": {"nan_values"},
    }
    for name, problems in expected.items():
        rid = next(k for k in got if k.startswith(f"/f/{name}.json|"))
        assert got[rid] == problems, name
    assert not any(k.startswith("/f/ok.json|") for k in got)


def test_dedupe_picks_earliest_copy(spark):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/b.json", modified=early),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/a.json", modified=late),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/f/a.json", modified=late),
        recording([0, 60, 200], [2, 3, 5], file_path="/f/c.json", modified=late),
    ]
    got = {r.recording_id: (r.n_copies, r.n_rows) for r in V.dedupe_recordings(frame(spark, rows)).collect()}
    assert got == {"/f/b.json|07|1": (2, 3), "/f/c.json|07|1": (1, 1)}


def test_first_record_per_file(spark):
    rows = [
        recording([0, 90], [1, 2], file_path="/f/file_1.json", subject="09"),
        recording([0, 90], [1, 2], file_path="/f/file_1.json", subject="07", night="2"),
        recording([0, 90], [1, 3], file_path="/f/file_2.json", subject="05"),
        recording([0, 90], [1, 2], file_path="/f/file_2.json", subject="05"),
    ]
    got = {r.file_path: (r.subject, r.night, r.n_records, r.first_unique) for r in V.first_record_per_file(frame(spark, rows)).collect()}
    assert got == {"/f/file_1.json": ("07", "2", 2, True), "/f/file_2.json": ("05", "1", 2, False)}


def test_rows_that_differ_in_where_a_null_sits_are_conflicts(spark):
    base = dict(annot_time=[0, 90, 150, 180], annot_stage=[6, 1, 2, 5])
    moved = [recording(**base, file_path="/f/moved.json", nulls=(t,)) for t in (4, 5)]
    for row, at in zip(moved, (4, 5)):  # the same values around the null
        for column in V.CHANNEL_COLUMNS:
            values = [float(t) for t in range(199)]
            row[column] = values[:at] + [None] + values[at:]
    moved[1][V.CHANNEL_COLUMNS[0]] = moved[0][V.CHANNEL_COLUMNS[0]]
    longer = [recording(**base, file_path="/f/longer.json") for _ in range(2)]
    longer[1][V.CHANNEL_COLUMNS[0]] = longer[0][V.CHANNEL_COLUMNS[0]] + [None]
    got = _problems(spark, moved + longer)
    assert "conflicting_rows" in got["/f/moved.json|07|1"] and "repeated_row" not in got["/f/moved.json|07|1"]
    assert "conflicting_rows" in got["/f/longer.json|07|1"]
    assert V.clean_recordings(frame(spark, moved + longer)).rows.count() == 0
