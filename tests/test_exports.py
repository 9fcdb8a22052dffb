"""Written outputs: the file-ordered CSV export and the feature CSV round trip."""

import glob
import json
import os

from pyspark.sql import functions as F

from somnus.plans import features as P
from somnus.session import shared_folder
from somnus.sources.folders import JSON_FIELDS, read_json_folder
from tests.recording_cases import recording


def _latest(spark, name):
    base = shared_folder(spark).removeprefix("file:")
    return max(glob.glob(f"{base}/somnus/{name}/*"), key=os.path.getmtime)


def test_export_csv_layout_and_index(spark, data_dir):
    stored = P.export_features_csv_job(spark, str(data_dir / "sf0.01"))
    folder = _latest(spark, "export_features_csv")
    parts = sorted(glob.glob(f"{folder}/features_csv/run=*/part-*"))
    header = open(parts[0]).readline().rstrip("\n").split(",")
    assert header[0] == "" and header[1:4] == ["interval", "stage", "eeg_Fpz_mean"] and len(header) == 33
    # The index restarts at 0 in every file and has no gaps.
    per_file = stored.groupBy("file_path").agg(
        F.min("index").alias("lo"), F.max("index").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    assert all(r.lo == 0 and r.hi == r.n - 1 for r in per_file.collect())
    assert stored.count() == P.epoch_features_job(spark, str(data_dir / "sf0.01")).count()


def test_features_csv_round_trip_is_exact(spark, data_dir):
    rows = P.recordings_table(spark, str(data_dir / "odd"))
    computed = sorted(tuple(r) for r in P.epoch_features(rows).collect())
    written = sorted(tuple(r) for r in P.epoch_features_job(spark, str(data_dir / "odd")).collect())
    assert computed == written


def test_json_files_are_parsed_once_for_all_passes(spark, scratch, monkeypatch):
    def line(**fields):
        record = recording([0, 100, 200], [1, 2, 3]) | fields
        return json.dumps({JSON_FIELDS.get(k, k): v for k, v in record.items() if not k.startswith("file_")})

    twice, differs = line(subject="1"), [line(subject="2"), line(subject="2", annot_stage=[1, 1, 1])]
    # Made up: damaged records beside whole ones.
    odd = [line(subject=None), line(subject="x"), line(subject="3", eeg_fpz_cz="?"), line(subject="4")[:-9], "", "{}"]
    (scratch / "in").mkdir()
    (scratch / "in/a.json").write_text("\n".join([twice, *differs, *odd, twice, line(subject="5")]))
    (scratch / "in/b.json").write_text("")
    want = sorted(map(tuple, P.epoch_features(read_json_folder(spark, str(scratch / "in"))).collect()))

    read, epoch_features = [], P.epoch_features
    kept = lambda: [rows.storageLevel.useDisk for rows in read]

    def spy(recordings):
        read.append(recordings)
        assert kept() == [True]
        return epoch_features(recordings)

    monkeypatch.setattr(P, "epoch_features", spy)
    got = P.features_from_folder(spark, str(scratch / "in"), str(scratch / "out"))
    assert kept() == [False]
    assert sorted(map(tuple, got.collect())) == want
    assert {r.recording_id for r in got.collect()} == {f"/a.json|{subject}|1" for subject in (1, 3, 5)}
