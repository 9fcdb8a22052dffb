"""Plans chosen for large inputs give the same rows as the small-input plans."""

from pyspark.sql import functions as F

from somnus.plans.features import epoch_features
from tests.recording_cases import frame, recording


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _mixed_study(spark):
    rows = [
        recording([0, 90, 150, 180], [6, 1, 2, 5]),
        recording([0, 90, 150, 180], [6, 1, 2, 5]),  # identical repeat
        recording([0, 60, 200], [2, 3, 5], file_path="/study/file_2.json", subject="08"),
        recording([0, 60, 200], [2, 4, 5], file_path="/study/file_2.json", subject="08"),  # conflict
        recording([0, 45, 100], [2, 2, 5], file_path="/study/file_3.json", nans=(3, 4)),
        recording([0, 90, 150, 180], [6, 1, 2, 5], file_path="/study/file_4.json", subject="7a"),  # no number
        recording([0, None, 150, 180], [6, 1, 2, 5], file_path="/study/file_5.json"),
    ]
    return frame(spark, rows)


def test_unbroadcast_decision_table_gives_same_features(spark):
    study = _mixed_study(spark)
    small = _rows(epoch_features(study))
    spark.conf.set("somnus.maxBroadcastRows", "0")
    try:
        large = _rows(epoch_features(study))
    finally:
        spark.conf.unset("somnus.maxBroadcastRows")
    assert large == small and len(small) > 0


def test_adding_a_recording_changes_no_other(spark):
    base = [recording([0, 90, 150, 180], [6, 1, 2, 5])]
    extra = recording([0, 60, 200], [2, 3, 5], file_path="/study/file_9.json")
    before = _rows(epoch_features(frame(spark, base)))
    after = epoch_features(frame(spark, base + [extra]))
    assert _rows(after.where(~F.col("recording_id").startswith("/study/file_9.json"))) == before
