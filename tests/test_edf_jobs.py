"""Jobs over whole small studies; signals and scorings are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnus.operators import spectrum as S
from somnus.plans import ingest as I
from somnus.schema import CHANNELS
from somnus.session import materialize
from tests.edf_bytes import annotation_signal, edf, files_frame, signal

BOOK = [("Sleep stage W", 0), ("Sleep stage 2", 2), ("Sleep stage 3", 3), ("Sleep stage 4", 4), ("Movement time", 6)]
RATE = 100


def night(records, wave=lambda t: 0 * t):
    """A signal file of 30-second records; both EEG channels hold ``wave`` of the time."""
    times = np.arange(records * 30 * RATE) / RATE
    fast = np.round(1000 * wave(times)).astype(int).reshape(records, -1)
    slow = np.zeros((records, 30), int)
    return edf([signal(c.label, fast if c.label.startswith("EEG") else slow) for c in CHANNELS], 30)


def hypnogram(*stages):
    """``(onset, text)`` pairs, each lasting to the next."""
    ends = [*[onset for onset, _ in stages[1:]], stages[-1][0]]
    texts = "".join(f"+{a}\x15{b - a}\x14{text}\x14\x00" for (a, text), b in zip(stages, ends))
    return edf([annotation_signal([b"+0\x14\x14\x00" + texts.encode()], 400)], 0, reserved="EDF+C")


def study(spark, folder, files):
    """A folder of tables with ``files`` and the codebook."""
    files_frame(spark, files).write.parquet(f"{folder}/edf_files.parquet")
    spark.createDataFrame(BOOK, "description string, stage_code int").write.parquet(f"{folder}/stage_codebook.parquet")
    return str(folder)


def test_power_of_plain_waves_lies_in_their_band(spark, scratch):
    wave = lambda t: np.where(t < 31, np.sin(2 * np.pi * 10 * t), np.sin(2 * np.pi * 4 * t)) * (t >= 1)
    scored = hypnogram((0, "Sleep stage W"), (150, "Sleep stage W"))
    rows = I.eeg_band_power_job(spark, study(spark, scratch, {"/s/SC4011E0-PSG.edf": night(5, wave), "/s/SC4011EA-Hypnogram.edf": scored}))
    got = {(r.interval, r.channel): r for r in rows.collect()}
    assert sorted(got) == [(k, c) for k in range(1, 5) for c in ("eeg_fpz_cz", "eeg_pz_oz")]
    assert got[(1, "eeg_fpz_cz")].alpha == pytest.approx(1, abs=1e-4)
    assert got[(2, "eeg_pz_oz")].theta == pytest.approx(1, abs=1e-4)  # 4 Hz belongs to the upper band


def test_shares_equal_the_plain_transform():
    x = np.random.default_rng(5).normal(size=3000)
    j, m = np.arange(1, 1501), np.arange(3000)
    power = np.array([abs(np.exp(-2j * np.pi * k * m / 3000) @ x) ** 2 for k in j])
    sums = [power[(j / 30 >= low) & (j / 30 < high)].sum() for low, high in S.BANDS.values()]
    assert S.band_shares(3 * x + 7, 100.0) == pytest.approx(np.array(sums) / sum(sums))
    assert S.band_shares(np.full(3000, 2.5), 100.0) == [None] * 5


def test_agreement_of_two_scorers(spark, scratch):
    files = {
        "/s/SC4011E0-PSG.edf": night(4),
        "/s/SC4011EA-Hypnogram.edf": hypnogram((0, "Sleep stage W"), (60, "Sleep stage 3"), (120, "Sleep stage W")),
        "/s/SC4011EB-Hypnogram.edf": hypnogram((0, "Sleep stage W"), (30, "Sleep stage 4"), (90, "Movement time"), (120, "Sleep stage W")),
        "/s/SC4011EC-Hypnogram.edf": b"no hypnogram at all",
        "/s/SC4021E0-PSG.edf": night(4),
        "/s/SC4021EA-Hypnogram.edf": hypnogram((0, "Sleep stage W"), (120, "Sleep stage W")),
    }
    rows = I.scorer_agreement_job(spark, study(spark, scratch, files)).orderBy("hypnogram_a", "hypnogram_b").collect()
    assert [(r.hypnogram_a[-15], r.hypnogram_b[-15], r.n_seconds) for r in rows] == [("A", "B", 90), ("A", "C", 0), ("B", "C", 0)]
    # 30 s W and W, 30 s W and 3, 30 s 3 and 3: chance is (60 * 30 + 30 * 60) / 90**2.
    chance = 3600 / 8100
    assert rows[0].agreement == pytest.approx(2 / 3) and rows[0].kappa == pytest.approx((2 / 3 - chance) / (1 - chance))
    assert rows[1].agreement is None and rows[1].kappa is None


def test_nights_without_hypnogram_are_staged(spark, data_dir):
    """Stages of odd subjects, whose hypnograms are taken away, are mostly found again."""
    source = str(data_dir / "sf0.1")
    truth = I.edf_epoch_features_global_stage_job(spark, source).where("stage between 0 and 5")
    truth = truth.withColumn("stage", F.when(F.col("stage") == 4, 3).otherwise(F.col("stage")))
    odd = F.regexp_extract("path", r".*SC4\d(\d)", 1).isin(*"13579") & F.col("path").endswith("-Hypnogram.edf")
    got = I.stage_unscored_nights(I.study_files(spark, source).where(~odd), I.stage_codebook(spark, source))
    got = materialize(got, "predicted")
    odd_epochs = truth.where("Subject % 2 = 1")
    right = odd_epochs.join(got, ["recording_id", "interval"]).where("stage = predicted").count() / odd_epochs.count()
    common = truth.where("Subject % 2 = 0").groupBy("stage").count().orderBy(F.desc("count")).first()["stage"]
    assert right >= 0.6 and right >= odd_epochs.where(F.col("stage") == common).count() / odd_epochs.count() + 0.15
    assert got.select("predicted").distinct().where("predicted not in (0, 1, 2, 3, 5)").count() == 0
