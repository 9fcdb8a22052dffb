"""Data-quality figures of recordings: per recording, per channel, per study."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnus.functions.labels import label_count
from somnus.operators.epochs import keys
from somnus.operators.validation import ROW_KEY, row_profile
from somnus.schema import CHANNEL_COLUMNS



def _nan() -> Column:
    return F.lit(float("nan"))
QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _finite(values: Column) -> Column:
    """Array without null and NaN elements."""
    return F.array_remove(F.array_compact(values), _nan())


def stacked_channels(rows: DataFrame) -> DataFrame:
    """One row per recording and channel with that channel's full array."""
    return rows.select(
        *keys(rows),
        F.inline(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("values")) for c in CHANNEL_COLUMNS])),
    )


def channel_night_summary(rows: DataFrame) -> DataFrame:
    """Whole-array statistics of every channel of every (clean) recording.

    Computed on each recording row with array functions: no shuffle.
    """
    stacked = stacked_channels(rows).withColumn("_v", _finite(F.col("values")))
    n = F.size("_v")
    total = F.aggregate("_v", F.lit(0.0), lambda a, x: a + x)
    with_mean = stacked.withColumn("_mean", F.when(n > 0, total / n))
    squares = F.aggregate("_v", F.lit(0.0), lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean")))
    return with_mean.select(
        *keys(rows),
        "channel",
        F.size("values").cast("long").alias("n_values"),
        (F.size("values") - F.size(F.array_compact("values"))).cast("long").alias("n_null"),
        (F.size(F.array_compact("values")) - n).cast("long").alias("n_nan"),
        F.col("_mean").alias("mean"),
        F.when(n > 1, F.sqrt(squares / (n - 1))).alias("std"),
        F.when(n > 0, F.array_min("_v")).alias("min"),
        F.when(n > 0, F.array_max("_v")).alias("max"),
    )


def approx_night_medians(rows: DataFrame) -> DataFrame:
    """Median of every channel of every recording (exact, from a row-local sort)."""
    stacked = stacked_channels(rows).withColumn("_v", F.sort_array(_finite(F.col("values"))))
    n = F.size("_v")
    return stacked.select(
        *keys(rows),
        "channel",
        F.when(n > 0, F.col("_v")[F.ceil(n / 2).cast("int") - 1]).alias("median"),
    )


def approx_channel_quantiles(rows: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of every channel over all values of all recordings.

    ``percentile_approx`` builds mergeable sketches on every map task, so each
    channel's group costs one small sketch per task in the shuffle; the rank
    error is at most 1/accuracy of the count.
    """
    values = stacked_channels(rows).select("channel", F.explode_outer(_finite(F.col("values"))).alias("v"))
    values = values.where(F.col("v").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_channel = values.groupBy("channel").agg(F.percentile_approx("v", qs, accuracy).alias("values"))
    return per_channel.select(
        "channel",
        F.posexplode("values").alias("_i", "value"),
    ).select("channel", qs[F.col("_i")].alias("q"), "value")


def recording_quality_report(rows: DataFrame) -> DataFrame:
    """One line of data-quality figures per recording id (conflicting ids left out).

    Length, annotation and missing-value figures come from the narrow row
    profile; label and epoch counts only exist for valid recordings.
    """
    from somnus.operators.epochs import prepare
    from somnus.operators.validation import clean_recordings

    profile = row_profile(rows)
    figures = ("subject", "night", "min_channel_len", "max_channel_len", "n_annotations", "null_values", "nan_values")
    per_variant = profile.groupBy("recording_id", "row_digest", "row_digest2").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in figures]
    )
    per_id = (
        per_variant.groupBy("recording_id")
        .agg(F.count(F.lit(1)).alias("_variants"), F.sum("n").alias("n_rows"), *[F.first(c).alias(c) for c in figures])
        .where("_variants = 1")
        .drop("_variants")
    )
    clean = clean_recordings(rows)
    prepared = prepare(clean.rows.withColumn("_labels_total", label_count()), carry=("_labels_total",))
    epochs = clean.finish(
        prepared.select(
            *keys(prepared),
            F.col("_labels_total").alias("n_labels"),
            F.size("epochs").cast("long").alias("epochs_total"),
            F.size(F.filter("epochs", lambda e: e["status"] == "kept")).cast("long").alias("epochs_kept"),
        )
    )
    return per_id.join(epochs, "recording_id", "left").select(
        "recording_id",
        "subject",
        "night",
        F.col("n_rows").cast("long").alias("n_rows"),
        "min_channel_len",
        "max_channel_len",
        "n_annotations",
        "null_values",
        "nan_values",
        "n_labels",
        "epochs_total",
        "epochs_kept",
    )
