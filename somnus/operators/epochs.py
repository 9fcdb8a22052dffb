"""Seconds, epochs and the fate of every epoch.

A recording's labels and its seven channels are aligned by position and cut
to the shortest (``n`` seconds).  The first and last aligned second are
dropped without renumbering, so second ``t`` (1 <= t <= n - 2) falls in
epoch ``ceil(t / 30)``: epoch 1 holds seconds 1-30.  An epoch is *mixed* when
it holds more than one stage and *short* when it has fewer than 30 seconds;
only complete single-stage epochs are kept.

Every epoch lies inside one recording row, so its row count and stage set
are computed on that row with array functions (``epoch_table``), with no
shuffle.  Per-second tables are exploded from the same row and look up their
epoch's status by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnus.functions.labels import label_array, shortest_length
from somnus.operators.validation import ROW_KEY
from somnus.schema import CHANNELS, EPOCH_SECONDS


def keys(df: DataFrame) -> list[str]:
    return ["recording_id"] + ([ROW_KEY] if ROW_KEY in df.columns else [])


def prepare(rows: DataFrame, size: int = EPOCH_SECONDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``labels`` (cut to the channels), ``n``, int ids and the epoch table.

    ``rows`` are clean recordings (see ``validation.clean_recordings``);
    ``carry`` names further columns to keep.
    """
    n_channels = shortest_length()
    labels = label_array(cap=n_channels)
    prepared = rows.select(
        *keys(rows),
        F.trim("subject").try_cast("int").alias("Subject"),
        F.trim("night").try_cast("int").alias("Night"),
        *[c.column for c in CHANNELS],
        *carry,
        labels.alias("labels"),
        n_channels.alias("_n_channels"),
    )
    n = F.least(F.size("labels"), F.col("_n_channels"))
    prepared = prepared.withColumn("n", n).drop("_n_channels")
    return prepared.withColumn("epochs", epoch_table(size))


def epoch_table(size: int = EPOCH_SECONDS) -> Column:
    """Array of epoch structs for one prepared row.

    Each epoch carries its number, first second, row count, distinct-stage
    count, single stage, status and its own slice of stage labels, so that
    per-second tables are exploded from the epochs without touching the
    whole label array again.

    The label array is passed in as a lambda argument: referenced directly,
    the optimizer would inline its (costly) definition into the per-epoch
    lambda and rebuild it for every epoch.
    """
    bound = F.array(F.struct(F.col("labels").alias("labels"), F.col("n").alias("n")))
    return F.element_at(F.transform(bound, lambda b: _epochs_of(b["labels"], b["n"], size)), 1)


def _epochs_of(labels: Column, n: Column, size: int) -> Column:
    usable = F.greatest(n - 2, F.lit(0))
    n_epochs = F.floor((usable + (size - 1)) / size).cast("int")

    def epoch(_: Column, i: Column) -> Column:
        first = i * size + 1  # first second of the epoch
        row_cnt = F.least(F.lit(size), usable - first + 1)
        stages = F.slice(labels, first + 1, row_cnt)
        n_stages = F.size(F.array_distinct(stages))
        return F.struct(
            (i + 1).cast("long").alias("interval"),
            first.cast("long").alias("first"),
            row_cnt.cast("long").alias("row_cnt"),
            n_stages.cast("long").alias("n_stages"),
            F.when(n_stages == 1, F.array_min(stages)).alias("stage"),
            F.when(n_stages > 1, F.lit("mixed"))
            .when(row_cnt < size, F.lit("short"))
            .otherwise(F.lit("kept"))
            .alias("status"),
            stages.alias("stages"),
        )

    return F.transform(F.array_repeat(F.lit(0), n_epochs), epoch)


def epoch_audit(prepared: DataFrame) -> DataFrame:
    """One row per epoch of every recording: counts, single stage and status."""
    return (
        prepared.select(*keys(prepared), F.inline_outer("epochs"))
        .where(F.col("interval").isNotNull())
        .select(*keys(prepared), "interval", "row_cnt", "n_stages", "stage", "status")
    )


def labelled_samples(prepared: DataFrame) -> DataFrame:
    """Every aligned second t = 0 ... n - 1 with stage, ids and channel values."""
    exploded = prepared.select(
        *keys(prepared),
        "Subject",
        "Night",
        *[c.column for c in CHANNELS],
        F.posexplode_outer(F.slice("labels", 1, F.col("n"))).alias("t", "stage"),
    ).where(F.col("t").isNotNull())
    return exploded.select(
        *keys(prepared),
        F.col("t").cast("long").alias("t"),
        "stage",
        "Subject",
        "Night",
        *[F.get(c.column, F.col("t")).alias(c.sample) for c in CHANNELS],
    )


def trimmed_seconds(prepared: DataFrame, *carry: str, status: str | None = None) -> DataFrame:
    """Seconds 1 ... n - 2 with their epoch number, stage and epoch status.

    Exploded in two steps, epochs then their seconds; ``status`` keeps only
    epochs with that status (``"kept"``), or with no more than one stage
    (``"single"``).
    """
    # Outer generators stop the optimizer from re-evaluating the (costly)
    # generator input in a filter it would otherwise infer and push down.
    epochs = prepared.select(*keys(prepared), *carry, F.inline_outer("epochs")).where(F.col("interval").isNotNull())
    if status == "single":
        epochs = epochs.where(F.col("n_stages") <= 1)
    elif status:
        epochs = epochs.where(F.col("status") == status)
    seconds = epochs.select(
        *keys(prepared),
        *carry,
        "interval",
        "first",
        "status",
        F.posexplode("stages").alias("_k", "stage"),
    )
    return seconds.withColumn("t", F.col("first") + F.col("_k")).drop("_k", "first")


def trim_edge_samples(prepared: DataFrame) -> DataFrame:
    return trimmed_seconds(prepared).select(*keys(prepared), "t", "stage")


def assign_epochs(prepared: DataFrame) -> DataFrame:
    return trimmed_seconds(prepared).select(*keys(prepared), "t", "interval", "stage")


def drop_mixed_epochs(prepared: DataFrame) -> DataFrame:
    return trimmed_seconds(prepared, status="single").select(*keys(prepared), "t", "interval", "stage")


def drop_short_epochs(prepared: DataFrame) -> DataFrame:
    return trimmed_seconds(prepared, status="kept").select(*keys(prepared), "t", "interval", "stage")


def epoch_row_count(prepared: DataFrame) -> DataFrame:
    return epoch_audit(prepared).select(*keys(prepared), "interval", "row_cnt")


def epoch_distinct_stages(prepared: DataFrame) -> DataFrame:
    return epoch_audit(prepared).select(*keys(prepared), "interval", "n_stages")


def find_mixed_epochs(prepared: DataFrame) -> DataFrame:
    return epoch_audit(prepared).where("status = 'mixed'").select(*keys(prepared), "interval")


def find_short_epochs(prepared: DataFrame) -> DataFrame:
    return epoch_audit(prepared).where("status = 'short'").select(*keys(prepared), "interval", "row_cnt")


def epoch_loss_by_stage(prepared: DataFrame) -> DataFrame:
    """Per recording and stage: labelled seconds, kept epochs and lost seconds."""
    k = keys(prepared)
    labelled = prepared.select(*k, F.explode_outer(F.slice("labels", 1, F.col("n"))).alias("stage")).where(
        F.col("stage").isNotNull()
    ).select(
        *k, "stage", F.lit(1).alias("labelled"), F.lit(0).alias("kept")
    )
    kept = (
        epoch_audit(prepared)
        .where("status = 'kept'")
        .select(*k, "stage", F.lit(0).alias("labelled"), F.lit(1).alias("kept"))
    )
    return (
        labelled.unionByName(kept)
        .groupBy(*k, "stage")
        .agg(F.sum("labelled").cast("long").alias("labelled_seconds"), F.sum("kept").cast("long").alias("kept_epochs"))
        .withColumn("lost_seconds", F.col("labelled_seconds") - EPOCH_SECONDS * F.col("kept_epochs"))
    )


def stage_transitions(prepared: DataFrame) -> DataFrame:
    """Per recording, counts of (from, to) stages of consecutive kept epochs.

    Epoch k and k + 1 both kept count as one transition from the stage of
    k to that of k + 1 (equal stages included), giving each night's stage
    transition matrix.  Pairs are formed on the recording row; one
    aggregation counts them.
    """
    k = keys(prepared)

    def pairs(epochs: Column) -> Column:
        kept = F.filter(epochs, lambda e: e["status"] == "kept")
        return F.element_at(
            F.transform(
                F.array(kept),
                lambda ks: F.filter(
                    F.transform(
                        F.slice(ks, 2, F.greatest(F.size(ks) - 1, F.lit(0))),
                        lambda e, i: F.struct(
                            (e["interval"] - ks[i]["interval"]).alias("gap"),
                            ks[i]["stage"].alias("from_stage"),
                            e["stage"].alias("to_stage"),
                        ),
                    ),
                    lambda p: p["gap"] == 1,
                ),
            ),
            1,
        )

    exploded = prepared.select(*k, F.inline_outer(pairs(F.col("epochs")))).where(F.col("from_stage").isNotNull())
    return exploded.groupBy(*k, "from_stage", "to_stage").agg(F.count(F.lit(1)).alias("n_transitions"))
