"""Which recordings can be used, and which copy of each.

A recording is identified by ``recording_id`` = ``file_path|subject|night``.
The same id can occur in several rows: identical repeats count once, while
ids shared by *differing* rows are conflicting and yield nothing.  Ids whose
subject or night is not integer text, and recordings with a null annotation
element, yield nothing either.

The decision is made on narrow per-row values (ids, flags, and two content
hashes for ids that occur more than once), never on the wide rows
themselves: they are aggregated per id with map-side combining, so even an
id repeated in a third of all rows sends at most one small row per map task
through the shuffle.  The result,
one row per recording, is written to the shared checkpoint folder and its
size is counted before it is used; only a table below
``somnus.maxBroadcastRows`` rows is broadcast to filter the wide rows before
they are exploded.  A larger one is applied after the epoch aggregation,
where the data is about thirty times smaller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from somnus.functions.ids import integer_text, recording_id
from somnus.schema import CHANNEL_COLUMNS, RECORD_FIELDS

ROW_KEY = "_row_key"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def _nan() -> Column:
    return F.lit(float("nan"))


def with_row_key(rows: DataFrame) -> DataFrame:
    """Give every input row a stable identity, kept by the readers of this package.

    Readers add the key from the scan's file metadata; other inputs get one
    from their partition and position.
    """
    if ROW_KEY in rows.columns:
        return rows
    return rows.withColumn(ROW_KEY, F.monotonically_increasing_id())


def with_recording_id(rows: DataFrame) -> DataFrame:
    if "recording_id" in rows.columns:
        return rows
    return rows.withColumn("recording_id", recording_id())


def _digest(rows: DataFrame, cols: list[str]) -> tuple[Column, Column]:
    """Two independent hashes of the given columns of a row.

    Hashes skip nulls and array boundaries, so the size and the places of
    nulls are hashed as well.  NaN is normalised: equal rows always agree.
    """
    parts: list[Column] = []
    for name in cols:
        col = F.col(name)
        parts.append(col.isNull())
        if isinstance(rows.schema[name].dataType, ArrayType):
            parts += [F.size(col), F.transform(col, lambda x: x.isNull())]
        parts.append(col)
    return F.xxhash64(*parts), F.hash(*parts).cast("long")


def _count_nulls(col: str) -> Column:
    return F.size(col) - F.size(F.array_compact(col))


def _count_nans(col: str) -> Column:
    compact = F.array_compact(col)
    return F.size(compact) - F.size(F.array_remove(compact, _nan()))


def _sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def row_profile(rows: DataFrame) -> DataFrame:
    """One narrow row per input row: ids, hashes, lengths and defect flags."""
    rows = with_recording_id(with_row_key(rows))
    times = F.col("annot_time")
    n_time = F.size("annot_time")
    lengths = [F.size(c) for c in CHANNEL_COLUMNS]
    steps = F.transform(F.slice(times, 2, F.greatest(n_time - 1, F.lit(0))), lambda x, i: x < times[i])
    decreases = F.exists(steps, lambda down: down)
    row_cols = [c for c in rows.columns if c not in (ROW_KEY, "recording_id")]
    return rows.select(
        "recording_id",
        "file_path",
        "file_modified",
        "subject",
        "night",
        ROW_KEY,
        _digest(rows, row_cols)[0].alias("row_digest"),
        _digest(rows, row_cols)[1].alias("row_digest2"),
        _digest(rows, list(RECORD_FIELDS))[0].alias("content_digest"),
        _digest(rows, list(RECORD_FIELDS))[1].alias("content_digest2"),
        (integer_text("subject") & integer_text("night")).alias("id_ok"),
        (
            F.exists("annot_time", lambda x: x.isNull()) | F.exists("annot_stage", lambda x: x.isNull())
        ).alias("null_annotation"),
        (F.least(*lengths) != F.greatest(*lengths)).alias("ragged_channels"),
        (n_time != F.size("annot_stage")).alias("ragged_annotations"),
        F.coalesce(decreases, F.lit(False)).alias("unsorted_onsets"),
        F.coalesce((n_time > 0) & (times[0] != 0), F.lit(False)).alias("late_first_onset"),
        (F.least(n_time, F.size("annot_stage")) < 2).alias("few_annotations"),
        _sum([_count_nulls(c) for c in CHANNEL_COLUMNS]).cast("long").alias("null_values"),
        _sum([_count_nans(c) for c in CHANNEL_COLUMNS]).cast("long").alias("nan_values"),
        F.least(*lengths).alias("min_channel_len"),
        F.greatest(*lengths).alias("max_channel_len"),
        n_time.alias("n_annotations"),
    )


@dataclass
class CleanRecordings:
    """Valid recordings, one copy each, and how to finish the selection.

    ``rows`` carries ``recording_id`` and the row key.  When the table of
    chosen copies was small enough to broadcast, ``rows`` is already filtered
    and ``finish`` only drops the key; otherwise ``finish`` applies the
    selection to a (much smaller) result keyed by recording and row key.
    """

    rows: DataFrame
    chosen: DataFrame | None

    def finish(self, result: DataFrame) -> DataFrame:
        if self.chosen is not None:
            result = result.join(self.chosen, ["recording_id", ROW_KEY], "left_semi")
        return result.drop(ROW_KEY)


def clean_recordings(rows: DataFrame, max_broadcast_rows: int | None = None) -> CleanRecordings:
    """Keep one copy of every valid recording (see the module notes).

    The decision is first made on narrow columns (ids and the small
    annotation arrays): an id with one row needs no content comparison.
    Only rows of ids that occur more than once are hashed, so a study
    without repeats is never read in full for the decision.
    """
    spark = rows.sparkSession
    from somnus.session import materialize, shared_folder

    shared_folder(spark)
    if max_broadcast_rows is None:
        max_broadcast_rows = int(spark.conf.get("somnus.maxBroadcastRows", str(DEFAULT_MAX_BROADCAST_ROWS)))
    rows = with_recording_id(with_row_key(rows))
    id_ok = integer_text("subject") & integer_text("night")
    null_annotation = F.exists("annot_time", lambda x: x.isNull()) | F.exists("annot_stage", lambda x: x.isNull())
    narrow = rows.select("recording_id", ROW_KEY, id_ok.alias("id_ok"), null_annotation.alias("null_annotation"))
    per_id = (
        narrow.groupBy("recording_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(ROW_KEY).alias("first_key"),
            F.bool_and("id_ok").alias("id_ok"),
            F.bool_or("null_annotation").alias("null_annotation"),
        )
        .where(F.col("id_ok") & ~F.col("null_annotation"))
    )
    per_id = materialize(per_id, "recording_ids")
    single = per_id.where(F.col("n_rows") == 1).select("recording_id", F.col("first_key").alias(ROW_KEY))
    repeated = per_id.where(F.col("n_rows") > 1).select("recording_id")
    n_repeated = repeated.count()
    chosen = single
    if n_repeated:
        if n_repeated <= max_broadcast_rows:
            candidates = rows.join(F.broadcast(repeated), "recording_id", "left_semi")
        else:
            candidates = rows
        row_cols = [c for c in candidates.columns if c not in (ROW_KEY, "recording_id")]
        hashed = candidates.select(
            "recording_id", ROW_KEY, _digest(rows, row_cols)[0].alias("d1"), _digest(rows, row_cols)[1].alias("d2")
        )
        variants = hashed.groupBy("recording_id", "d1", "d2").agg(F.min(ROW_KEY).alias("key"))
        agreed = (
            variants.groupBy("recording_id")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.min("key").alias(ROW_KEY))
            .where(F.col("n_variants") == 1)
            .join(repeated, "recording_id", "left_semi")
            .select("recording_id", ROW_KEY)
        )
        chosen = single.unionByName(agreed)
    chosen = materialize(chosen, "chosen_copies")
    if chosen.count() <= max_broadcast_rows:
        return CleanRecordings(rows.join(F.broadcast(chosen), ["recording_id", ROW_KEY], "left_semi"), None)
    usable = id_ok & ~F.coalesce(null_annotation, F.lit(False))  # the rest can't be chosen, and may not even parse
    return CleanRecordings(rows.where(usable), chosen)


def distinct_recordings(rows: DataFrame) -> DataFrame:
    """Distinct rows with their recording id, conflicting ids included.

    Copies are removed through the narrow profile, like ``clean_recordings``,
    but nothing else is filtered.
    """
    spark = rows.sparkSession
    from somnus.session import materialize, shared_folder

    shared_folder(spark)
    rows = with_recording_id(with_row_key(rows))
    profile = row_profile(rows)
    chosen = (
        profile.groupBy("recording_id", "row_digest", "row_digest2")
        .agg(F.min(ROW_KEY).alias(ROW_KEY))
        .select("recording_id", ROW_KEY)
    )
    chosen = materialize(chosen, "distinct_rows")
    limit = int(spark.conf.get("somnus.maxBroadcastRows", str(DEFAULT_MAX_BROADCAST_ROWS)))
    side = F.broadcast(chosen) if chosen.count() <= limit else chosen
    return rows.join(side, ["recording_id", ROW_KEY], "left_semi")


_PROBLEMS = (
    "conflicting_rows",
    "repeated_row",
    "bad_id",
    "null_annotation",
    "ragged_channels",
    "ragged_annotations",
    "unsorted_onsets",
    "late_first_onset",
    "few_annotations",
    "null_values",
    "nan_values",
)


def validate_recordings(rows: DataFrame) -> DataFrame:
    """One row per recording and defect found among its rows."""
    profile = row_profile(rows)
    variants = profile.groupBy("recording_id", "row_digest", "row_digest2").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(~F.col("id_ok")).alias("bad_id"),
        *[
            F.bool_or(c).alias(c)
            for c in (
                "null_annotation",
                "ragged_channels",
                "ragged_annotations",
                "unsorted_onsets",
                "late_first_onset",
                "few_annotations",
            )
        ],
        F.bool_or(F.col("null_values") > 0).alias("null_values"),
        F.bool_or(F.col("nan_values") > 0).alias("nan_values"),
    )
    per_id = variants.groupBy("recording_id").agg(
        (F.count(F.lit(1)) > 1).alias("conflicting_rows"),
        F.bool_or(F.col("n") > 1).alias("repeated_row"),
        *[F.bool_or(p).alias(p) for p in _PROBLEMS[2:]],
    )
    flags = F.array(*[F.when(F.col(p), F.lit(p)) for p in _PROBLEMS])
    return per_id.select("recording_id", F.explode(F.array_compact(flags)).alias("problem"))


def dedupe_recordings(rows: DataFrame) -> DataFrame:
    """Nights delivered more than once: one row per group of equal content.

    Rows are equal when subject, night, the channels and both annotation
    arrays are equal, whatever file delivered them.  The member with the
    earliest file_modified, then smallest file_path, represents the group.
    """
    profile = row_profile(rows)
    distinct = profile.groupBy("content_digest", "content_digest2", "row_digest", "row_digest2").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("file_modified", "file_path", "recording_id")).alias("first"),
    )
    return distinct.groupBy("content_digest", "content_digest2").agg(
        F.min("first").getField("recording_id").alias("recording_id"),
        F.count(F.lit(1)).alias("n_copies"),
        F.sum("n").alias("n_rows"),
    ).drop("content_digest", "content_digest2")


def first_record_per_file(rows: DataFrame) -> DataFrame:
    """Per file, the record a one-record-per-file reader would use.

    That is the record with the smallest subject, then night (text order).
    ``first_unique`` is false when differing rows tie for that place.
    """
    profile = row_profile(rows)
    per_variant = profile.groupBy("file_path", "subject", "night", "row_digest", "row_digest2").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_variant.groupBy("file_path", "subject", "night").agg(F.count(F.lit(1)).alias("variants"))
    return per_id.groupBy("file_path").agg(
        F.min(F.struct("subject", "night", "variants")).alias("first"),
        F.sum("variants").alias("n_records"),
    ).select(
        "file_path",
        F.col("first.subject").alias("subject"),
        F.col("first.night").alias("night"),
        "n_records",
        (F.col("first.variants") == 1).alias("first_unique"),
    )


def duplicate_nights_across_files(rows: DataFrame) -> DataFrame:
    """Subject and night codes found in more than one file."""
    pairs = rows.select("subject", "night", "file_path").distinct()
    return (
        pairs.groupBy("subject", "night")
        .agg(F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("file_path")).alias("files"))
        .where(F.col("n_files") > 1)
    )
