"""Reference SQL (DuckDB dialect) stating what the recording jobs return.

Each statement reads the study tables as views under their own names
(``night_recordings``, ``edf_files``, ``stage_codebook``) and is used by the
tests to check the Spark job of the same name.  The statements are written
independently of the Spark plans: labels are run-length decoded with window
sums and series instead of array functions, and seconds are matched to
channel values with joins instead of positional lookups.
"""

from __future__ import annotations

from pathlib import Path

from somnus.schema import CHANNELS

_HERE = Path(__file__).parent

_LENGTHS = ", ".join(f"len(v.{c.column})" for c in CHANNELS)
_PLAIN_LENGTHS = ", ".join(f"len({c.column})" for c in CHANNELS)
_UNNEST = ",\n         ".join(f"unnest({c.column}) AS v{j}" for j, c in enumerate(CHANNELS))
_CLEAN = ",\n         ".join(f"CASE WHEN isnan(s.v{j}) THEN NULL ELSE s.v{j} END AS v{j}" for j, _ in enumerate(CHANNELS))
_RAW = ",\n         ".join(f"s.v{j} AS {c.sample}" for j, c in enumerate(CHANNELS))

# Valid recordings, their labels, aligned lengths and per-second rows.
RECORDING_CTES = f"""
WITH distinct_rows AS (
  SELECT DISTINCT * FROM night_recordings
), ided AS (
  SELECT file_path || '|' || subject || '|' || night AS recording_id, * FROM distinct_rows
), valid AS (
  SELECT * FROM ided
  WHERE recording_id IN (SELECT recording_id FROM ided GROUP BY recording_id HAVING count(*) = 1)
    AND regexp_full_match(subject, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(subject) AS INTEGER) IS NOT NULL
    AND regexp_full_match(night, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(night) AS INTEGER) IS NOT NULL
    AND list_count(annot_time) = len(annot_time)
    AND list_count(annot_stage) = len(annot_stage)
), zipped AS (
  SELECT recording_id, i - 1 AS pos, annot_time[i] AS onset, annot_stage[i] AS stage,
         CASE WHEN i < m THEN annot_time[i + 1] - annot_time[i] END AS run_seconds
  FROM (
    SELECT recording_id, annot_time, annot_stage, least(len(annot_time), len(annot_stage)) AS m,
           unnest(range(1, least(len(annot_time), len(annot_stage)) + 1)) AS i
    FROM valid
  )
), runs AS (
  SELECT recording_id, stage, greatest(run_seconds, 0) AS run,
         CAST(coalesce(sum(greatest(run_seconds, 0)) OVER (PARTITION BY recording_id ORDER BY pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS start
  FROM zipped WHERE run_seconds IS NOT NULL
), labels AS (
  SELECT recording_id, stage, unnest(range(start, start + run)) AS t FROM runs WHERE run > 0
), label_counts AS (
  SELECT recording_id, count(*) AS n_labels FROM labels GROUP BY recording_id
), lengths AS (
  SELECT v.recording_id, least(coalesce(c.n_labels, 0), {_LENGTHS}) AS n,
         CAST(trim(v.subject) AS INTEGER) AS Subject, CAST(trim(v.night) AS INTEGER) AS Night
  FROM valid v LEFT JOIN label_counts c USING (recording_id)
), channel_values AS (
  SELECT recording_id,
         unnest(range(greatest({_PLAIN_LENGTHS}))) AS t,
         {_UNNEST}
  FROM valid
), samples AS (
  SELECT l.recording_id, l.t, l.stage, n.Subject, n.Night, n.n,
         {_RAW}
  FROM labels l
  JOIN lengths n USING (recording_id)
  JOIN channel_values s ON s.recording_id = l.recording_id AND s.t = l.t
  WHERE l.t < n.n
), seconds AS (
  SELECT l.recording_id, l.t, l.stage, n.Subject, n.Night, (l.t + 29) // 30 AS interval,
         {_CLEAN}
  FROM labels l
  JOIN lengths n USING (recording_id)
  JOIN channel_values s ON s.recording_id = l.recording_id AND s.t = l.t
  WHERE l.t BETWEEN 1 AND n.n - 2
), epochs AS (
  SELECT recording_id, CAST(interval AS BIGINT) AS interval, count(*) AS row_cnt,
         count(DISTINCT stage) AS n_stages,
         CASE WHEN count(DISTINCT stage) = 1 THEN min(stage) END AS stage,
         CASE WHEN count(DISTINCT stage) > 1 THEN 'mixed' WHEN count(*) < 30 THEN 'short' ELSE 'kept' END AS status
  FROM seconds GROUP BY recording_id, interval
)"""


def _stat(agg: str, suffix: str) -> str:
    return ",\n       ".join(f"{agg}(v{j}) AS {c.prefix}_{suffix}" for j, c in enumerate(CHANNELS))


_FEATURES_SELECT = f"""
SELECT recording_id, CAST(interval AS BIGINT) AS interval, CAST(min(stage) AS BIGINT) AS stage,
       {_stat('avg', 'mean')},
       min(Night) AS Night, min(Subject) AS Subject,
       {_stat('stddev_samp', 'std')},
       {_stat('max', 'max')},
       {_stat('min', 'min')}
FROM seconds
GROUP BY recording_id, interval
HAVING count(*) = 30 AND count(DISTINCT stage) = 1"""

EPOCH_FEATURES = (_HERE / "epoch_features.sql").read_text()


def _single(statistic: str, agg: str) -> str:
    return f"""{RECORDING_CTES}
SELECT recording_id, CAST(interval AS BIGINT) AS interval, CAST(min(stage) AS BIGINT) AS stage,
       min(Subject) AS Subject, min(Night) AS Night,
       {_stat(agg, statistic)}
FROM seconds
GROUP BY recording_id, interval
HAVING count(*) = 30 AND count(DISTINCT stage) = 1"""


REFERENCE_SQL: dict[str, str] = {
    "epoch_features": EPOCH_FEATURES,
    "epoch_mean": _single("mean", "avg"),
    "epoch_std": _single("std", "stddev_samp"),
    "epoch_max": _single("max", "max"),
    "epoch_min": _single("min", "min"),
    "zip_annotations": f"{RECORDING_CTES}\nSELECT recording_id, CAST(pos AS INTEGER) AS pos, onset, stage FROM zipped",
    "annotation_durations": f"{RECORDING_CTES}\nSELECT recording_id, CAST(pos AS INTEGER) AS pos, onset, stage, run_seconds FROM zipped",
    "expand_stage_runs": f"{RECORDING_CTES}\nSELECT recording_id, CAST(t AS BIGINT) AS t, stage FROM labels",
    "labelled_samples": f"""{RECORDING_CTES}
SELECT recording_id, CAST(t AS BIGINT) AS t, stage, Subject, Night,
       {", ".join(c.sample for c in CHANNELS)}
FROM samples""",
    "trim_edge_samples": f"{RECORDING_CTES}\nSELECT recording_id, CAST(t AS BIGINT) AS t, stage FROM seconds",
    "assign_epochs": f"{RECORDING_CTES}\nSELECT recording_id, CAST(t AS BIGINT) AS t, CAST(interval AS BIGINT) AS interval, stage FROM seconds",
    "epoch_row_count": f"{RECORDING_CTES}\nSELECT recording_id, interval, row_cnt FROM epochs",
    "epoch_distinct_stages": f"{RECORDING_CTES}\nSELECT recording_id, interval, n_stages FROM epochs",
    "find_mixed_epochs": f"{RECORDING_CTES}\nSELECT recording_id, interval FROM epochs WHERE n_stages > 1",
    "find_short_epochs": f"{RECORDING_CTES}\nSELECT recording_id, interval, row_cnt FROM epochs WHERE n_stages = 1 AND row_cnt < 30",
    "drop_mixed_epochs": f"""{RECORDING_CTES}
SELECT s.recording_id, CAST(s.t AS BIGINT) AS t, CAST(s.interval AS BIGINT) AS interval, s.stage
FROM seconds s JOIN epochs e ON e.recording_id = s.recording_id AND e.interval = s.interval
WHERE e.n_stages = 1""",
    "drop_short_epochs": f"""{RECORDING_CTES}
SELECT s.recording_id, CAST(s.t AS BIGINT) AS t, CAST(s.interval AS BIGINT) AS interval, s.stage
FROM seconds s JOIN epochs e ON e.recording_id = s.recording_id AND e.interval = s.interval
WHERE e.status = 'kept'""",
    "epoch_audit": f"{RECORDING_CTES}\nSELECT recording_id, interval, row_cnt, n_stages, stage, status FROM epochs",
    "epoch_loss_by_stage": f"""{RECORDING_CTES}
, labelled AS (
  SELECT recording_id, stage, count(*) AS labelled_seconds FROM samples GROUP BY recording_id, stage
), kept AS (
  SELECT recording_id, stage, count(*) AS kept_epochs FROM epochs WHERE status = 'kept' GROUP BY recording_id, stage
)
SELECT l.recording_id, l.stage, l.labelled_seconds, coalesce(k.kept_epochs, 0) AS kept_epochs,
       l.labelled_seconds - 30 * coalesce(k.kept_epochs, 0) AS lost_seconds
FROM labelled l LEFT JOIN kept k USING (recording_id, stage)""",
    "features_by_subject_night": f"""WITH features AS ({EPOCH_FEATURES})
SELECT Subject, Night, count(DISTINCT recording_id) AS n_recordings,
       count(DISTINCT regexp_extract(recording_id, '^([^|]*)\\|', 1)) AS n_files, count(*) AS kept_epochs
FROM features GROUP BY Subject, Night""",
    "duplicate_nights_across_files": """
SELECT subject, night, count(DISTINCT file_path) AS n_files, list_sort(list(DISTINCT file_path)) AS files
FROM night_recordings GROUP BY subject, night HAVING count(DISTINCT file_path) > 1""",
    "first_record_per_file": """
WITH d AS (SELECT DISTINCT * FROM night_recordings),
firsts AS (SELECT file_path, min(subject || chr(0) || night) AS k FROM d GROUP BY file_path)
SELECT d.file_path, min(d.subject) AS subject, min(d.night) AS night,
       (SELECT count(*) FROM d d2 WHERE d2.file_path = d.file_path) AS n_records,
       count(*) = 1 AS first_unique
FROM d JOIN firsts f ON f.file_path = d.file_path AND d.subject || chr(0) || d.night = f.k
GROUP BY d.file_path""",
    "dedupe_recordings": f"""
WITH d AS (SELECT night_recordings.*, count(*) OVER (PARTITION BY night_recordings.*) AS copies FROM night_recordings),
groups AS (
  SELECT subject, night, {", ".join(c.column for c in CHANNELS)}, annot_time, annot_stage,
         arg_min(file_path || '|' || subject || '|' || night, (file_modified, file_path)) AS recording_id,
         count(DISTINCT (file_path, file_modified)) AS n_copies, count(*) AS n_rows
  FROM night_recordings
  GROUP BY subject, night, {", ".join(c.column for c in CHANNELS)}, annot_time, annot_stage
)
SELECT recording_id, n_copies, n_rows FROM groups""",
    "channel_night_summary": f"""{RECORDING_CTES}
, stacked AS (
  {" UNION ALL ".join(f"SELECT recording_id, '{c.column}' AS channel, {c.column} AS x FROM valid" for c in CHANNELS)}
), finite AS (
  SELECT recording_id, channel, len(x) AS n_values, len(x) - list_count(x) AS n_null,
         len(list_filter(x, lambda e: isnan(e))) AS n_nan, list_filter(x, lambda e: NOT isnan(e)) AS f
  FROM stacked
)
SELECT recording_id, channel, n_values, n_null, n_nan,
       list_avg(f) AS mean, list_stddev_samp(f) AS std, list_min(f) AS min, list_max(f) AS max
FROM finite""",
    "epoch_features_unique_nights": f"""WITH features AS ({EPOCH_FEATURES}),
chosen AS (
  SELECT arg_min(file_path || '|' || subject || '|' || night, (file_modified, file_path)) AS recording_id
  FROM night_recordings
  GROUP BY subject, night, {", ".join(c.column for c in CHANNELS)}, annot_time, annot_stage
)
SELECT * FROM features WHERE recording_id IN (SELECT recording_id FROM chosen)""",
    "preprocess_first_files": EPOCH_FEATURES.replace(
        "SELECT DISTINCT * FROM night_recordings",
        """SELECT DISTINCT r.* FROM night_recordings r
  JOIN (
    SELECT file_path, min(subject || chr(0) || night) AS k FROM night_recordings
    WHERE regexp_matches(file_path, '(^|/)file_[1-3]\\.json$') GROUP BY file_path
  ) f ON f.file_path = r.file_path AND r.subject || chr(0) || r.night = f.k""",
    ),
    "stage_transitions": f"""{RECORDING_CTES}
SELECT a.recording_id, a.stage AS from_stage, b.stage AS to_stage, count(*) AS n_transitions
FROM epochs a JOIN epochs b ON b.recording_id = a.recording_id AND b.interval = a.interval + 1
WHERE a.status = 'kept' AND b.status = 'kept'
GROUP BY a.recording_id, a.stage, b.stage""",
    "scan_recording_files": """
SELECT path,
       CASE WHEN regexp_matches(path, '-PSG\\.edf$') THEN 'PSG' ELSE 'Hypnogram' END AS kind,
       regexp_extract(path, '.*SC4([0-9]{2})([0-9])', 1) AS Subject,
       regexp_extract(path, '.*SC4([0-9]{2})([0-9])', 2) AS Night
FROM edf_files
WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '(-PSG|-Hypnogram)\\.edf$')
  AND regexp_matches(path, 'SC4[0-9]{3}')""",
    "count_recording_files": """
WITH catalog AS (
  SELECT CASE WHEN regexp_matches(path, '-PSG\\.edf$') THEN 'PSG' ELSE 'Hypnogram' END AS kind FROM edf_files
  WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '(-PSG|-Hypnogram)\\.edf$') AND regexp_matches(path, 'SC4[0-9]{3}')
)
SELECT k.kind, (SELECT count(*) FROM catalog c WHERE c.kind = k.kind) AS n
FROM (VALUES ('PSG'), ('Hypnogram')) k(kind)""",
    "pair_recording_files": """
WITH catalog AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name,
         regexp_extract(path, '.*SC4([0-9]{2})([0-9])', 1) AS Subject,
         regexp_extract(path, '.*SC4([0-9]{2})([0-9])', 2) AS Night
  FROM edf_files
  WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '(-PSG|-Hypnogram)\\.edf$') AND regexp_matches(path, 'SC4[0-9]{3}')
)
SELECT p.path AS psg_path, p.Subject, p.Night, min(h.path) AS hypnogram_path
FROM catalog p LEFT JOIN catalog h
  ON h.name LIKE '%-Hypnogram.edf' AND h.folder = p.folder AND starts_with(h.name, 'SC4' || p.Subject || p.Night)
WHERE p.name LIKE '%-PSG.edf'
GROUP BY p.path, p.Subject, p.Night""",
    "limit_recordings": """
SELECT path, regexp_extract(path, '.*SC4([0-9]{2})([0-9])', 1) AS Subject,
       regexp_extract(path, '.*SC4([0-9]{2})([0-9])', 2) AS Night
FROM edf_files
WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '-PSG\\.edf$') AND regexp_matches(path, 'SC4[0-9]{3}')
ORDER BY path LIMIT 2""",
    "parse_recording_id": """
SELECT path,
       CASE WHEN regexp_matches(path, 'SC4[0-9]{3}') THEN regexp_extract(path, '.*SC4([0-9]{2})([0-9])', 1) END AS Subject,
       CASE WHEN regexp_matches(path, 'SC4[0-9]{3}') THEN regexp_extract(path, '.*SC4([0-9]{2})([0-9])', 2) END AS Night
FROM edf_files""",
}


_CHANNEL_LIST = ", ".join(c.column for c in CHANNELS)
_ANY_NULL = " OR ".join(f"list_count({c.column}) < len({c.column})" for c in CHANNELS)
_ANY_NAN = " OR ".join(f"len(list_filter({c.column}, lambda e: isnan(e))) > 0" for c in CHANNELS)
_NULLS = " + ".join(f"(len({c.column}) - list_count({c.column}))" for c in CHANNELS)
_NANS = " + ".join(f"len(list_filter({c.column}, lambda e: isnan(e)))" for c in CHANNELS)

REFERENCE_SQL["validate_recordings"] = f"""
WITH ided AS (SELECT file_path || '|' || subject || '|' || night AS recording_id, * FROM night_recordings),
variants AS (SELECT *, count(*) AS n FROM ided GROUP BY ALL),
flags AS (
  SELECT recording_id,
         count(*) > 1 AS conflicting_rows,
         bool_or(n > 1) AS repeated_row,
         bool_or(NOT (coalesce(regexp_full_match(subject, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(subject) AS INTEGER) IS NOT NULL, false)
                  AND coalesce(regexp_full_match(night, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim(night) AS INTEGER) IS NOT NULL, false))) AS bad_id,
         bool_or(list_count(annot_time) < len(annot_time) OR list_count(annot_stage) < len(annot_stage)) AS null_annotation,
         bool_or(least({_LENGTHS.replace('v.', '')}) != greatest({_LENGTHS.replace('v.', '')})) AS ragged_channels,
         bool_or(len(annot_time) != len(annot_stage)) AS ragged_annotations,
         bool_or(len(list_filter(range(1, len(annot_time)), lambda i: annot_time[i + 1] < annot_time[i])) > 0) AS unsorted_onsets,
         bool_or(coalesce(len(annot_time) > 0 AND annot_time[1] != 0, false)) AS late_first_onset,
         bool_or(least(len(annot_time), len(annot_stage)) < 2) AS few_annotations,
         bool_or({_ANY_NULL}) AS null_values,
         bool_or({_ANY_NAN}) AS nan_values
  FROM variants GROUP BY recording_id
)
SELECT recording_id, problem FROM flags
UNPIVOT (flag FOR problem IN (conflicting_rows, repeated_row, bad_id, null_annotation, ragged_channels,
         ragged_annotations, unsorted_onsets, late_first_onset, few_annotations, null_values, nan_values))
WHERE flag"""

REFERENCE_SQL["recording_quality_report"] = f"""{RECORDING_CTES}
, per_id AS (
  SELECT recording_id, count(*) AS n_rows, count(DISTINCT (file_modified, {_CHANNEL_LIST}, annot_time, annot_stage)) AS variants,
         min(subject) AS subject, min(night) AS night,
         min(least({_LENGTHS.replace('v.', '')})) AS min_channel_len, min(greatest({_LENGTHS.replace('v.', '')})) AS max_channel_len,
         min(len(annot_time)) AS n_annotations,
         CAST(min({_NULLS}) AS BIGINT) AS null_values, CAST(min({_NANS}) AS BIGINT) AS nan_values
  FROM (SELECT file_path || '|' || subject || '|' || night AS recording_id, * FROM night_recordings)
  GROUP BY recording_id
), valid_counts AS (
  SELECT v.recording_id, coalesce(c.n_labels, 0) AS n_labels,
         (SELECT count(*) FROM epochs e WHERE e.recording_id = v.recording_id) AS epochs_total,
         (SELECT count(*) FROM epochs e WHERE e.recording_id = v.recording_id AND e.status = 'kept') AS epochs_kept
  FROM valid v LEFT JOIN label_counts c USING (recording_id)
)
SELECT p.recording_id, p.subject, p.night, p.n_rows, CAST(p.min_channel_len AS INTEGER) AS min_channel_len,
       CAST(p.max_channel_len AS INTEGER) AS max_channel_len, CAST(p.n_annotations AS INTEGER) AS n_annotations,
       p.null_values, p.nan_values, v.n_labels, v.epochs_total, v.epochs_kept
FROM per_id p LEFT JOIN valid_counts v USING (recording_id)
WHERE p.variants = 1"""
