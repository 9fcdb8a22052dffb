-- Epoch features of every valid recording, stated directly in SQL.
-- A recording is a distinct row keyed by file_path|subject|night; ids shared by
-- differing rows, non-integer ids and null annotation elements yield nothing.
-- Labels run-length decode (annot_stage, annot_time) in array order from second 0;
-- seconds 1 .. n-2 are used, n being the shortest of the labels and the channels;
-- second t falls in epoch ceil(t / 30); kept epochs have 30 seconds and one stage.
WITH distinct_rows AS (
  SELECT DISTINCT * FROM night_recordings
), ided AS (
  SELECT file_path || '|' || subject || '|' || night AS recording_id, * FROM distinct_rows
), valid AS (
  SELECT * FROM ided
  WHERE recording_id IN (SELECT recording_id FROM ided GROUP BY recording_id HAVING count(*) = 1)
    AND regexp_full_match(subject, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(subject) AS INTEGER) IS NOT NULL
    AND regexp_full_match(night, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(night) AS INTEGER) IS NOT NULL
    AND list_count(annot_time) = len(annot_time)
    AND list_count(annot_stage) = len(annot_stage)
), pairs AS (
  SELECT recording_id, i, annot_stage[i] AS stage, greatest(annot_time[i + 1] - annot_time[i], 0) AS run
  FROM (
    SELECT recording_id, annot_time, annot_stage,
           unnest(range(1, least(len(annot_time), len(annot_stage)))) AS i
    FROM valid
  )
), runs AS (
  SELECT recording_id, stage, run,
         CAST(coalesce(sum(run) OVER (PARTITION BY recording_id ORDER BY i
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS start
  FROM pairs
), labels AS (
  SELECT recording_id, stage, unnest(range(start, start + run)) AS t FROM runs WHERE run > 0
), label_counts AS (
  SELECT recording_id, count(*) AS n_labels FROM labels GROUP BY recording_id
), lengths AS (
  SELECT v.recording_id,
         least(coalesce(c.n_labels, 0), len(v.eeg_fpz_cz), len(v.eeg_pz_oz), len(v.emg_submental), len(v.eog_horizontal), len(v.event_marker), len(v.resp_oro_nasal), len(v.temp_rectal)) AS n,
         CAST(trim(v.subject) AS INTEGER) AS Subject, CAST(trim(v.night) AS INTEGER) AS Night
  FROM valid v LEFT JOIN label_counts c USING (recording_id)
), channel_values AS (
  SELECT recording_id,
         unnest(range(greatest(len(eeg_fpz_cz), len(eeg_pz_oz), len(emg_submental), len(eog_horizontal), len(event_marker), len(resp_oro_nasal), len(temp_rectal)))) AS t,
         unnest(eeg_fpz_cz) AS v0,
         unnest(eeg_pz_oz) AS v1,
         unnest(emg_submental) AS v2,
         unnest(eog_horizontal) AS v3,
         unnest(event_marker) AS v4,
         unnest(resp_oro_nasal) AS v5,
         unnest(temp_rectal) AS v6
  FROM valid
), seconds AS (
  SELECT l.recording_id, l.t, l.stage, n.Subject, n.Night, (l.t + 29) // 30 AS interval,
         CASE WHEN isnan(s.v0) THEN NULL ELSE s.v0 END AS v0,
         CASE WHEN isnan(s.v1) THEN NULL ELSE s.v1 END AS v1,
         CASE WHEN isnan(s.v2) THEN NULL ELSE s.v2 END AS v2,
         CASE WHEN isnan(s.v3) THEN NULL ELSE s.v3 END AS v3,
         CASE WHEN isnan(s.v4) THEN NULL ELSE s.v4 END AS v4,
         CASE WHEN isnan(s.v5) THEN NULL ELSE s.v5 END AS v5,
         CASE WHEN isnan(s.v6) THEN NULL ELSE s.v6 END AS v6
  FROM labels l
  JOIN lengths n USING (recording_id)
  JOIN channel_values s ON s.recording_id = l.recording_id AND s.t = l.t
  WHERE l.t BETWEEN 1 AND n.n - 2
)
SELECT recording_id, CAST(interval AS BIGINT) AS interval, CAST(min(stage) AS BIGINT) AS stage,
       avg(v0) AS eeg_Fpz_mean,
       avg(v1) AS eeg_Pz_Ox_mean,
       avg(v2) AS EMG_submental_mean,
       avg(v3) AS EOG_horizontal_mean,
       avg(v4) AS Event_marker_mean,
       avg(v5) AS Resp_oro_nasal_mean,
       avg(v6) AS Temp_rectal_mean,
       min(Night) AS Night, min(Subject) AS Subject,
       stddev_samp(v0) AS eeg_Fpz_std,
       stddev_samp(v1) AS eeg_Pz_Ox_std,
       stddev_samp(v2) AS EMG_submental_std,
       stddev_samp(v3) AS EOG_horizontal_std,
       stddev_samp(v4) AS Event_marker_std,
       stddev_samp(v5) AS Resp_oro_nasal_std,
       stddev_samp(v6) AS Temp_rectal_std,
       max(v0) AS eeg_Fpz_max,
       max(v1) AS eeg_Pz_Ox_max,
       max(v2) AS EMG_submental_max,
       max(v3) AS EOG_horizontal_max,
       max(v4) AS Event_marker_max,
       max(v5) AS Resp_oro_nasal_max,
       max(v6) AS Temp_rectal_max,
       min(v0) AS eeg_Fpz_min,
       min(v1) AS eeg_Pz_Ox_min,
       min(v2) AS EMG_submental_min,
       min(v3) AS EOG_horizontal_min,
       min(v4) AS Event_marker_min,
       min(v5) AS Resp_oro_nasal_min,
       min(v6) AS Temp_rectal_min
FROM seconds
GROUP BY recording_id, interval
HAVING count(*) = 30 AND count(DISTINCT stage) = 1
