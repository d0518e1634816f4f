WITH
-- include: _notes
days AS (
  SELECT 'day' AS level, participant_id, CAST(NULL AS INTEGER) AS study_day, list_sort(list_distinct(list(study_day))) AS options
  FROM final_notes WHERE participant_id IS NOT NULL AND study_day IS NOT NULL GROUP BY participant_id
),
sessions AS (
  SELECT 'session' AS level, participant_id, study_day, list_sort(list_distinct(list(daily_session))) AS options
  FROM final_notes WHERE participant_id IS NOT NULL AND study_day IS NOT NULL AND daily_session IS NOT NULL
  GROUP BY participant_id, study_day
)
SELECT *, options[1] AS default_option FROM (SELECT * FROM days UNION ALL SELECT * FROM sessions)
