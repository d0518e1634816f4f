WITH
-- include: _cohort_responses
files AS (
  SELECT source_file, min(file_modified) AS modified, count(*) AS rows,
         list_sort(list(DISTINCT CAST(row(line_no, header, participant_id, moderator, device_type, session_type, study_day,
           daily_session, survey_type, timestamp_raw, global_s, target_s, deviation_s, response_raw, focus, missed) AS VARCHAR))) AS lines
  FROM cohort_prompts GROUP BY source_file
),
ranked AS (
  SELECT *, first_value(source_file) OVER (PARTITION BY lines ORDER BY modified, source_file) AS original_file FROM files
),
rated AS (SELECT source_file, count(*) AS n FROM cohort_responses GROUP BY source_file)
SELECT source_file, original_file, rows, coalesce(n, 0) AS repeated_ratings
FROM ranked LEFT JOIN rated USING (source_file) WHERE source_file <> original_file
