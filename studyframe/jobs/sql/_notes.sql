-- Notes of final note files (top-level <digits>/final/*.csv whose name contains "notes").
final_notes AS (
  SELECT source_file, line_no, split_part(source_file, '/', 3) AS file_name, participant_id, timestamp_raw, global_s,
         note,
         TRY_CAST(NULLIF(regexp_extract(split_part(source_file, '/', 3), '_D([0-9]+)S([0-9]+)_', 1), '') AS INTEGER)
           AS study_day,
         TRY_CAST(NULLIF(regexp_extract(split_part(source_file, '/', 3), '_D([0-9]+)S([0-9]+)_', 2), '') AS INTEGER)
           AS daily_session,
         global_s / 60.0 AS time_minutes
  FROM session_notes
  WHERE regexp_matches(source_file, '^[0-9]+/final/[^/]+$') AND ends_with(source_file, '.csv')
    AND contains(lower(split_part(source_file, '/', 3)), 'notes')
)
