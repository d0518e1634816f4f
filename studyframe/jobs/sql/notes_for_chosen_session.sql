WITH
-- include: _notes
chosen AS (
  SELECT * FROM final_notes WHERE regexp_matches(participant_id, '^0*1000$') AND study_day = 4 AND daily_session = 2
)
SELECT CAST(row_number() OVER (ORDER BY global_s ASC NULLS LAST, source_file, line_no) AS INTEGER) AS seq,
       participant_id, study_day, daily_session, time_minutes, note,
       CASE WHEN length(note) > 100 THEN substring(note, 1, 100) || '...' ELSE note END AS preview,
       count(*) OVER () AS notes, min(time_minutes) OVER () AS first_minute, max(time_minutes) OVER () AS last_minute
FROM chosen
