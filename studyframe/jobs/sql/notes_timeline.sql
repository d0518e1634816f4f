WITH
-- include: _notes
done AS (SELECT 1)
SELECT participant_id, study_day, daily_session,
       CAST(row_number() OVER (PARTITION BY participant_id, study_day, daily_session
                               ORDER BY global_s ASC NULLS LAST, source_file, line_no) AS INTEGER) AS seq,
       source_file, line_no, time_minutes, note,
       CASE WHEN length(note) > 100 THEN substring(note, 1, 100) || '...' ELSE note END AS preview
FROM final_notes
