WITH
-- include: _notes
pid AS (
  SELECT participant_id FROM final_notes WHERE regexp_matches(participant_id, '^[0-9]+$')
  ORDER BY length(ltrim(participant_id, '0')), ltrim(participant_id, '0'), participant_id LIMIT 1
),
day AS (SELECT min(study_day) AS study_day FROM final_notes WHERE participant_id = (SELECT participant_id FROM pid)),
sess AS (
  SELECT min(daily_session) AS daily_session FROM final_notes
  WHERE participant_id = (SELECT participant_id FROM pid) AND study_day = (SELECT study_day FROM day)
),
chosen AS (
  SELECT * FROM final_notes WHERE participant_id = (SELECT participant_id FROM pid)
    AND study_day = (SELECT study_day FROM day) AND daily_session = (SELECT daily_session FROM sess)
)
SELECT participant_id, study_day, daily_session,
       CAST(row_number() OVER (ORDER BY global_s ASC NULLS LAST, source_file, line_no) AS INTEGER) AS seq,
       time_minutes, note, CASE WHEN length(note) > 100 THEN substring(note, 1, 100) || '...' ELSE note END AS preview,
       count(*) OVER () AS notes, min(time_minutes) OVER () AS first_minute, max(time_minutes) OVER () AS last_minute
FROM chosen
