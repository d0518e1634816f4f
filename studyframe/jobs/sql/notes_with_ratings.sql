WITH
-- include: _cohort_responses
-- include: _notes
given AS (
  SELECT c.participant_id, c.study_day, c.daily_session, p.global_s, max(c.response) AS response
  FROM cohort_clean c JOIN (SELECT DISTINCT source_file, line_no, global_s FROM survey_prompts) p USING (source_file, line_no)
  WHERE c.survey_type = 'misc' AND p.global_s IS NOT NULL GROUP BY ALL
)
SELECT n.source_file, n.line_no, n.participant_id, n.study_day, n.daily_session, n.time_minutes, n.note,
       g.response AS rating, g.global_s / 60.0 AS rating_minute
FROM final_notes n ASOF LEFT JOIN given g
  ON n.participant_id = g.participant_id AND n.study_day = g.study_day AND n.daily_session = g.daily_session AND n.global_s >= g.global_s
