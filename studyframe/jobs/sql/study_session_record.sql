WITH
-- include: _cohort_responses
-- include: _exams
-- include: _notes
ratings AS (
  SELECT participant_id, study_day, daily_session, count(*) FILTER (WHERE survey_type = 'misc') AS misc_ratings,
         max(response) FILTER (WHERE survey_type = 'misc') AS peak_misc,
         avg(response) FILTER (WHERE survey_type = 'eyestrain') AS mean_eyestrain
  FROM cohort_responses GROUP BY ALL
),
sheet AS (
  SELECT participant_id, study_day, CASE session_name WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 END AS daily_session,
         avg(ssq_t_post - ssq_t_pre) AS questionnaire_change
  FROM master_sheet GROUP BY ALL
),
tests AS (
  SELECT d.participant_id, r.study_day, d.daily_session, count(*) FILTER (WHERE phase = 'Pre') AS pre_exams,
         count(*) FILTER (WHERE phase = 'Post') AS post_exams
  FROM exam_dated d JOIN exam_ranks r USING (participant_id, exam_date) GROUP BY ALL
),
noted AS (SELECT participant_id, study_day, daily_session, count(*) AS notes FROM final_notes GROUP BY ALL),
found AS (
  SELECT participant_id, study_day, daily_session FROM ratings UNION SELECT participant_id, study_day, daily_session FROM sheet
  UNION SELECT participant_id, study_day, daily_session FROM tests UNION SELECT participant_id, study_day, daily_session FROM noted
)
SELECT participant_id, study_day, daily_session, coalesce(misc_ratings, 0) AS misc_ratings, peak_misc, mean_eyestrain,
       questionnaire_change, coalesce(pre_exams, 0) AS pre_exams, coalesce(post_exams, 0) AS post_exams, coalesce(notes, 0) AS notes
FROM found LEFT JOIN ratings USING (participant_id, study_day, daily_session)
LEFT JOIN sheet USING (participant_id, study_day, daily_session) LEFT JOIN tests USING (participant_id, study_day, daily_session)
LEFT JOIN noted USING (participant_id, study_day, daily_session)
WHERE participant_id IS NOT NULL AND study_day IS NOT NULL AND daily_session IS NOT NULL
