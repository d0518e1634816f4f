-- Roster sheet rows with the session types of the cohort responses, and the paired long scores.
cohort_types AS (SELECT DISTINCT participant_id, study_day, daily_session, session_type FROM cohort_responses),
typed_sheet AS (
  SELECT m.row_no, m.participant_id, m.study_day, m.session_name,
         CASE m.session_name WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 END AS daily_session, t.session_type,
         m.ssq_t_pre, m.ssq_n_pre, m.ssq_o_pre, m.ssq_d_pre, m.ssq_t_post, m.ssq_n_post, m.ssq_o_post, m.ssq_d_post
  FROM roster_sheet m LEFT JOIN cohort_types t
    ON t.participant_id = m.participant_id AND t.study_day = m.study_day
   AND t.daily_session = CASE m.session_name WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 END
),
typed_long AS (
  SELECT participant_id, study_day, daily_session, session_type, s.subscale, s.timing, s.score
  FROM typed_sheet,
  LATERAL (VALUES ('Total', 'Pre', ssq_t_pre), ('Nausea', 'Pre', ssq_n_pre), ('Oculomotor', 'Pre', ssq_o_pre),
                  ('Disorientation', 'Pre', ssq_d_pre), ('Total', 'Post', ssq_t_post), ('Nausea', 'Post', ssq_n_post),
                  ('Oculomotor', 'Post', ssq_o_post), ('Disorientation', 'Post', ssq_d_post)) s(subscale, timing, score)
  WHERE session_type IS NOT NULL
),
typed_pairs AS (
  SELECT participant_id, study_day, daily_session, subscale FROM typed_long GROUP BY ALL
  HAVING count(score) FILTER (WHERE timing = 'Pre') > 0 AND count(score) FILTER (WHERE timing = 'Post') > 0
),
questionnaire_typed AS (
  SELECT l.* FROM typed_long l
  WHERE EXISTS (SELECT 1 FROM typed_pairs p WHERE p.participant_id IS NOT DISTINCT FROM l.participant_id
                AND p.study_day IS NOT DISTINCT FROM l.study_day AND p.daily_session IS NOT DISTINCT FROM l.daily_session
                AND p.subscale = l.subscale)
)
