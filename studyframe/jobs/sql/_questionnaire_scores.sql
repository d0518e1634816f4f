-- Study-sheet rows of participants with responses, joined to their session metadata, paired.
meta AS (
  SELECT DISTINCT participant_id, study_day, daily_session, device_type, session_type, moderator, location,
         session_label, intake_score, age, age_bin
  FROM clean_responses
),
scores_sheet AS (
  SELECT m.participant_id, m.study_day, CASE m.session_name WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 END
           AS daily_session,
         m.ssq_t_pre, m.ssq_n_pre, m.ssq_o_pre, m.ssq_d_pre, m.ssq_t_post, m.ssq_n_post, m.ssq_o_post, m.ssq_d_post
  FROM master_sheet m WHERE m.participant_id IN (SELECT participant_id FROM clean_responses)
),
scores_joined AS (
  SELECT s.*, x.device_type, x.session_type, x.moderator, x.location, x.session_label, x.intake_score, x.age,
         x.age_bin
  FROM scores_sheet s LEFT JOIN meta x
    ON x.participant_id IS NOT DISTINCT FROM s.participant_id AND x.study_day IS NOT DISTINCT FROM s.study_day
   AND x.daily_session IS NOT DISTINCT FROM s.daily_session
),
scores_long AS (
  SELECT participant_id, study_day, daily_session, device_type, session_type, moderator, location, session_label,
         intake_score, age, age_bin, s.subscale, s.timing, s.score
  FROM scores_joined,
  LATERAL (VALUES ('Total', 'Pre', ssq_t_pre), ('Nausea', 'Pre', ssq_n_pre), ('Oculomotor', 'Pre', ssq_o_pre),
                  ('Disorientation', 'Pre', ssq_d_pre), ('Total', 'Post', ssq_t_post), ('Nausea', 'Post', ssq_n_post),
                  ('Oculomotor', 'Post', ssq_o_post), ('Disorientation', 'Post', ssq_d_post)) s(subscale, timing, score)
),
scores_pairs AS (
  SELECT participant_id, study_day, daily_session, subscale FROM scores_long GROUP BY ALL
  HAVING count(score) FILTER (WHERE timing = 'Pre') > 0 AND count(score) FILTER (WHERE timing = 'Post') > 0
),
questionnaire_scores AS (
  SELECT l.* FROM scores_long l
  WHERE EXISTS (SELECT 1 FROM scores_pairs p WHERE p.participant_id IS NOT DISTINCT FROM l.participant_id
                AND p.study_day IS NOT DISTINCT FROM l.study_day AND p.daily_session IS NOT DISTINCT FROM l.daily_session
                AND p.subscale = l.subscale)
)
