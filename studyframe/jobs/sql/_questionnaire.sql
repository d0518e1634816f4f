-- Roster, unpivoted questionnaire scores and the three paired variants.
roster AS (
  SELECT DISTINCT split_part(rel_path, '/', 1) AS participant_id FROM source_listing
  WHERE regexp_matches(split_part(rel_path, '/', 1), '^[0-9]+$')
),
roster_sheet AS (SELECT * FROM master_sheet WHERE participant_id IN (SELECT participant_id FROM roster)),
roster_long AS (
  SELECT participant_id, study_day, session_name, s.subscale, s.timing, s.score
  FROM roster_sheet,
  LATERAL (VALUES ('Total', 'Pre', ssq_t_pre), ('Nausea', 'Pre', ssq_n_pre), ('Oculomotor', 'Pre', ssq_o_pre),
                  ('Disorientation', 'Pre', ssq_d_pre), ('Total', 'Post', ssq_t_post), ('Nausea', 'Post', ssq_n_post),
                  ('Oculomotor', 'Post', ssq_o_post), ('Disorientation', 'Post', ssq_d_post)) s(subscale, timing, score)
),
roster_pairs AS (
  SELECT participant_id, study_day, session_name, subscale FROM roster_long GROUP BY ALL
  HAVING count(score) FILTER (WHERE timing = 'Pre') > 0 AND count(score) FILTER (WHERE timing = 'Post') > 0
),
questionnaire_roster AS (
  SELECT l.* FROM roster_long l
  WHERE EXISTS (SELECT 1 FROM roster_pairs p WHERE p.participant_id IS NOT DISTINCT FROM l.participant_id
                AND p.study_day IS NOT DISTINCT FROM l.study_day AND p.session_name IS NOT DISTINCT FROM l.session_name
                AND p.subscale = l.subscale)
)
