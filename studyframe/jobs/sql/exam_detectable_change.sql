WITH
-- include: _exams
baseline AS (
  SELECT DISTINCT metric, row_no, participant_id, value FROM exam_obs
  WHERE phase = 'Pre' AND status = 'valid' AND participant_id IS NOT NULL
),
centred AS (SELECT *, value - avg(value) OVER (PARTITION BY metric, participant_id) AS off FROM baseline),
spread AS (
  SELECT metric, count(*) AS n_values, count(DISTINCT participant_id) AS n_participants,
         sqrt(sum(off * off) / nullif(count(*) - count(DISTINCT participant_id), 0)) AS within_sd
  FROM centred GROUP BY metric
),
limits AS (
  SELECT m.metric, coalesce(n_values, 0) AS n_values, coalesce(n_participants, 0) AS n_participants, within_sd,
         1.96 * sqrt(2) * within_sd AS detectable_change
  FROM (SELECT DISTINCT metric FROM exam_obs) m LEFT JOIN spread s ON s.metric = m.metric
),
pairs AS (SELECT DISTINCT metric, pre_row_no, post_row_no, delta FROM exam_pairs WHERE delta IS NOT NULL)
SELECT l.metric, n_values, n_participants, within_sd, detectable_change, count(p.delta) AS pairs,
       CASE WHEN within_sd IS NOT NULL THEN count(*) FILTER (p.delta > detectable_change) END AS risen,
       CASE WHEN within_sd IS NOT NULL THEN count(*) FILTER (p.delta < -detectable_change) END AS fallen
FROM limits l LEFT JOIN pairs p ON p.metric = l.metric
GROUP BY l.metric, n_values, n_participants, within_sd, detectable_change
