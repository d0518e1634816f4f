WITH
-- include: _exams
changes AS (
  SELECT metric, count(delta) AS n_pairs, avg(delta) AS mean_delta, count(*) FILTER (WHERE delta_failed) AS n_failed
  FROM exam_pairs WHERE participant_id IN ('1000', '900', '0') GROUP BY metric
),
points AS (
  SELECT metric, count(*) FILTER (WHERE phase = 'Pre') AS n_pre, avg(value) FILTER (WHERE phase = 'Pre') AS pre_mean,
         count(*) FILTER (WHERE phase = 'Post') AS n_post, avg(value) FILTER (WHERE phase = 'Post') AS post_mean
  FROM exam_obs WHERE status = 'valid' AND participant_id IN ('1000', '900', '0') GROUP BY metric
),
-- include: _metric_labels
done AS (SELECT 1)
SELECT metric, label, coalesce(n_pairs, 0) AS n_pairs, mean_delta, coalesce(n_failed, 0) AS n_failed, coalesce(n_pre, 0) AS n_pre,
       pre_mean, coalesce(n_post, 0) AS n_post, post_mean, CAST(3 AS BIGINT) AS participants
FROM metric_labels LEFT JOIN changes USING (metric) LEFT JOIN points USING (metric)
