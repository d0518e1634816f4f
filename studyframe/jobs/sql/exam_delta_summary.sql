WITH
-- include: _exams
done AS (SELECT 1)
SELECT metric, avg(delta) FILTER (WHERE delta IS NOT NULL AND NOT delta_failed) AS mean_delta,
       count(*) FILTER (WHERE delta IS NOT NULL AND NOT delta_failed) AS n_valid,
       count(*) FILTER (WHERE delta_failed) AS n_failed, count(*) AS n_pairs,
       count(DISTINCT participant_id) AS participants
FROM exam_pairs GROUP BY metric
