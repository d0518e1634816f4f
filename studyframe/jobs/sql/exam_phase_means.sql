WITH
-- include: _exams
done AS (SELECT 1)
SELECT metric, phase, avg(value) AS mean, count(*) AS n
FROM exam_obs WHERE status = 'valid' AND phase IN ('Pre', 'Post') GROUP BY metric, phase
