WITH
-- include: _clean_responses
-- include: _questionnaire_scores
done AS (SELECT 1)
SELECT subscale, timing, device_type, avg(score) AS mean, stddev_samp(score) / sqrt(count(score)) AS sem,
       count(score) AS n, (SELECT count(DISTINCT participant_id) FROM questionnaire_scores) AS participants
FROM questionnaire_scores WHERE device_type IS NOT NULL
GROUP BY subscale, timing, device_type
