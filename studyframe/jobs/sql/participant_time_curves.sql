WITH
-- include: _clean_responses
done AS (SELECT 1)
SELECT participant_id, survey_type, time_minutes, avg(response) AS mean,
       stddev_samp(response) / sqrt(count(response)) AS sem, count(response) AS n
FROM clean_responses
WHERE participant_id IS NOT NULL AND survey_type IS NOT NULL AND time_minutes IS NOT NULL
GROUP BY participant_id, survey_type, time_minutes
