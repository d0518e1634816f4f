WITH
-- include: _clean_responses
strain AS (SELECT * FROM clean_responses WHERE survey_type = 'eyestrain')
SELECT time_minutes, session_label, avg(response) AS mean,
       stddev_samp(response) / sqrt(count(response)) AS sem, count(response) AS n
FROM strain
WHERE time_minutes IS NOT NULL AND session_label IS NOT NULL
GROUP BY time_minutes, session_label
