WITH
-- include: _cohort_responses
kept AS (
  SELECT *, 'D' || CAST(study_day AS VARCHAR) || 'S' || CAST(daily_session AS VARCHAR) AS day_session
  FROM cohort_responses WHERE survey_type IN ('misc', 'eyestrain') AND response < 10
)
SELECT survey_type, recruit_group, day_session,
       CAST(list_position(['D1S1', 'D1S2', 'D2S1', 'D2S2', 'D3S1', 'D3S2', 'D4S1', 'D4S2'], day_session) - 1 AS INTEGER)
         AS session_order,
       avg(response) AS mean, stddev_samp(response) / sqrt(count(response)) AS sem, count(response) AS n,
       avg(response) + stddev_samp(response) / sqrt(count(response)) AS upper,
       avg(response) - stddev_samp(response) / sqrt(count(response)) AS lower
FROM kept
WHERE recruit_group IS NOT NULL AND day_session IS NOT NULL
GROUP BY survey_type, recruit_group, day_session
