WITH
-- include: _cohort_responses
own AS (
  SELECT participant_id, device_type, avg(response) AS mean FROM cohort_responses
  WHERE survey_type = 'misc' AND participant_id IS NOT NULL AND device_type IS NOT NULL
  GROUP BY participant_id, device_type
)
SELECT a.device_type AS device_a, b.device_type AS device_b, count(*) AS participants, avg(a.mean) AS mean_a, avg(b.mean) AS mean_b,
       avg(a.mean - b.mean) AS mean_difference, stddev_samp(a.mean - b.mean) / sqrt(count(*)) AS sem
FROM own a JOIN own b ON a.participant_id = b.participant_id AND a.device_type < b.device_type
GROUP BY a.device_type, b.device_type
