WITH
-- include: _clean_responses
binned AS (
  SELECT *, CASE WHEN intake_score >= 22 THEN 'High' WHEN intake_score < 22 THEN 'Low' END AS intake_bin
  FROM clean_responses WHERE survey_type = 'misc' AND response < 10
)
SELECT time_minutes, intake_bin, age_bin, avg(response) AS mean,
       stddev_samp(response) / sqrt(count(response)) AS sem, count(response) AS n
FROM binned
WHERE time_minutes IS NOT NULL AND intake_bin IS NOT NULL AND age_bin IS NOT NULL
GROUP BY time_minutes, intake_bin, age_bin
