WITH
-- include: _cohort_responses
kept AS (SELECT * FROM cohort_responses WHERE survey_type IN ('misc', 'eyestrain') AND response < 10),
long AS (
  SELECT survey_type, c.cohort_by, c.cohort_value, h.hue_by, h.hue_value, time_minutes, response
  FROM kept,
       (SELECT 'recruit_group' AS cohort_by UNION ALL SELECT 'outcome') cb,
       (SELECT 'session_type' AS hue_by UNION ALL SELECT 'study_day') hb,
       LATERAL (SELECT cb.cohort_by, CASE cb.cohort_by WHEN 'recruit_group' THEN kept.recruit_group
                                                       ELSE kept.outcome END AS cohort_value) c,
       LATERAL (SELECT hb.hue_by, CASE hb.hue_by WHEN 'session_type' THEN kept.session_type
                                                 ELSE CAST(kept.study_day AS VARCHAR) END AS hue_value) h
)
SELECT survey_type, cohort_by, cohort_value, hue_by, hue_value, time_minutes, avg(response) AS mean,
       stddev_samp(response) / sqrt(count(response)) AS sem, count(response) AS n,
       avg(response) + stddev_samp(response) / sqrt(count(response)) AS upper,
       avg(response) - stddev_samp(response) / sqrt(count(response)) AS lower
FROM long
WHERE cohort_value IS NOT NULL AND hue_value IS NOT NULL AND time_minutes IS NOT NULL
GROUP BY survey_type, cohort_by, cohort_value, hue_by, hue_value, time_minutes
