WITH
-- include: _cohort_responses
-- include: _questionnaire
-- include: _questionnaire_typed
stacked AS (
  SELECT 'study_day' AS facet_by, CAST(study_day AS VARCHAR) AS facet_value, subscale, timing, score
  FROM questionnaire_roster
  UNION ALL
  SELECT 'session_type', session_type, subscale, timing, score FROM questionnaire_typed
)
SELECT facet_by, facet_value, subscale, timing,
       CAST(list_position(['Total', 'Nausea', 'Oculomotor', 'Disorientation'], subscale) - 1 AS INTEGER) AS subscale_order,
       CAST(list_position(['Pre', 'Post'], timing) - 1 AS INTEGER) AS timing_order,
       avg(score) AS mean, stddev_samp(score) / sqrt(count(score)) AS sem, count(score) AS n
FROM stacked WHERE facet_value IS NOT NULL AND subscale IS NOT NULL AND timing IS NOT NULL
GROUP BY facet_by, facet_value, subscale, timing
