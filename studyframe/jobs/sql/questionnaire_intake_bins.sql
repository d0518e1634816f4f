WITH
-- include: _clean_responses
-- include: _questionnaire_scores
binned AS (
  SELECT *, CASE WHEN intake_score >= 22 THEN 'High' WHEN intake_score < 22 THEN 'Low' END AS intake_bin
  FROM questionnaire_scores
)
SELECT subscale, timing, intake_bin, age_bin, avg(score) AS mean, stddev_samp(score) / sqrt(count(score)) AS sem,
       count(score) AS n, (SELECT count(DISTINCT participant_id) FROM questionnaire_scores) AS participants
FROM binned WHERE intake_bin IS NOT NULL AND age_bin IS NOT NULL
GROUP BY subscale, timing, intake_bin, age_bin
