WITH
-- include: _cohort_responses
scores AS (
  SELECT participant_id, arg_min(intake_score, row_no) FILTER (WHERE intake_score IS NOT NULL) AS score
  FROM master_sheet GROUP BY participant_id
),
people AS (
  SELECT score, outcome = 'Yes' AS sick FROM participant_peaks JOIN scores USING (participant_id) WHERE score IS NOT NULL
),
counts AS (
  SELECT t.threshold, count(*) FILTER (WHERE sick AND score >= threshold) AS sick_high,
         count(*) FILTER (WHERE sick AND score < threshold) AS sick_low,
         count(*) FILTER (WHERE NOT sick AND score >= threshold) AS well_high,
         count(*) FILTER (WHERE NOT sick AND score < threshold) AS well_low
  FROM (SELECT DISTINCT score AS threshold FROM people) t CROSS JOIN people GROUP BY t.threshold
)
SELECT *, sick_high / nullif(sick_high + sick_low, 0) AS sensitivity, well_low / nullif(well_high + well_low, 0) AS specificity
FROM counts
