WITH
-- include: _cohort_responses
counts AS (
  SELECT outcome, count(DISTINCT participant_id) AS participants
  FROM cohort_responses WHERE outcome IS NOT NULL GROUP BY outcome
)
SELECT outcome, participants, CAST(row_number() OVER (ORDER BY participants DESC, outcome) AS INTEGER) AS rank
FROM counts
