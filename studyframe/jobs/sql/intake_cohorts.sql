WITH
-- include: _questionnaire
done AS (SELECT 1)
SELECT DISTINCT participant_id, CASE WHEN intake_score >= 22 THEN 'High' ELSE 'Low' END AS cohort
FROM roster_sheet WHERE intake_score IS NOT NULL AND participant_id IS NOT NULL
