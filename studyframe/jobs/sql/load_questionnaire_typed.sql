WITH
-- include: _cohort_responses
-- include: _questionnaire
-- include: _questionnaire_typed
done AS (SELECT 1)
SELECT * FROM questionnaire_typed
