WITH
-- include: _clean_responses
-- include: _questionnaire_scores
done AS (SELECT 1)
SELECT * FROM questionnaire_scores
