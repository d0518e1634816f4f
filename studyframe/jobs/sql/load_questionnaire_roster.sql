WITH
-- include: _questionnaire
done AS (SELECT 1)
SELECT * FROM questionnaire_roster
