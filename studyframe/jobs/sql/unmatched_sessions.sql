WITH
-- include: _cohort_responses
-- include: _questionnaire
-- include: _questionnaire_typed
done AS (SELECT 1)
SELECT row_no, participant_id, study_day, session_name FROM roster_sheet
WHERE row_no NOT IN (SELECT row_no FROM typed_sheet WHERE session_type IS NOT NULL)
