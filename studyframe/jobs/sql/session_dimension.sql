WITH
-- include: _clean_responses
done AS (SELECT 1)
SELECT DISTINCT participant_id, study_day, daily_session, device_type, session_type, moderator
FROM clean_responses
