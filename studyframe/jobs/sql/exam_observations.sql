WITH
-- include: _exams
done AS (SELECT 1)
SELECT metric, row_no, participant_id, study_day, daily_session, phase, phase_order, device_type, session_type,
       moderator, value, status
FROM exam_obs
