SELECT DISTINCT participant_id, study_day,
       CASE session_name WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 END AS daily_session, location
FROM master_sheet WHERE location IS NOT NULL
