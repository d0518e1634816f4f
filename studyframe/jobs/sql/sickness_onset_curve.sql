WITH
-- include: _cohort_responses
watched AS (
  SELECT device_type, min(time_minutes) FILTER (WHERE response >= 3) AS onset, max(time_minutes) AS last_minute
  FROM cohort_responses
  WHERE survey_type = 'misc' AND time_minutes IS NOT NULL AND participant_id IS NOT NULL AND study_day IS NOT NULL
    AND daily_session IS NOT NULL AND device_type IS NOT NULL
  GROUP BY participant_id, study_day, daily_session, device_type
),
steps AS (
  SELECT o.device_type, o.minute, count(*) AS at_risk, count(*) FILTER (WHERE w.onset = o.minute) AS onsets
  FROM (SELECT DISTINCT device_type, onset AS minute FROM watched WHERE onset IS NOT NULL) o
  JOIN watched w ON w.device_type = o.device_type AND coalesce(w.onset, w.last_minute) >= o.minute
  GROUP BY o.device_type, o.minute
)
SELECT device_type, minute, at_risk, onsets,
       (SELECT product(1 - e.onsets / e.at_risk) FROM steps e WHERE e.device_type = s.device_type AND e.minute <= s.minute) AS share_well
FROM steps s
