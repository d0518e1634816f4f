-- Rows of eligible response files whose header has the dashboard's required columns,
-- typed and cleaned, with first-row participant attributes and every session location.
eligible_prompts AS (
  SELECT *, string_split(header, ',') AS header_names
  FROM survey_prompts
  WHERE regexp_matches(source_file, '^(.*/)?[0-9]+/final/[^/]*responses_final[^/]*\.csv$')
    AND NOT regexp_matches(source_file, '(^|/)(DQ|Dry runs)(/|$)')
),
dashboard_typed AS (
  SELECT source_file, line_no, participant_id, moderator, device_type, session_type, study_day,
         daily_session, survey_type,
         CASE WHEN list_contains(header_names, 'Target Time (seconds)') THEN target_s ELSE global_s END / 60.0
           AS time_minutes,
         CASE WHEN regexp_matches(regexp_replace(response_raw, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(response_raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS response,
         missed
  FROM eligible_prompts
  WHERE list_contains(header_names, 'Participant ID') AND list_contains(header_names, 'Study Day')
    AND list_contains(header_names, 'Daily Session') AND list_contains(header_names, 'Response')
),
first_master AS (
  SELECT participant_id, age, intake_score, recruit_group
  FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY row_no) AS rn
        FROM master_sheet WHERE participant_id IS NOT NULL)
  WHERE rn = 1
),
master_locations AS (
  SELECT DISTINCT participant_id, study_day,
         CASE session_name WHEN 'Morning' THEN 1 WHEN 'Afternoon' THEN 2 END AS daily_session, location
  FROM master_sheet WHERE location IS NOT NULL
),
clean_responses AS (
  SELECT t.source_file, t.line_no, t.participant_id, t.moderator, t.device_type, t.session_type,
         t.study_day, t.daily_session, t.survey_type, t.time_minutes, t.response, f.age, f.intake_score,
         l.location,
         CASE WHEN l.location IS NULL THEN t.session_type
              ELSE t.session_type || ' (' || l.location || ')' END AS session_label,
         CASE WHEN f.age <= 35 THEN 'Young (20-35)' WHEN f.age >= 50 THEN 'Older (50+)' END AS age_bin
  FROM dashboard_typed t
  LEFT JOIN first_master f ON f.participant_id = t.participant_id
  LEFT JOIN master_locations l ON l.participant_id = t.participant_id AND l.study_day = t.study_day
                               AND l.daily_session = t.daily_session
  WHERE t.missed IS DISTINCT FROM TRUE AND t.response IS NOT NULL
)
