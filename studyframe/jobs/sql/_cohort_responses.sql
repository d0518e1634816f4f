-- Rows of eligible response files whose header has Participant ID and Response, typed and
-- cleaned, with the first-row recruitment group and the per-participant sickness outcome.
cohort_prompts AS (
  SELECT *, string_split(header, ',') AS header_names
  FROM survey_prompts
  WHERE regexp_matches(source_file, '^(.*/)?[0-9]+/final/[^/]*responses_final[^/]*\.csv$')
    AND NOT regexp_matches(source_file, '(^|/)(DQ|Dry runs)(/|$)')
),
cohort_typed AS (
  SELECT source_file, line_no, participant_id, moderator, device_type, session_type, study_day,
         daily_session, survey_type,
         CASE WHEN list_contains(header_names, 'Target Time (seconds)') THEN target_s ELSE global_s END / 60.0
           AS time_minutes,
         CASE WHEN regexp_matches(regexp_replace(response_raw, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(response_raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS response,
         missed
  FROM cohort_prompts
  WHERE list_contains(header_names, 'Participant ID') AND list_contains(header_names, 'Response')
),
cohort_first_master AS (
  SELECT participant_id, recruit_group
  FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY row_no) AS rn
        FROM master_sheet WHERE participant_id IS NOT NULL)
  WHERE rn = 1
),
cohort_clean AS (
  SELECT t.*, f.recruit_group
  FROM cohort_typed t LEFT JOIN cohort_first_master f ON f.participant_id = t.participant_id
  WHERE t.missed IS DISTINCT FROM TRUE AND t.response IS NOT NULL
),
participant_peaks AS (
  SELECT participant_id, max(response) AS peak_response,
         CASE WHEN max(response) >= 3 THEN 'Yes' ELSE 'No' END AS outcome
  FROM cohort_clean WHERE survey_type = 'misc' AND participant_id IS NOT NULL
  GROUP BY participant_id
),
cohort_responses AS (
  SELECT c.source_file, c.line_no, c.participant_id, c.moderator, c.device_type, c.session_type,
         c.study_day, c.daily_session, c.survey_type, c.time_minutes, c.response, c.recruit_group, p.outcome
  FROM cohort_clean c LEFT JOIN participant_peaks p ON p.participant_id = c.participant_id
)
