WITH
-- include: _clean_responses
flagged AS (
  SELECT source_file, line_no, participant_id, response_raw, missed,
         regexp_matches(regexp_replace(response_raw, '^\s+|\s+$', '', 'g'),
                        '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') IS TRUE AS numeric
  FROM eligible_prompts
)
SELECT source_file, line_no, participant_id, response_raw, missed,
       CASE WHEN missed IS TRUE THEN 'missed' ELSE 'no numeric response' END AS reason
FROM flagged WHERE missed IS TRUE OR NOT numeric
