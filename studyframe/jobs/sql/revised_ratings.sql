WITH old_lines AS (
  SELECT DISTINCT source_file, line_no, participant_id, survey_type,
         CASE WHEN missed IS DISTINCT FROM TRUE THEN TRY_CAST(trim(response_raw) AS DOUBLE) END AS rating
  FROM synced_prompts WHERE source_file IN (SELECT source_file FROM survey_prompts)
),
new_lines AS (
  SELECT DISTINCT source_file, line_no, participant_id, survey_type,
         CASE WHEN missed IS DISTINCT FROM TRUE THEN TRY_CAST(trim(response_raw) AS DOUBLE) END AS rating
  FROM survey_prompts WHERE source_file IN (SELECT source_file FROM synced_prompts)
)
SELECT coalesce(n.source_file, o.source_file) AS source_file, coalesce(n.line_no, o.line_no) AS line_no,
       CASE WHEN n.source_file IS NULL THEN o.participant_id ELSE n.participant_id END AS participant_id,
       CASE WHEN n.source_file IS NULL THEN o.survey_type ELSE n.survey_type END AS survey_type,
       o.rating AS old_rating, n.rating AS new_rating,
       CASE WHEN o.rating IS NULL THEN 'added' WHEN n.rating IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM old_lines o FULL JOIN new_lines n ON o.source_file = n.source_file AND o.line_no = n.line_no
WHERE o.rating IS DISTINCT FROM n.rating
