WITH
-- include: _clean_responses
survey_firsts AS (
  SELECT survey_type AS value, min(struct_pack(f := source_file, l := line_no)) AS first_at
  FROM clean_responses WHERE survey_type IS NOT NULL GROUP BY survey_type
),
surveys AS (
  SELECT 'survey_type' AS dimension, value, CAST(row_number() OVER (ORDER BY first_at) AS INTEGER) AS position
  FROM survey_firsts
  UNION ALL
  SELECT 'survey_type', 'SSQ', CAST((SELECT count(*) FROM survey_firsts) + 1 AS INTEGER)
),
others AS (
  SELECT DISTINCT 'participant_id' AS dimension, participant_id AS value FROM clean_responses WHERE participant_id IS NOT NULL
  UNION SELECT DISTINCT 'device_type', device_type FROM clean_responses WHERE device_type IS NOT NULL
  UNION SELECT DISTINCT 'session_type', session_type FROM clean_responses WHERE session_type IS NOT NULL
  UNION SELECT DISTINCT 'moderator', moderator FROM clean_responses WHERE moderator IS NOT NULL
)
SELECT * FROM surveys
UNION ALL
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM others
