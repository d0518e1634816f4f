WITH excluded AS (SELECT DISTINCT pid FROM exclusion_list WHERE exclude = 1),
src AS (
  SELECT rel_path, split_part(rel_path, '/', 1) AS participant_id, modified_at AS source_modified
  FROM source_listing WHERE regexp_matches(rel_path, '^[0-9]+/final/[^/]+$')
)
SELECT s.rel_path, s.participant_id, s.source_modified, t.modified_at AS target_modified,
       CASE WHEN t.modified_at IS NULL THEN 'NEW' WHEN s.source_modified > t.modified_at THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS action
FROM src s LEFT JOIN target_listing t ON t.rel_path = s.rel_path
WHERE TRY_CAST(s.participant_id AS BIGINT) NOT IN (SELECT pid FROM excluded)
   OR TRY_CAST(s.participant_id AS BIGINT) IS NULL
