WITH folders AS (
  SELECT DISTINCT split_part(rel_path, '/', 1) AS participant_id FROM source_listing
  WHERE regexp_matches(split_part(rel_path, '/', 1), '^[0-9]+$')
)
SELECT participant_id,
       CAST(row_number() OVER (ORDER BY length(ltrim(participant_id, '0')), ltrim(participant_id, '0'), participant_id)
            AS INTEGER) AS roster_order
FROM folders
