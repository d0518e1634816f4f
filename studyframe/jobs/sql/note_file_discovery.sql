SELECT rel_path, split_part(rel_path, '/', 1) AS participant_folder,
       TRY_CAST(NULLIF(regexp_extract(split_part(rel_path, '/', 3), '_D([0-9]+)S([0-9]+)_', 1), '') AS INTEGER) AS study_day,
       TRY_CAST(NULLIF(regexp_extract(split_part(rel_path, '/', 3), '_D([0-9]+)S([0-9]+)_', 2), '') AS INTEGER)
         AS daily_session,
       modified_at
FROM source_listing
WHERE regexp_matches(rel_path, '^[0-9]+/final/[^/]+$') AND ends_with(rel_path, '.csv')
  AND contains(lower(split_part(rel_path, '/', 3)), 'notes')
