SELECT rel_path, regexp_extract(rel_path, '([0-9]+)/final/[^/]*$', 1) AS participant_folder, size_bytes, modified_at
FROM source_listing
WHERE regexp_matches(rel_path, '^(.*/)?[0-9]+/final/[^/]*responses_final[^/]*\.csv$')
  AND NOT regexp_matches(rel_path, '(^|/)(DQ|Dry runs)(/|$)')
