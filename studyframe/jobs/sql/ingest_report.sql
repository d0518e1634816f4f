WITH
-- include: _clean_responses
-- include: _notes
excluded AS (SELECT DISTINCT pid FROM exclusion_list WHERE exclude = 1),
plan AS (
  SELECT s.rel_path, split_part(s.rel_path, '/', 1) AS participant_id,
         CASE WHEN t.rel_path IS NULL THEN 'NEW' WHEN s.modified_at > t.modified_at THEN 'UPDATED' ELSE 'UNCHANGED' END
           AS action
  FROM source_listing s LEFT JOIN target_listing t ON t.rel_path = s.rel_path
  WHERE regexp_matches(s.rel_path, '^[0-9]+/final/[^/]+$')
    AND coalesce(TRY_CAST(split_part(s.rel_path, '/', 1) AS BIGINT), -1) NOT IN (SELECT pid FROM excluded)
),
rejected AS (
  SELECT source_file FROM eligible_prompts
  WHERE NOT (list_contains(header_names, 'Participant ID') AND list_contains(header_names, 'Study Day')
             AND list_contains(header_names, 'Daily Session') AND list_contains(header_names, 'Response'))
  GROUP BY source_file
)
SELECT (SELECT count(DISTINCT source_file) FROM eligible_prompts) AS response_files_found,
       (SELECT count(*) FROM rejected) AS response_files_rejected,
       (SELECT count(*) FROM clean_responses) AS response_rows,
       (SELECT count(DISTINCT source_file) FROM final_notes) AS note_files_loaded,
       (SELECT count(*) FROM final_notes) AS notes_loaded,
       (SELECT count(DISTINCT participant_id) FROM plan) AS participants_synced,
       (SELECT count(*) FROM plan WHERE action = 'NEW') AS files_new,
       (SELECT count(*) FROM plan WHERE action = 'UPDATED') AS files_updated
