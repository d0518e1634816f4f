WITH
-- include: _cohort_responses
-- include: _notes
held AS (
  SELECT 'responses' AS kind, source_file, participant_id FROM cohort_clean
  UNION ALL
  SELECT 'notes' AS kind, source_file, participant_id FROM final_notes
),
filed AS (
  SELECT *, string_split(source_file, '/')[-3] AS folder_id FROM held
)
SELECT kind, source_file, participant_id, folder_id, count(*) AS rows,
       CASE WHEN participant_id IS NULL OR regexp_full_match(participant_id, '\s*') THEN 'missing'
            WHEN regexp_full_match(participant_id, '[0-9]+') AND ltrim(participant_id, '0') = ltrim(folder_id, '0') THEN 'zeros'
            WHEN participant_id IN (SELECT participant_id FROM master_sheet WHERE participant_id IS NOT NULL) THEN 'other person'
            ELSE 'unknown' END AS problem,
       folder_id IN (SELECT participant_id FROM master_sheet WHERE participant_id IS NOT NULL) AS folder_known
FROM filed WHERE participant_id IS DISTINCT FROM folder_id
GROUP BY kind, source_file, participant_id, folder_id
