WITH
-- include: _clean_responses
per_file AS (SELECT source_file, any_value(header_names) AS names, count(*) AS rows FROM eligible_prompts GROUP BY source_file),
missing AS (
  SELECT source_file, rows,
         concat_ws(', ', CASE WHEN NOT list_contains(names, 'Participant ID') THEN 'Participant ID' END,
                         CASE WHEN NOT list_contains(names, 'Study Day') THEN 'Study Day' END,
                         CASE WHEN NOT list_contains(names, 'Daily Session') THEN 'Daily Session' END,
                         CASE WHEN NOT list_contains(names, 'Response') THEN 'Response' END) AS missing_columns
  FROM per_file
)
SELECT source_file, missing_columns, rows FROM missing WHERE missing_columns <> ''
