WITH
-- include: _clean_responses
done AS (SELECT 1)
SELECT header, count(DISTINCT source_file) AS files, count(*) AS rows,
       list_contains(string_split(header, ','), 'Target Time (seconds)') AS has_target,
       list_contains(string_split(header, ','), 'Missed') AS has_missed,
       list_contains(string_split(header, ','), 'Study Day') AS has_study_day
FROM eligible_prompts GROUP BY header
