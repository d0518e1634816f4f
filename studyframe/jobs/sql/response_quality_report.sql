WITH
-- include: _clean_responses
parsed AS (
  SELECT source_file, header_names, missed IS TRUE AS was_missed,
         regexp_replace(response_raw, '^\s+|\s+$', '', 'g') AS txt
  FROM eligible_prompts
),
flagged AS (
  SELECT *, regexp_matches(txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') IS TRUE AS numeric
  FROM parsed
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE txt <> '' AND NOT numeric) AS unparseable,
       count(*) FILTER (WHERE was_missed) AS missed,
       count(*) FILTER (WHERE NOT was_missed AND NOT numeric) AS no_response,
       count(*) FILTER (WHERE NOT was_missed AND numeric) AS kept,
       bool_or(list_contains(header_names, 'Target Time (seconds)')) AS has_target
FROM flagged GROUP BY source_file
