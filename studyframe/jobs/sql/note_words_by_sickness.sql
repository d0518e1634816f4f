WITH
-- include: _cohort_responses
-- include: _notes
given AS (
  SELECT c.participant_id, c.study_day, c.daily_session, p.global_s, max(c.response) AS response
  FROM cohort_clean c JOIN (SELECT DISTINCT source_file, line_no, global_s FROM survey_prompts) p USING (source_file, line_no)
  WHERE c.survey_type = 'misc' AND p.global_s IS NOT NULL GROUP BY ALL
),
rated AS (
  SELECT n.note, g.response >= 3 AS sick
  FROM final_notes n ASOF JOIN given g
    ON n.participant_id = g.participant_id AND n.study_day = g.study_day AND n.daily_session = g.daily_session AND n.global_s >= g.global_s
),
totals AS (SELECT count(*) FILTER (sick) AS s, count(*) FILTER (NOT sick) AS w FROM rated),
words AS (
  SELECT sick, unnest(list_distinct(list_transform(regexp_extract_all(note, '\p{L}[\p{L}\p{M}]*'), lambda x: lower(x)))) AS word FROM rated
),
counts AS (
  SELECT word, count(*) FILTER (sick) AS sick_notes, count(*) FILTER (NOT sick) AS well_notes FROM words GROUP BY word
)
SELECT word, sick_notes, well_notes,
       ln((sick_notes + 0.5) / (s - sick_notes + 0.5)) - ln((well_notes + 0.5) / (w - well_notes + 0.5)) AS log_odds
FROM counts, totals
