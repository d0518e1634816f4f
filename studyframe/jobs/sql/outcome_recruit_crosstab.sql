WITH
-- include: _cohort_responses
per_participant AS (
  SELECT participant_id,
         arg_min(outcome, struct_pack(f := source_file, l := line_no)) FILTER (WHERE outcome IS NOT NULL) AS outcome,
         arg_min(recruit_group, struct_pack(f := source_file, l := line_no)) FILTER (WHERE recruit_group IS NOT NULL)
           AS recruit_group
  FROM cohort_responses WHERE participant_id IS NOT NULL GROUP BY participant_id
),
both_known AS (SELECT * FROM per_participant WHERE outcome IS NOT NULL AND recruit_group IS NOT NULL),
grid AS (SELECT o.outcome, g.recruit_group FROM (SELECT DISTINCT outcome FROM both_known) o,
                                                (SELECT DISTINCT recruit_group FROM both_known) g)
SELECT grid.outcome, grid.recruit_group, count(b.participant_id) AS participants
FROM grid LEFT JOIN both_known b ON b.outcome = grid.outcome AND b.recruit_group = grid.recruit_group
GROUP BY grid.outcome, grid.recruit_group
UNION ALL SELECT outcome, 'All', count(*) FROM both_known GROUP BY outcome
UNION ALL SELECT 'All', recruit_group, count(*) FROM both_known GROUP BY recruit_group
UNION ALL SELECT 'All', 'All', count(*) FROM both_known
