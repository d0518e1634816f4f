WITH
-- include: _questionnaire
done AS (SELECT 1)
SELECT (SELECT count(*) FROM roster_sheet) AS sheet_rows, count(*) AS long_rows,
       count(DISTINCT participant_id) AS participants,
       8 * (SELECT count(*) FROM roster_sheet) - count(*) AS dropped
FROM questionnaire_roster
