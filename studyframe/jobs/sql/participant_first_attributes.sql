SELECT participant_id, row_no AS first_row_no, age, intake_score, recruit_group
FROM (SELECT *, row_number() OVER (PARTITION BY participant_id ORDER BY row_no) AS rn
      FROM master_sheet WHERE participant_id IS NOT NULL)
WHERE rn = 1
