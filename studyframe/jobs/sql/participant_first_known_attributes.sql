SELECT participant_id, arg_min(age, row_no) FILTER (WHERE age IS NOT NULL) AS age,
       arg_min(intake_score, row_no) FILTER (WHERE intake_score IS NOT NULL) AS intake_score,
       arg_min(recruit_group, row_no) FILTER (WHERE recruit_group IS NOT NULL) AS recruit_group
FROM master_sheet WHERE participant_id IS NOT NULL GROUP BY participant_id
