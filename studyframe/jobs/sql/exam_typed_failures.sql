WITH
-- include: _exams
cells AS (
  UNPIVOT (SELECT row_no, participant_id, exam_date, daily_session, phase, examiner, acc_facility_ou, acc_facility_od,
                  acc_facility_os, mem_od, mem_os, npa_target_od, npa_target_os, npa_od, npa_os FROM exam_dated)
  ON acc_facility_ou, acc_facility_od, acc_facility_os, mem_od, mem_os, npa_target_od, npa_target_os, npa_od, npa_os
  INTO NAME metric VALUE typed
)
SELECT metric, row_no, participant_id, exam_date, study_day, daily_session, phase, examiner, typed,
       NOT starts_with(metric, 'npa_') AS shown
FROM cells LEFT JOIN exam_ranks USING (participant_id, exam_date)
WHERE typed <> '' AND lower(regexp_replace(typed, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', '')
