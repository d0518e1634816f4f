-- The exam sheet typed: repaired and parsed dates, study day by date rank, session metadata,
-- each metric rewritten by its parser, then read as a number and tested for a failure token.
exam_dated AS (
  SELECT *, CAST(coalesce(CASE WHEN regexp_matches(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(lpad(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '/', 1), 2, '0') || '/' || lpad(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '/', 2), 2, '0') || '/' || split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '/', 3), '%m/%d/%Y') END,
                       CASE WHEN regexp_matches(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '-', 1) || '-' || lpad(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '-', 2), 2, '0') || '-' || lpad(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '-', 3), 2, '0'), '%Y-%m-%d') END,
                       CASE WHEN regexp_matches(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN try_strptime(lpad(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '/', 1), 2, '0') || '/' || lpad(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '/', 2), 2, '0') || '/20' || split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '/', 3), '%m/%d/%Y') END,
                       CASE WHEN regexp_matches(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(split_part(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, ' ', 1), '-', 1) || '-' || lpad(split_part(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, ' ', 1), '-', 2), 2, '0') || '-' || lpad(split_part(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, ' ', 1), '-', 3), 2, '0') || ' ' || lpad(split_part(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, ' ', 2), ':', 1), 2, '0') || ':' || split_part(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, ' ', 2), ':', 2) || ':' || split_part(split_part(CASE WHEN date_raw = '1/28:2026' THEN '2026-01-28' ELSE date_raw END, ' ', 2), ':', 3), '%Y-%m-%d %H:%M:%S') END) AS TIMESTAMP) AS exam_date
  FROM exam_records
),
exam_ranks AS (
  SELECT participant_id, exam_date, CAST(dense_rank() OVER (PARTITION BY participant_id ORDER BY exam_date) AS INTEGER) AS study_day
  FROM (SELECT DISTINCT participant_id, exam_date FROM exam_dated WHERE participant_id IS NOT NULL AND exam_date IS NOT NULL)
),
exam_rewritten AS (
  SELECT d.row_no, d.participant_id, d.exam_date, r.study_day, d.daily_session, d.phase, d.time_raw, d.examiner,
         aca AS aca,
         cac AS cac,
         verg_fac_ou AS verg_fac_ou,
         stereo_40cm AS stereo_40cm,
         npc_blur AS npc_blur,
         npc_recovery AS npc_recovery,
         npc_break AS npc_break,
         acc_facility_ou AS acc_facility_ou,
         acc_facility_od AS acc_facility_od,
         acc_facility_os AS acc_facility_os,
         mem_od AS mem_od,
         mem_os AS mem_os,
         NULLIF(regexp_extract(va_ou, '[0-9]+/([0-9]+)', 1), '') AS va_ou,
         NULLIF(regexp_extract(va_od, '[0-9]+/([0-9]+)', 1), '') AS va_od,
         NULLIF(regexp_extract(va_os, '[0-9]+/([0-9]+)', 1), '') AS va_os,
         NULLIF(regexp_extract(npa_target_od, '[0-9]+/([0-9]+)', 1), '') AS npa_target_od,
         NULLIF(regexp_extract(npa_target_os, '[0-9]+/([0-9]+)', 1), '') AS npa_target_os,
         CASE WHEN npa_od IS NOT NULL AND len(list_transform(list_filter(list_transform(string_split(npa_od, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), lambda p: regexp_replace(p, '\.+$', ''))) > 0 AND list_bool_and(list_transform(list_transform(list_filter(list_transform(string_split(npa_od, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), lambda p: regexp_replace(p, '\.+$', '')), lambda p: regexp_matches(p, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN CAST(list_avg(list_transform(list_transform(list_filter(list_transform(string_split(npa_od, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), lambda p: regexp_replace(p, '\.+$', '')), lambda p: TRY_CAST(p AS DOUBLE))) AS VARCHAR) END AS npa_od,
         CASE WHEN npa_os IS NOT NULL AND len(list_transform(list_filter(list_transform(string_split(npa_os, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), lambda p: regexp_replace(p, '\.+$', ''))) > 0 AND list_bool_and(list_transform(list_transform(list_filter(list_transform(string_split(npa_os, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), lambda p: regexp_replace(p, '\.+$', '')), lambda p: regexp_matches(p, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN CAST(list_avg(list_transform(list_transform(list_filter(list_transform(string_split(npa_os, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> ''), lambda p: regexp_replace(p, '\.+$', '')), lambda p: TRY_CAST(p AS DOUBLE))) AS VARCHAR) END AS npa_os
  FROM exam_dated d LEFT JOIN exam_ranks r ON r.participant_id = d.participant_id AND r.exam_date = d.exam_date
),
exam_typed AS (
  SELECT e.row_no, e.participant_id, e.exam_date, e.study_day, e.daily_session, e.phase, e.time_raw, e.examiner,
         l.device_type, l.session_type, l.moderator, l.intake_score, l.age,
         CASE WHEN l.age <= 35 THEN 'Young (20-35)' WHEN l.age >= 50 THEN 'Older (50+)' END AS age_bin,
         CASE WHEN regexp_matches(regexp_replace(aca, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(aca, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS aca_numeric,
         coalesce(aca <> '' AND lower(regexp_replace(aca, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS aca_failed,
         CASE WHEN regexp_matches(regexp_replace(cac, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(cac, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cac_numeric,
         coalesce(cac <> '' AND lower(regexp_replace(cac, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS cac_failed,
         CASE WHEN regexp_matches(regexp_replace(verg_fac_ou, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(verg_fac_ou, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS verg_fac_ou_numeric,
         coalesce(verg_fac_ou <> '' AND lower(regexp_replace(verg_fac_ou, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS verg_fac_ou_failed,
         CASE WHEN regexp_matches(regexp_replace(stereo_40cm, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(stereo_40cm, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stereo_40cm_numeric,
         coalesce(stereo_40cm <> '' AND lower(regexp_replace(stereo_40cm, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS stereo_40cm_failed,
         CASE WHEN regexp_matches(regexp_replace(npc_blur, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(npc_blur, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS npc_blur_numeric,
         coalesce(npc_blur <> '' AND lower(regexp_replace(npc_blur, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS npc_blur_failed,
         CASE WHEN regexp_matches(regexp_replace(npc_recovery, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(npc_recovery, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS npc_recovery_numeric,
         coalesce(npc_recovery <> '' AND lower(regexp_replace(npc_recovery, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS npc_recovery_failed,
         CASE WHEN regexp_matches(regexp_replace(npc_break, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(npc_break, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS npc_break_numeric,
         coalesce(npc_break <> '' AND lower(regexp_replace(npc_break, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS npc_break_failed,
         CASE WHEN regexp_matches(regexp_replace(acc_facility_ou, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(acc_facility_ou, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS acc_facility_ou_numeric,
         coalesce(acc_facility_ou <> '' AND lower(regexp_replace(acc_facility_ou, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS acc_facility_ou_failed,
         CASE WHEN regexp_matches(regexp_replace(acc_facility_od, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(acc_facility_od, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS acc_facility_od_numeric,
         coalesce(acc_facility_od <> '' AND lower(regexp_replace(acc_facility_od, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS acc_facility_od_failed,
         CASE WHEN regexp_matches(regexp_replace(acc_facility_os, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(acc_facility_os, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS acc_facility_os_numeric,
         coalesce(acc_facility_os <> '' AND lower(regexp_replace(acc_facility_os, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS acc_facility_os_failed,
         CASE WHEN regexp_matches(regexp_replace(mem_od, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(mem_od, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS mem_od_numeric,
         coalesce(mem_od <> '' AND lower(regexp_replace(mem_od, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS mem_od_failed,
         CASE WHEN regexp_matches(regexp_replace(mem_os, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(mem_os, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS mem_os_numeric,
         coalesce(mem_os <> '' AND lower(regexp_replace(mem_os, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS mem_os_failed,
         CASE WHEN regexp_matches(regexp_replace(va_ou, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(va_ou, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS va_ou_numeric,
         coalesce(va_ou <> '' AND lower(regexp_replace(va_ou, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS va_ou_failed,
         CASE WHEN regexp_matches(regexp_replace(va_od, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(va_od, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS va_od_numeric,
         coalesce(va_od <> '' AND lower(regexp_replace(va_od, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS va_od_failed,
         CASE WHEN regexp_matches(regexp_replace(va_os, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(va_os, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS va_os_numeric,
         coalesce(va_os <> '' AND lower(regexp_replace(va_os, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS va_os_failed,
         CASE WHEN regexp_matches(regexp_replace(npa_target_od, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(npa_target_od, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS npa_target_od_numeric,
         coalesce(npa_target_od <> '' AND lower(regexp_replace(npa_target_od, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS npa_target_od_failed,
         CASE WHEN regexp_matches(regexp_replace(npa_target_os, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(npa_target_os, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS npa_target_os_numeric,
         coalesce(npa_target_os <> '' AND lower(regexp_replace(npa_target_os, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS npa_target_os_failed,
         CASE WHEN regexp_matches(regexp_replace(npa_od, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(npa_od, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS npa_od_numeric,
         coalesce(npa_od <> '' AND lower(regexp_replace(npa_od, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS npa_od_failed,
         CASE WHEN regexp_matches(regexp_replace(npa_os, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(npa_os, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS npa_os_numeric,
         coalesce(npa_os <> '' AND lower(regexp_replace(npa_os, '^\s+|\s+$', '', 'g')) IN ('unable to perform', 'utp', ''), FALSE) AS npa_os_failed
  FROM exam_rewritten e LEFT JOIN session_lookup l
    ON l.participant_id = e.participant_id AND l.study_day = e.study_day AND l.daily_session = e.daily_session
),
exam_long AS (
  SELECT 'aca' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, aca_numeric AS value, FALSE AND aca_failed AS failed FROM exam_typed
  UNION ALL SELECT 'cac' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, cac_numeric AS value, FALSE AND cac_failed AS failed FROM exam_typed
  UNION ALL SELECT 'verg_fac_ou' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, verg_fac_ou_numeric AS value, FALSE AND verg_fac_ou_failed AS failed FROM exam_typed
  UNION ALL SELECT 'stereo_40cm' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, stereo_40cm_numeric AS value, FALSE AND stereo_40cm_failed AS failed FROM exam_typed
  UNION ALL SELECT 'npc_blur' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, npc_blur_numeric AS value, FALSE AND npc_blur_failed AS failed FROM exam_typed
  UNION ALL SELECT 'npc_recovery' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, npc_recovery_numeric AS value, FALSE AND npc_recovery_failed AS failed FROM exam_typed
  UNION ALL SELECT 'npc_break' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, npc_break_numeric AS value, FALSE AND npc_break_failed AS failed FROM exam_typed
  UNION ALL SELECT 'acc_facility_ou' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, acc_facility_ou_numeric AS value, TRUE AND acc_facility_ou_failed AS failed FROM exam_typed
  UNION ALL SELECT 'acc_facility_od' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, acc_facility_od_numeric AS value, TRUE AND acc_facility_od_failed AS failed FROM exam_typed
  UNION ALL SELECT 'acc_facility_os' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, acc_facility_os_numeric AS value, TRUE AND acc_facility_os_failed AS failed FROM exam_typed
  UNION ALL SELECT 'mem_od' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, mem_od_numeric AS value, TRUE AND mem_od_failed AS failed FROM exam_typed
  UNION ALL SELECT 'mem_os' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, mem_os_numeric AS value, TRUE AND mem_os_failed AS failed FROM exam_typed
  UNION ALL SELECT 'va_ou' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, va_ou_numeric AS value, FALSE AND va_ou_failed AS failed FROM exam_typed
  UNION ALL SELECT 'va_od' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, va_od_numeric AS value, FALSE AND va_od_failed AS failed FROM exam_typed
  UNION ALL SELECT 'va_os' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, va_os_numeric AS value, FALSE AND va_os_failed AS failed FROM exam_typed
  UNION ALL SELECT 'npa_target_od' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, npa_target_od_numeric AS value, TRUE AND npa_target_od_failed AS failed FROM exam_typed
  UNION ALL SELECT 'npa_target_os' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, npa_target_os_numeric AS value, TRUE AND npa_target_os_failed AS failed FROM exam_typed
  UNION ALL SELECT 'npa_od' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, npa_od_numeric AS value, TRUE AND npa_od_failed AS failed FROM exam_typed
  UNION ALL SELECT 'npa_os' AS metric, row_no, participant_id, study_day, daily_session, phase, examiner, device_type, session_type, moderator, intake_score, age, age_bin, npa_os_numeric AS value, TRUE AND npa_os_failed AS failed FROM exam_typed
),
exam_obs AS (
  SELECT *, CAST(list_position(['Pre', 'Post'], phase) - 1 AS INTEGER) AS phase_order,
         CASE WHEN failed THEN 'failed' WHEN value IS NOT NULL THEN 'valid' ELSE 'missing' END AS status
  FROM exam_long
),
exam_pairs AS (
  SELECT a.metric, a.row_no AS pre_row_no, b.row_no AS post_row_no, a.participant_id, a.study_day, a.daily_session,
         a.value AS pre_value, b.value AS post_value,
         CASE WHEN NOT (a.failed OR b.failed) THEN b.value - a.value END AS delta, a.failed OR b.failed AS delta_failed,
         a.device_type, a.session_type, a.moderator, a.intake_score, a.age, a.age_bin, a.examiner
  FROM exam_obs a JOIN exam_obs b
    ON a.metric = b.metric AND a.participant_id IS NOT DISTINCT FROM b.participant_id
   AND a.study_day IS NOT DISTINCT FROM b.study_day AND a.daily_session IS NOT DISTINCT FROM b.daily_session
  WHERE a.phase = 'Pre' AND b.phase = 'Post'
)
