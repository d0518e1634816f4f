WITH
-- include: _metric_labels
cells AS (
  UNPIVOT (SELECT aca, cac, verg_fac_ou, npc_blur, npc_recovery, npc_break, acc_facility_ou, acc_facility_od, acc_facility_os, mem_od, mem_os, va_ou, va_od, va_os, npa_target_od, npa_target_os, npa_od, npa_os, stereo_40cm FROM exam_records)
  ON aca, cac, verg_fac_ou, npc_blur, npc_recovery, npc_break, acc_facility_ou, acc_facility_od, acc_facility_os, mem_od, mem_os, va_ou, va_od, va_os, npa_target_od, npa_target_os, npa_od, npa_os, stereo_40cm INTO NAME metric VALUE typed
)
SELECT m.metric, label, position, count(typed) FILTER (WHERE typed <> '') AS recorded
FROM metric_labels m LEFT JOIN cells c ON c.metric = m.metric GROUP BY ALL
