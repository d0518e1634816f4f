-- Display labels of the exam metrics, in display order.
metric_labels(metric, label, position) AS (VALUES
  ('aca', 'AC/A Ratio', 1),
  ('cac', 'CA/C Ratio', 2),
  ('verg_fac_ou', 'Vergence Facility — Both Eyes', 3),
  ('npc_blur', 'Near Point of Convergence — Blur', 4),
  ('npc_recovery', 'Near Point of Convergence — Recovery', 5),
  ('npc_break', 'Near Point of Convergence — Break', 6),
  ('acc_facility_ou', 'Accommodative Facility — Both Eyes', 7),
  ('acc_facility_od', 'Accommodative Facility — Right Eye', 8),
  ('acc_facility_os', 'Accommodative Facility — Left Eye', 9),
  ('mem_od', 'MEM Retinoscopy — Right Eye', 10),
  ('mem_os', 'MEM Retinoscopy — Left Eye', 11),
  ('va_ou', 'Visual Acuity (Distance) — Both Eyes', 12),
  ('va_od', 'Visual Acuity (Distance) — Right Eye', 13),
  ('va_os', 'Visual Acuity (Distance) — Left Eye', 14),
  ('npa_target_od', 'NPA Target Size — Right Eye', 15),
  ('npa_target_os', 'NPA Target Size — Left Eye', 16),
  ('npa_od', 'Near Point of Accommodation — Right Eye', 17),
  ('npa_os', 'Near Point of Accommodation — Left Eye', 18),
  ('stereo_40cm', 'Stereo Acuity (40 cm)', 19)
)
