"""Fixed schemas of the study's stored tables.

Reading with a known schema skips the footer-inference job a schema-less Parquet read starts,
and a file whose columns do not fit fails at once instead of part-way through a query.
"""

from __future__ import annotations

RAW_PROMPTS = (
    "source_file STRING, line_no INT, file_modified TIMESTAMP, header STRING, participant_id STRING, "
    "moderator STRING, device_type STRING, session_type STRING, study_day INT, daily_session INT, "
    "survey_type STRING, timestamp_raw STRING, global_s DOUBLE, target_s DOUBLE, deviation_s DOUBLE, "
    "response_raw STRING, focus STRING, missed BOOLEAN")
RAW_NOTES = ("source_file STRING, line_no INT, file_modified TIMESTAMP, participant_id STRING, timestamp_raw STRING, "
             "global_s DOUBLE, note STRING")
MASTER_SHEET = (
    "row_no BIGINT, participant_id STRING, study_day INT, session_name STRING, location STRING, age DOUBLE, "
    "intake_score DOUBLE, recruit_group STRING, ssq_t_pre DOUBLE, ssq_n_pre DOUBLE, ssq_o_pre DOUBLE, "
    "ssq_d_pre DOUBLE, ssq_t_post DOUBLE, ssq_n_post DOUBLE, ssq_o_post DOUBLE, ssq_d_post DOUBLE")
SESSION_LOOKUP = ("participant_id STRING, study_day INT, daily_session INT, device_type STRING, session_type STRING, "
                  "moderator STRING, intake_score DOUBLE, age DOUBLE")
EXAM_RECORDS = (
    "row_no BIGINT, participant_id STRING, date_raw STRING, daily_session INT, phase STRING, time_raw STRING, "
    "examiner STRING, aca STRING, cac STRING, verg_fac_ou STRING, stereo_40cm STRING, npc_blur STRING, "
    "npc_recovery STRING, npc_break STRING, acc_facility_ou STRING, acc_facility_od STRING, acc_facility_os STRING, "
    "mem_od STRING, mem_os STRING, va_ou STRING, va_od STRING, va_os STRING, npa_target_od STRING, "
    "npa_target_os STRING, npa_od STRING, npa_os STRING")
EXCLUSION_LIST = "pid BIGINT, exclude INT, reason STRING"
LISTING = "rel_path STRING, size_bytes BIGINT, modified_at TIMESTAMP"

TABLES = {
    "survey_prompts": RAW_PROMPTS,
    "session_notes": RAW_NOTES,
    "master_sheet": MASTER_SHEET,
    "session_lookup": SESSION_LOOKUP,
    "exam_records": EXAM_RECORDS,
    "exclusion_list": EXCLUSION_LIST,
    "source_listing": LISTING,
    "target_listing": LISTING,
}
