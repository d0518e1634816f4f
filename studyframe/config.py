"""Study constants: thresholds, label maps, fixed category orders and the exam metric catalogue.

Everything a study might tune lives here so that operators take plain parameters and the
defaults stay in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

# Intake susceptibility score at or above which a participant counts as High.
INTAKE_THRESHOLD = 22.0
# Peak in-session sickness rating at or above which sickness counts as induced.
OUTCOME_THRESHOLD = 3.0
# Sickness rating that means vomiting; the ceiling filter keeps ratings below it.
CEILING = 10.0
# Survey type of the minute-by-minute sickness rating.
MISC_SURVEY = "misc"
EYESTRAIN_SURVEY = "eyestrain"
# Label appended after the observed survey types in the dashboard's survey selector.
QUESTIONNAIRE_LABEL = "SSQ"

# Session name in the study sheet -> daily session number; other names map to NULL.
SESSION_NAMES = {"Morning": 1, "Afternoon": 2}

# Questionnaire subscale letters -> names, and the fixed display orders.
SUBSCALES = {"t": "Total", "n": "Nausea", "o": "Oculomotor", "d": "Disorientation"}
SUBSCALE_ORDER = ("Total", "Nausea", "Oculomotor", "Disorientation")
TIMING_ORDER = ("Pre", "Post")
PHASE_ORDER = ("Pre", "Post")
DAY_SESSION_ORDER = ("D1S1", "D1S2", "D2S1", "D2S2", "D3S1", "D3S2", "D4S1", "D4S2")

# Age bins: at most YOUNG_MAX is young (no lower bound), at least OLDER_MIN is older.
YOUNG_MAX = 35.0
OLDER_MIN = 50.0
YOUNG_LABEL = "Young (20-35)"
OLDER_LABEL = "Older (50+)"

# Column header of a survey-response CSV file -> our column name and type.
RESPONSE_FIELDS = (
    ("Participant ID", "participant_id", "string"),
    ("Moderator Initials", "moderator", "string"),
    ("Device Type", "device_type", "string"),
    ("Session Type", "session_type", "string"),
    ("Study Day", "study_day", "int"),
    ("Daily Session", "daily_session", "int"),
    ("Survey Type", "survey_type", "string"),
    ("Timestamp", "timestamp_raw", "string"),
    ("Global Time (seconds)", "global_s", "double"),
    ("Target Time (seconds)", "target_s", "double"),
    ("Deviation (seconds)", "deviation_s", "double"),
    ("Response", "response_raw", "string"),
    ("Focus", "focus", "string"),
    ("Missed", "missed", "boolean"),
)
TARGET_HEADER = "Target Time (seconds)"
MISSED_HEADER = "Missed"
STUDY_DAY_HEADER = "Study Day"
# Columns the survey dashboard needs; a file lacking one is rejected whole.
DASHBOARD_REQUIRED = ("Participant ID", "Study Day", "Daily Session", "Response")
# The figures notebook joins on the participant alone and so accepts the older header.
COHORT_REQUIRED = ("Participant ID", "Response")

# Column header of a moderator-notes CSV file -> our column name and type.
NOTE_FIELDS = (
    ("Participant ID", "participant_id", "string"),
    ("Timestamp", "timestamp_raw", "string"),
    ("Global Time (seconds)", "global_s", "double"),
    ("Note", "note", "string"),
)
NOTES_REQUIRED = ("Participant ID",)

# Folder names whose subtrees are never read.
EXCLUDED_FOLDERS = ("DQ", "Dry runs")

# Whole-value repairs of known typos in hand-typed exam dates, applied before parsing.
DATE_REPAIRS = {"1/28:2026": "2026-01-28"}
# Exam date formats, tried in this order; the first that parses the whole text wins.
DATE_FORMATS = ("M/d/yyyy", "yyyy-M-d", "M/d/yy", "yyyy-M-d H:mm:ss")

# Text of a failed exam measurement, compared after trimming and lower-casing; the empty
# string stands for a whitespace-only cell.
FAILURE_TOKENS = ("unable to perform", "utp", "")


@dataclass(frozen=True)
class Metric:
    """One hand-typed exam metric: how its text is parsed and whether failures count."""

    name: str
    parser: str  # "number", "fraction" or "list"
    tracks_failures: bool


# The 19 exam metrics in sheet order.
METRICS = (
    Metric("aca", "number", False),
    Metric("cac", "number", False),
    Metric("verg_fac_ou", "number", False),
    Metric("stereo_40cm", "number", False),
    Metric("npc_blur", "number", False),
    Metric("npc_recovery", "number", False),
    Metric("npc_break", "number", False),
    Metric("acc_facility_ou", "number", True),
    Metric("acc_facility_od", "number", True),
    Metric("acc_facility_os", "number", True),
    Metric("mem_od", "number", True),
    Metric("mem_os", "number", True),
    Metric("va_ou", "fraction", False),
    Metric("va_od", "fraction", False),
    Metric("va_os", "fraction", False),
    Metric("npa_target_od", "fraction", True),
    Metric("npa_target_os", "fraction", True),
    Metric("npa_od", "list", True),
    Metric("npa_os", "list", True),
)
# Display labels of the exam metrics, in display order; a metric's ending adds the eye.
METRIC_LABELS = {
    "aca": "AC/A Ratio",
    "cac": "CA/C Ratio",
    "verg_fac_ou": "Vergence Facility",
    "npc_blur": "Near Point of Convergence \u2014 Blur",
    "npc_recovery": "Near Point of Convergence \u2014 Recovery",
    "npc_break": "Near Point of Convergence \u2014 Break",
    "acc_facility_ou": "Accommodative Facility",
    "acc_facility_od": "Accommodative Facility",
    "acc_facility_os": "Accommodative Facility",
    "mem_od": "MEM Retinoscopy",
    "mem_os": "MEM Retinoscopy",
    "va_ou": "Visual Acuity (Distance)",
    "va_od": "Visual Acuity (Distance)",
    "va_os": "Visual Acuity (Distance)",
    "npa_target_od": "NPA Target Size",
    "npa_target_os": "NPA Target Size",
    "npa_od": "Near Point of Accommodation",
    "npa_os": "Near Point of Accommodation",
    "stereo_40cm": "Stereo Acuity (40 cm)",
}
EYE_LABELS = {"ou": "Both Eyes", "od": "Right Eye", "os": "Left Eye"}
METRIC_NAMES = tuple(m.name for m in METRICS)
FAILURE_TRACKING = tuple(m.name for m in METRICS if m.tracks_failures)

# Kernel density defaults.
KDE_POINTS = 200
KDE_BW_FACTOR = 1.0
