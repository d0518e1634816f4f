"""studyframe: Spark operators and jobs for repeated-measures studies.

Participants are measured over several study days and sessions: in-session survey ratings,
questionnaires before and after each session, eye exams before and after, and moderator
notes. The library ingests the study's CSV files, cleans hand-typed values, joins participant
and session attributes, pairs before/after measurements and summarises them, all as lazy
DataFrame plans.
"""

__version__ = "0.1.0"
