WITH
-- include: _cohort_responses
means AS (
  SELECT recruit_group, participant_id, (study_day - 1) * 2 + daily_session - 1 AS place, avg(response) AS mean
  FROM cohort_responses
  WHERE survey_type = 'misc' AND response < 10 AND participant_id IS NOT NULL AND recruit_group IS NOT NULL
    AND study_day BETWEEN 1 AND 4 AND daily_session BETWEEN 1 AND 2
  GROUP BY recruit_group, participant_id, study_day, daily_session
),
slopes AS (
  SELECT recruit_group, participant_id, regr_slope(mean, place) AS slope FROM means
  GROUP BY recruit_group, participant_id HAVING count(*) > 1
)
SELECT recruit_group, count(*) AS participants, avg(slope) AS mean_slope, stddev_samp(slope) / sqrt(count(*)) AS sem
FROM slopes GROUP BY recruit_group
