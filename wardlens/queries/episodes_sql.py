"""DuckDB reference queries for hypotension episodes."""

from wardlens.queries.grouping_sql import LAB_READINGS, PRESSURES

FIRST_LOW_TIMES = f"SELECT subject_id, min(ts) AS first_low_ts FROM ({PRESSURES}) WHERE value < 90 GROUP BY ALL"

# Each episode is keyed by its recovery timestamp and starts at its first reading below the threshold.
EPISODE_READINGS = f"""
WITH readings AS (
    SELECT *, unnest([80, 85, 90, 95, 100]) AS threshold FROM ({PRESSURES})
), held AS (
    SELECT low.*, high.ts AS recovered_ts
    FROM (FROM readings WHERE value <= threshold) AS low
    ASOF LEFT JOIN (FROM readings WHERE value > threshold) AS high
      ON low.subject_id = high.subject_id AND low.threshold = high.threshold AND low.ts <= high.ts
)
SELECT *, min(ts) FILTER (value < threshold) OVER (PARTITION BY subject_id, threshold, recovered_ts) AS start_ts
FROM held QUALIFY ts >= start_ts
"""

EPISODES = f"""
SELECT subject_id, start_ts, max(ts) AS end_ts, count(*) AS readings, min(value) AS lowest, recovered_ts,
       max(ts) > start_ts + INTERVAL 30 MINUTE AS sustained
FROM ({EPISODE_READINGS}) WHERE threshold = 90 GROUP BY subject_id, start_ts, recovered_ts
"""

SUSTAINED_FLAGS = f"""
SELECT DISTINCT subject_id, subject_id IN (SELECT subject_id FROM ({EPISODES}) WHERE sustained) AS flagged
FROM ({PRESSURES})
"""

EPISODE_RULE_SWEEP = f"""
WITH choices AS (
    SELECT threshold, unnest([15, 30, 60]) AS min_minutes FROM (SELECT unnest([80, 85, 90, 95, 100]) AS threshold)
), flagged AS (
    SELECT DISTINCT threshold, min_minutes, subject_id,
           subject_id IN (SELECT subject_id FROM diagnoses WHERE icd9_code = '99592') AS severe,
           subject_id IN (SELECT subject_id FROM diagnoses WHERE icd9_code = '78552') AS shock
    FROM ({EPISODE_READINGS}) JOIN choices USING (threshold) WHERE ts > start_ts + to_minutes(min_minutes)
)
SELECT threshold, min_minutes, count(subject_id) AS flagged_patients, count(*) FILTER (severe) AS flagged_severe,
       count(*) FILTER (severe AND NOT shock)
       + (SELECT count(DISTINCT subject_id) FROM diagnoses WHERE icd9_code = '78552') AS positives
FROM choices LEFT JOIN flagged USING (threshold, min_minutes) GROUP BY threshold, min_minutes
"""

LABS_AT_ONSET = f"""
SELECT onset.subject_id, start_ts, onset.concept, lab.ts AS lab_ts, lab.value
FROM (SELECT *, unnest(['Bicarbonate', 'BUN', 'CREATININE']) AS concept FROM ({EPISODES}) WHERE sustained) AS onset
ASOF LEFT JOIN (SELECT subject_id, concept, ts, avg(value) AS value FROM ({LAB_READINGS}) GROUP BY ALL) AS lab
  ON onset.subject_id = lab.subject_id AND onset.concept = lab.concept AND onset.start_ts >= lab.ts
"""
