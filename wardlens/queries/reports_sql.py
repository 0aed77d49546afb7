"""DuckDB queries for the reports."""

from wardlens.queries.cohorts_sql import ALL_PATIENTS, INDEX_TIMES, LABELS, POSITIVES
from wardlens.queries.evaluation_sql import RANK_SUM_AUC
from wardlens.queries.features_sql import (
    CORRECTED_FEATURE_TABLE,
    DENSE_FEATURES,
    FEATURE_TABLE,
    OBSERVED,
)
from wardlens.queries.grouping_sql import (
    CHART_CONCEPT,
    GROUPED_DIAGNOSES,
    LAB_CONCEPT,
    LAB_READINGS,
)
from wardlens.queries.loading_sql import CODE_LISTS

EVENTS = "SELECT 'chart' AS kind, * FROM chart_events UNION ALL BY NAME SELECT 'lab' AS kind, * FROM lab_events"

RECORD_QUALITY = f"""
WITH entries AS (
    SELECT *, coalesce(itemid != '' AND charttime IS NOT NULL AND isfinite(valuenum), false) AS complete,
           count(DISTINCT valuenum) FILTER (complete) OVER (PARTITION BY kind, subject_id, itemid, charttime) AS numbers
    FROM ({EVENTS})
)
SELECT kind, count(row_id) AS entries, count(row_id) FILTER (coalesce(itemid, '') = '') AS no_item,
       count(row_id) FILTER (charttime IS NULL) AS no_time,
       count(row_id) FILTER (valuenum IS NULL OR NOT isfinite(valuenum)) AS no_number,
       count(*) FILTER (storetime > charttime + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (complete)
       - count(DISTINCT (subject_id, itemid, charttime, valuenum)) FILTER (complete) AS repeats,
       count(DISTINCT (subject_id, itemid, charttime)) FILTER (numbers > 1) AS conflicts
FROM (VALUES ('chart'), ('lab')) AS kinds (kind) LEFT JOIN entries USING (kind) GROUP BY kind
"""

CODE_COVERAGE = f"""
WITH used AS (
    SELECT kind, itemid AS code, count(*) AS entries, count(charttime) FILTER (isfinite(valuenum)) AS readings,
           count(DISTINCT subject_id) AS patients
    FROM ({EVENTS}) WHERE itemid IS NOT NULL GROUP BY ALL
)
SELECT kind, code, coalesce(entries, 0) AS entries, coalesce(readings, 0) AS readings,
       coalesce(patients, 0) AS patients, list_name IS NOT NULL AS listed,
       if(kind = 'chart', nullif({CHART_CONCEPT}, 'UO'), {LAB_CONCEPT}) AS concept
FROM used FULL JOIN (SELECT *, list_name AS kind FROM ({CODE_LISTS})) USING (kind, code)
WHERE kind IN ('chart', 'lab')
"""

COHORT_ATTRITION = f"""
WITH members AS (
    SELECT 1 AS stage, subject_id FROM ({EVENTS}) UNION SELECT 1, subject_id FROM diagnoses
    UNION SELECT 2, subject_id FROM ({ALL_PATIENTS})
    UNION SELECT 3, subject_id FROM ({INDEX_TIMES})
    UNION SELECT 4, subject_id FROM ({OBSERVED})
)
SELECT stage, stage_name, count(subject_id) AS patients, count(*) FILTER (subject_id IN ({POSITIVES})) AS positives,
       coalesce(lag(count(subject_id)) OVER (ORDER BY stage) - count(subject_id), 0) AS lost
FROM (VALUES (1, 'recorded'), (2, 'mapped'), (3, 'indexed'), (4, 'observed')) AS stages (stage, stage_name)
LEFT JOIN members USING (stage) GROUP BY stage, stage_name
"""

POST_INDEX_LEAKAGE = f"""
WITH patients AS (
    SELECT label, concept, subject_id, count(*) AS results, count(*) FILTER (ts > index_ts) AS later,
           avg(value) - avg(value) FILTER (ts <= index_ts) AS shift
    FROM ({LAB_READINGS}) JOIN ({INDEX_TIMES}) USING (subject_id) GROUP BY ALL
)
SELECT label, concept, sum(results)::BIGINT AS results, sum(later)::BIGINT AS results_after, count(*) AS patients,
       count(*) FILTER (later > 0) AS patients_after, avg(shift) AS mean_shift
FROM patients GROUP BY ALL
"""

RULE_CORRECTION_IMPACT = f"""
SELECT feature, count(*) FILTER (earlier.value IS NULL) AS added, count(*) FILTER (later.value IS NULL) AS removed,
       count(*) FILTER (abs(earlier.value - later.value) > 1e-6) AS changed,
       count(*) FILTER (abs(earlier.value - later.value) <= 1e-6) AS unchanged
FROM ({FEATURE_TABLE}) AS earlier FULL JOIN ({CORRECTED_FEATURE_TABLE}) AS later USING (subject_id, feature)
GROUP BY feature
"""

HOURLY_TRAJECTORY = f"""
SELECT label, concept, hours_before, sum(readings)::BIGINT AS readings, count(*) AS patients, avg(own) AS mean_value
FROM (
    SELECT label, concept, subject_id, floor(epoch_us(index_ts - ts) / 3600e6)::INT AS hours_before,
           count(*) AS readings, avg(value) AS own
    FROM ({OBSERVED}) GROUP BY ALL
) GROUP BY ALL
"""

LABELLED_FEATURE_VALUES = (
    f"SELECT * FROM ({DENSE_FEATURES}) JOIN ({LABELS}) USING (subject_id)"
)

FEATURE_PROFILES = f"""
SELECT label, feature, count(*) FILTER (present) AS patients, avg((NOT present)::INT) AS missing_share,
       avg(value) FILTER (present) AS mean_value, stddev_samp(value) FILTER (present) AS deviation,
       median(value) FILTER (present) AS median_value
FROM ({LABELLED_FEATURE_VALUES}) GROUP BY ALL HAVING patients > 0
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS ({LABELLED_FEATURE_VALUES}), variables AS (
    SELECT subject_id, feature, value FROM cells UNION SELECT subject_id, 'label', label FROM cells
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       covar_pop(a.value, b.value) / nullif(stddev_pop(a.value) * stddev_pop(b.value), 0) AS correlation
FROM variables AS a JOIN variables AS b USING (subject_id) WHERE a.feature < b.feature GROUP BY ALL
"""

SINGLE_FEATURE_AUC = f"""
SELECT feature, count(*) FILTER (present AND label = 1) AS positives_with,
       count(*) FILTER (present AND label = 0) AS negatives_with, {RANK_SUM_AUC} AS auc
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({LABELLED_FEATURE_VALUES}) WINDOW rising AS (PARTITION BY feature ORDER BY round(value, 6))
) GROUP BY feature
"""

COMORBIDITY_PAIRS = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS holders, count(DISTINCT subject_id) OVER () AS everyone,
           bool_or(name = '78552') OVER (PARTITION BY subject_id) AS shock
    FROM (SELECT DISTINCT subject_id, diagnosis_group AS name FROM ({GROUPED_DIAGNOSES}))
)
SELECT a.name AS group_a, b.name AS group_b, count(*) AS patients, count(*) FILTER (a.shock) AS positives,
       count(*) * max(a.everyone) / (max(a.holders) * max(b.holders)) AS lift
FROM held AS a JOIN held AS b USING (subject_id)
WHERE a.name < b.name AND '78552' NOT IN (a.name, b.name) GROUP BY ALL
"""

UNMAPPED_CODE_ODDS = f"""
WITH population AS ({LABELS}), counts AS (
    SELECT icd9_code, count(DISTINCT subject_id) FILTER (label = 1) AS positives_with,
           count(DISTINCT subject_id) FILTER (label = 0) AS negatives_with
    FROM diagnoses JOIN population USING (subject_id) ANTI JOIN ({GROUPED_DIAGNOSES}) USING (row_id)
    WHERE icd9_code != '' GROUP BY ALL
)
SELECT *, (positives_with + 5e-1) / ((SELECT sum(label) FROM population) - positives_with + 5e-1)
          * ((SELECT sum(1 - label) FROM population) - negatives_with + 5e-1) / (negatives_with + 5e-1) AS odds_ratio
FROM counts
"""
