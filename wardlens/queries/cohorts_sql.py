"""DuckDB reference queries for the study population, labels and index times."""

from wardlens.queries.episodes_sql import EPISODES
from wardlens.queries.grouping_sql import (
    ALL_READINGS,
    CHART_READINGS_WITH_URINE,
    GROUPED_DIAGNOSES,
    LAB_READINGS,
    PRESSURES,
)

ALL_PATIENTS = f"SELECT subject_id FROM ({ALL_READINGS}) UNION SELECT subject_id FROM ({GROUPED_DIAGNOSES})"

CODED_PATIENTS = "SELECT DISTINCT icd9_code, subject_id FROM diagnoses WHERE icd9_code IN ('78552', '99592')"

POSITIVES = "SELECT DISTINCT subject_id FROM diagnoses WHERE icd9_code = '78552'"

SEVERE_SEPSIS = "SELECT DISTINCT subject_id FROM diagnoses WHERE icd9_code = '99592'"

NEGATIVES = f"({ALL_PATIENTS}) EXCEPT ({POSITIVES})"

SEVERE_SEPSIS_PRESSURES = (
    f"SELECT * FROM ({PRESSURES}) WHERE subject_id IN ({SEVERE_SEPSIS})"
)

LABELS = f"SELECT subject_id, 1 AS label FROM ({POSITIVES}) UNION ALL SELECT subject_id, 0 FROM ({NEGATIVES})"

# Aggregate expression that computes the index time from a patient's labelled readings.
INDEX_TIME = """CASE label
    WHEN 0 THEN max(ts)
    ELSE least(max(ts), min(ts) FILTER (concept = 'SBP' AND value < 90)) - INTERVAL 22 HOUR
END"""

INDEX_TIMES = f"""
SELECT subject_id, label, {INDEX_TIME} AS index_ts
FROM ({ALL_READINGS}) JOIN ({LABELS}) USING (subject_id) GROUP BY subject_id, label
"""

POSITIVE_INDEX_TIMES = (
    f"SELECT subject_id, index_ts FROM ({INDEX_TIMES}) WHERE label = 1"
)
NEGATIVE_INDEX_TIMES = (
    f"SELECT subject_id, index_ts FROM ({INDEX_TIMES}) WHERE label = 0"
)

CORRECTED_COHORT = f"""
WITH timed AS ({CHART_READINGS_WITH_URINE} UNION ALL {LAB_READINGS}), reasons AS (
    SELECT subject_id,
           CASE WHEN subject_id IN ({POSITIVES}) THEN 'shock_code'
                WHEN subject_id IN ({SEVERE_SEPSIS})
                 AND subject_id IN (SELECT subject_id FROM ({EPISODES}) WHERE sustained) THEN 'hypotension'
           END AS reason
    FROM (SELECT subject_id FROM timed UNION SELECT subject_id FROM ({GROUPED_DIAGNOSES}))
)
SELECT subject_id, label, reason, {INDEX_TIME} AS index_ts
FROM (SELECT *, (reason IS NOT NULL)::INT AS label FROM reasons) LEFT JOIN timed USING (subject_id)
GROUP BY subject_id, label, reason
"""
