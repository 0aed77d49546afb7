"""DuckDB queries for features derived from the extracts and their drift relative to the typed records."""

from wardlens.queries.cohorts_sql import INDEX_TIME
from wardlens.queries.features_sql import CORRECTED_FEATURE_TABLE
from wardlens.queries.grouping_sql import CHART_CONCEPT, DIAGNOSIS_GROUP, LAB_CONCEPT
from wardlens.queries.loading_sql import EXTRACT_RECORDS

EXTRACT_PATIENT_FEATURES = f"""
WITH records AS (
    SELECT *, CASE kind WHEN 'chart' THEN {CHART_CONCEPT} WHEN 'lab' THEN {LAB_CONCEPT} ELSE {DIAGNOSIS_GROUP}
              END AS concept
    FROM ({EXTRACT_RECORDS}) WHERE concept != 'UO'
), labels AS (
    SELECT patient_id, max(concept = '78552')::INT AS label FROM records GROUP BY ALL
), cohort AS (
    SELECT patient_id, label, {INDEX_TIME} AS index_ts FROM records JOIN labels USING (patient_id)
    GROUP BY patient_id, label
)
SELECT patient_id, label, index_ts, (dense_rank() OVER (ORDER BY concept) - 1)::INT AS feature_id,
       concept AS feature, if(kind = 'diagnosis', count(*), avg(value)) AS value
FROM records JOIN cohort USING (patient_id)
WHERE kind != 'chart' OR ts BETWEEN index_ts - INTERVAL 30 HOUR AND index_ts
GROUP BY patient_id, label, index_ts, kind, concept
"""

# Prepend these CTEs to a query to make it read the extracts instead of the typed tables.
EXTRACTS_AS_TABLES = f"""
WITH renamed AS (
    SELECT kind, 0 AS row_id, patient_id AS subject_id, code AS itemid, code AS icd9_code, ts AS charttime,
           value AS valuenum
    FROM ({EXTRACT_RECORDS})
), chart_events AS (FROM renamed WHERE kind = 'chart'), lab_events AS (FROM renamed WHERE kind = 'lab'),
diagnoses AS (FROM renamed WHERE kind = 'diagnosis')
"""

FEATURE_DRIFT = f"""
WITH base AS MATERIALIZED ({CORRECTED_FEATURE_TABLE}),
fresh AS MATERIALIZED ({EXTRACTS_AS_TABLES} SELECT * FROM ({CORRECTED_FEATURE_TABLE})),
known AS (
    SELECT false AS is_new, subject_id::VARCHAR AS subject_id, feature, value FROM base
    UNION ALL SELECT true, subject_id, feature, value FROM fresh
), cells AS (
    SELECT is_new, feature, value, coalesce(value, 0) AS seen
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT feature) FROM known)) AS feature
        FROM (SELECT DISTINCT is_new, subject_id FROM known)
    ) LEFT JOIN known USING (is_new, subject_id, feature)
), gaps AS (
    SELECT feature, abs(sum(is_new::INT) OVER below / nullif(sum(is_new::INT) OVER whole, 0)
                      - sum(1 - is_new::INT) OVER below / nullif(sum(1 - is_new::INT) OVER whole, 0)) AS gap
    FROM known WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY round(value, 6))
)
FROM (
    SELECT feature, count(value) FILTER (NOT is_new) AS base_patients, count(value) FILTER (is_new) AS new_patients,
           avg((value IS NOT NULL)::INT) FILTER (NOT is_new) AS base_share,
           avg((value IS NOT NULL)::INT) FILTER (is_new) AS new_share,
           CASE WHEN count(DISTINCT seen) FILTER (NOT is_new) > 1 THEN
               (avg(seen) FILTER (is_new) - avg(seen) FILTER (NOT is_new)) / stddev_samp(seen) FILTER (NOT is_new)
           END AS mean_shift
    FROM cells GROUP BY feature
) JOIN (SELECT feature, max(gap) AS distance FROM gaps GROUP BY feature) USING (feature)
"""
