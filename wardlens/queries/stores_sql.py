"""DuckDB queries for the expected contents of the concept and feature stores."""

from wardlens.queries.features_sql import FEATURE_TABLE
from wardlens.queries.grouping_sql import (
    ALL_READINGS,
    CHART_READINGS,
    GROUPED_DIAGNOSES,
    LAB_READINGS,
)

CONCEPT_MONTHS = f"""
SELECT concept, date_trunc('month', ts)::DATE AS chart_month, count(*) AS readings,
       count(DISTINCT subject_id) AS patients, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({ALL_READINGS}) GROUP BY ALL
"""

INCREMENTAL_FEATURES = f"""
WITH kept AS (
    SELECT subject_id, storetime FROM chart_events SEMI JOIN ({CHART_READINGS}) USING (row_id)
    UNION ALL SELECT subject_id, storetime FROM lab_events SEMI JOIN ({LAB_READINGS}) USING (row_id)
    UNION ALL SELECT subject_id, storetime FROM diagnoses SEMI JOIN ({GROUPED_DIAGNOSES}) USING (row_id)
), deliveries AS (
    SELECT subject_id,
           max(CASE WHEN storetime >= '2102-10-01' THEN 3 WHEN storetime >= '2102-07-01' THEN 2 ELSE 1 END) AS newest
    FROM kept GROUP BY ALL
)
SELECT subject_id, feature, value, newest AS last_delivery FROM ({FEATURE_TABLE}) JOIN deliveries USING (subject_id)
"""
