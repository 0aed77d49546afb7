"""DuckDB reference queries for observation windows, features and vectors."""

from wardlens.queries.cohorts_sql import CORRECTED_COHORT, INDEX_TIMES, LABELS
from wardlens.queries.grouping_sql import (
    ALL_READINGS,
    CHART_READINGS,
    CHART_READINGS_WITH_URINE,
    GROUPED_DIAGNOSES,
    LAB_READINGS,
)

OBSERVED = f"""
SELECT * FROM ({CHART_READINGS}) JOIN ({INDEX_TIMES}) USING (subject_id)
WHERE ts BETWEEN index_ts - INTERVAL 30 HOUR AND index_ts
"""

OBSERVATION_WINDOW = (
    f"SELECT row_id, subject_id, concept, ts, value, index_ts FROM ({OBSERVED})"
)

DIAGNOSIS_COUNTS = f"""
SELECT subject_id, diagnosis_group AS feature, count(*)::DOUBLE AS value FROM ({GROUPED_DIAGNOSES}) GROUP BY ALL
"""

LAB_MEANS = f"""
SELECT subject_id, concept AS feature, avg(value) AS value, count(*) AS readings FROM ({LAB_READINGS}) GROUP BY ALL
"""

CHART_MEANS = f"""
SELECT subject_id, label, concept AS feature, avg(value) AS value, count(*) AS readings FROM ({OBSERVED}) GROUP BY ALL
"""

FEATURE_TABLE = f"""
{DIAGNOSIS_COUNTS}
UNION ALL SELECT subject_id, feature, value FROM ({LAB_MEANS})
UNION ALL SELECT subject_id, feature, value FROM ({CHART_MEANS})
"""

CORRECTED_FEATURE_TABLE = f"""
WITH cohort AS ({CORRECTED_COHORT})
SELECT subject_id, label, feature, value FROM ({DIAGNOSIS_COUNTS}) JOIN cohort USING (subject_id)
WHERE feature NOT IN ('78552', '99592')
UNION ALL
SELECT subject_id, label, concept, avg(value) FROM ({CHART_READINGS_WITH_URINE}) JOIN cohort USING (subject_id)
WHERE ts BETWEEN index_ts - INTERVAL 30 HOUR AND index_ts GROUP BY ALL
UNION ALL
SELECT subject_id, label, concept, avg(value) FROM ({LAB_READINGS}) JOIN cohort USING (subject_id)
WHERE ts <= index_ts GROUP BY ALL
"""

LAST_VALUES = f"""
SELECT subject_id, label, concept, ts, avg(value) AS value, epoch_us(index_ts - ts) / 3600e6 AS age_hours
FROM (
    FROM ({ALL_READINGS}) JOIN ({INDEX_TIMES}) USING (subject_id) WHERE ts <= index_ts
    QUALIFY ts = max(ts) OVER (PARTITION BY subject_id, concept)
) GROUP BY ALL
"""

WINDOW_SWEEP = f"""
WITH designs AS (
    SELECT *, unnest([6, 30, 48]) AS lookback_hours, index_ts + to_hours(label * (22 - lead_hours)) AS moment
    FROM (SELECT *, unnest([0, 6, 12, 22]) AS lead_hours FROM ({INDEX_TIMES}))
)
SELECT lead_hours, lookback_hours, subject_id, concept AS feature, avg(value) AS value, count(*) AS readings
FROM ({CHART_READINGS}) JOIN designs USING (subject_id)
WHERE ts BETWEEN moment - to_hours(lookback_hours) AND moment GROUP BY ALL
"""

ROLLING_MEANS = f"""
SELECT subject_id, concept, ts, count(*) OVER recent AS readings, avg(value) OVER recent AS value
FROM ({CHART_READINGS})
WINDOW recent AS (PARTITION BY subject_id, concept ORDER BY ts RANGE INTERVAL 30 HOUR PRECEDING)
QUALIFY row_number() OVER (PARTITION BY subject_id, concept, ts) = 1
"""

FEATURE_DICTIONARY = f"""
SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_id, (count(*) OVER ())::INT AS dimension
FROM (SELECT DISTINCT feature FROM ({FEATURE_TABLE}))
"""

ENCODED_FEATURES = f"""
SELECT subject_id, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS feature_id, value FROM ({FEATURE_TABLE})
"""

DENSE_FEATURES = f"""
WITH known AS ({FEATURE_TABLE}), cells AS (
    SELECT subject_id, unnest((SELECT list(DISTINCT feature) FROM known)) AS feature
    FROM (SELECT DISTINCT subject_id FROM known)
)
SELECT subject_id, feature, coalesce(known.value, 0) AS value, known.value IS NOT NULL AS present
FROM cells LEFT JOIN known USING (subject_id, feature)
"""

VECTOR_CELLS = f"""
SELECT subject_id, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS feature_id, value, present FROM ({DENSE_FEATURES})
"""

VECTOR_PREVIEW = f"SELECT * FROM ({ENCODED_FEATURES}) QUALIFY dense_rank() OVER (ORDER BY subject_id) <= 2"

EXAMPLE_SUMMARIES = f"""
SELECT subject_id, label, count(*)::INT AS features_present, sqrt(sum(value * value)) AS vector_norm
FROM ({FEATURE_TABLE}) JOIN ({LABELS}) USING (subject_id) GROUP BY ALL
"""

CODE_FEATURES = f"""
SELECT subject_id, (dense_rank() OVER (ORDER BY feature) - 1)::INT AS feature_id, feature, value,
       (count(DISTINCT feature) OVER ())::INT AS dimension
FROM (
    SELECT subject_id, 'diagnosis:' || icd9_code AS feature, count(*)::DOUBLE AS value
    FROM diagnoses WHERE icd9_code != '' GROUP BY ALL
    UNION ALL
    SELECT subject_id, 'lab:' || itemid, avg(valuenum)
    FROM lab_events WHERE itemid != '' AND charttime IS NOT NULL AND isfinite(valuenum) GROUP BY ALL
    UNION ALL
    SELECT subject_id, 'chart:' || itemid, avg(valuenum) FROM chart_events JOIN ({INDEX_TIMES}) USING (subject_id)
    WHERE itemid != '' AND isfinite(valuenum) AND charttime BETWEEN index_ts - INTERVAL 30 HOUR AND index_ts
    GROUP BY ALL
)
"""
