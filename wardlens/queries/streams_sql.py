"""DuckDB queries for the expected output of the streaming jobs after all input is processed."""

from wardlens.queries.cohorts_sql import INDEX_TIME, LABELS
from wardlens.queries.episodes_sql import EPISODE_READINGS
from wardlens.queries.grouping_sql import (
    ALL_READINGS,
    CHART_CONCEPT,
    CHART_READINGS,
    LAB_READINGS,
    PRESSURES,
)
from wardlens.queries.loading_sql import PARSED_EXTRACTS

INGESTED_READINGS = f"""
SELECT line_id, patient_id, {CHART_CONCEPT} AS concept, ts, value
FROM ({PARSED_EXTRACTS}) WHERE kind = 'chart' AND reason IS NULL AND concept != 'UO'
"""

HOURLY_VITALS = f"""
SELECT subject_id, concept, date_trunc('hour', ts) AS hour_ts, count(*) AS readings, avg(value) AS mean_value,
       min(value) AS lowest, max(value) AS highest
FROM (SELECT DISTINCT * FROM ({CHART_READINGS})) GROUP BY ALL
"""

WINDOW_MEANS = f"""
SELECT subject_id, concept, date_trunc('day', ts) + to_hours(hour(ts) // 6 * 6 + ahead) AS window_end,
       count(*) AS readings, avg(value) AS value
FROM (SELECT *, unnest([6, 12, 18, 24, 30]) AS ahead FROM ({CHART_READINGS})) GROUP BY ALL
"""

CURRENT_INDEX_TIMES = f"""
SELECT subject_id, label, min(ts) FILTER (concept = 'SBP' AND value < 90) AS first_low_ts, max(ts) AS last_ts,
       {INDEX_TIME} AS index_ts
FROM ({LABELS}) LEFT JOIN ({ALL_READINGS}) USING (subject_id) GROUP BY subject_id, label
"""

HYPOTENSION_ALERTS = f"""
SELECT subject_id, start_ts, alert_ts, min(value) AS lowest
FROM (
    SELECT *, min(ts) FILTER (ts > start_ts + INTERVAL 30 MINUTE) OVER (PARTITION BY subject_id, start_ts) AS alert_ts
    FROM ({EPISODE_READINGS}) WHERE threshold = 90
) WHERE ts <= alert_ts GROUP BY ALL
"""

LABS_AFTER_LOW_PRESSURE = f"""
SELECT lab.*, min(low.value) AS lowest_sbp, max(low.ts) AS last_low_ts
FROM ({LAB_READINGS}) AS lab JOIN ({PRESSURES}) AS low
  ON low.subject_id = lab.subject_id AND low.value < 90 AND low.ts BETWEEN lab.ts - INTERVAL 6 HOUR AND lab.ts
GROUP BY ALL
"""
