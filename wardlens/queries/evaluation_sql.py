"""DuckDB reference queries for risk score evaluation metrics."""

from wardlens.queries.cohorts_sql import LABELS
from wardlens.queries.features_sql import OBSERVED
from wardlens.queries.grouping_sql import ALL_READINGS

SHOCK_INDEX = f"""
SELECT subject_id, label,
       max(value) FILTER (concept = 'HR') / min(value) FILTER (concept = 'SBP' AND value > 0) AS score
FROM ({OBSERVED}) GROUP BY ALL HAVING score IS NOT NULL
"""

# Aggregate expression for the rank-sum (Mann-Whitney) AUC. Each row needs a label and the midrank of its score.
RANK_SUM_AUC = """
(sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
"""

SHOCK_INDEX_AUC = f"""
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives, {RANK_SUM_AUC} AS auc
FROM (
    SELECT label, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({SHOCK_INDEX}) WINDOW rising AS (ORDER BY score)
)
"""

SHOCK_INDEX_ROC = f"""
SELECT DISTINCT dense_rank() OVER falling AS point, score AS threshold,
       (sum(label) OVER falling)::BIGINT AS true_positives, (sum(1 - label) OVER falling)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER (), 0) AS tpr,
       false_positives / nullif(sum(1 - label) OVER (), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS ppv
FROM ({SHOCK_INDEX}) WINDOW falling AS (ORDER BY score DESC)
"""

SHOCK_INDEX_DECILES = f"""
WITH placed AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY score DESC, subject_id) - 1) // count(*) OVER ())::INT AS decile
    FROM ({SHOCK_INDEX})
)
SELECT decile, count(*) AS patients, sum(label)::BIGINT AS positives, min(score) AS lowest_score,
       max(score) AS highest_score, avg(label) AS shock_rate,
       sum(sum(label)) OVER (ORDER BY decile) / nullif(sum(sum(label)) OVER (), 0) AS captured_share
FROM placed GROUP BY decile
"""

READING_AUC = f"""
SELECT concept, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       {RANK_SUM_AUC} AS auc
FROM (
    SELECT concept, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM ({ALL_READINGS}) JOIN ({LABELS}) USING (subject_id) WINDOW rising AS (PARTITION BY concept ORDER BY value)
) GROUP BY concept
"""
