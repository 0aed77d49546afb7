"""DuckDB query for feature standardization, the only modelling stage expressible in SQL."""

from wardlens.queries.features_sql import DENSE_FEATURES

STANDARDIZED_FEATURES = f"""
SELECT subject_id, feature,
       coalesce((value - avg(value) OVER same) / nullif(stddev_samp(value) OVER same, 0), 0) AS value
FROM ({DENSE_FEATURES}) WINDOW same AS (PARTITION BY feature)
"""
