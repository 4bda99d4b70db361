"""DuckDB SQL stating the result of label populations, class weights and the feature manifest."""

from propgrid.presets import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from propgrid.plans.common_sql import CONDITION_CODE, CURRENT_RECORDS, LEVELS

CLASS_WEIGHTS = f"""
WITH cur AS ({CURRENT_RECORDS}),
g AS (SELECT CAST({CONDITION_CODE} AS INTEGER) AS condition_code, COUNT(*) AS n_class
      FROM cur WHERE condition_cat IN {LEVELS} GROUP BY 1)
SELECT condition_code, n_class,
       CAST(SUM(n_class) OVER () AS DOUBLE) / (COUNT(*) OVER () * n_class) AS weight_balanced,
       CAST(MAX(n_class) OVER () AS DOUBLE) / n_class AS weight_max_ratio
FROM g
"""

FEATURE_MANIFEST = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{c}', '{'categorical' if c in CATEGORICAL_FEATURES else 'numeric'}')"
    for i, c in enumerate(CATEGORICAL_FEATURES + NUMERIC_FEATURES)) + ") AS t(position, variable, role)"
