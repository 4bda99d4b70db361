"""DuckDB SQL stating the result of the tuning-history jobs."""

BEST_TRIAL = """
SELECT number, value, params_iterations, params_depth, params_learning_rate, params_random_strength,
       params_bagging_temperature, params_border_count, user_attrs_avg_train AS avg_train,
       user_attrs_avg_valid AS avg_valid, user_attrs_overfitting_gap AS overfitting_gap
FROM (SELECT DISTINCT * FROM tuning_trials)
WHERE state = 'COMPLETE' AND value IS NOT NULL AND number <= 50
ORDER BY value DESC, number ASC LIMIT 1
"""

TUNING_PROGRESS = """
WITH t AS (SELECT DISTINCT number, state, value FROM tuning_trials)
SELECT number, state, value,
       MAX(CASE WHEN state = 'COMPLETE' AND value IS NOT NULL THEN value END)
           OVER (ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
       MAX(number) OVER () + 1 AS next_number
FROM t
"""
