"""DuckDB reference queries for the jobs in `publishing`."""

from tallycast.jobs.inputs_sql import (
    DAILY_PANEL,
    ERROR_MEASURES,
    OBSERVATIONS,
    ORDER_LINES,
)

SQL_RESULT_WRITE_SQL = f"""
WITH {ORDER_LINES}
SELECT unnest([2, 3]) AS write_no, account_id, count(*) AS n_lines,
       sum(quantity * unit_price) FILTER (isfinite(quantity)) AS revenue, max(ordered_at) AS last_ordered_at
FROM order_lines WHERE account_id IS NOT NULL GROUP BY account_id
"""

FORECAST_PUBLISH_APPEND_SQL = f"""
WITH {DAILY_PANEL}
SELECT unique_id, ds, model_name, model_type, model_version, cutoff, yhat, created_at FROM forecast_log
UNION ALL
SELECT unique_id, ds + unnest([7, 14]), 'seasonal_naive', 'baseline', 'v1', ds + age::INT, y,
       TIMESTAMP '2026-12-21 18:00:00'
FROM panel WHERE age < 7 AND n_rows >= 7
"""

FORECAST_VERSION_EXPORT_SQL = """
SELECT model_name, model_version, unique_id, ds, model_type, cutoff, if(isfinite(yhat), yhat, NULL) AS yhat, created_at,
       count(*) OVER same_day AS n_stored
FROM forecast_log WINDOW same_day AS (PARTITION BY model_name, model_version, unique_id, ds)
QUALIFY row_number() OVER (same_day ORDER BY created_at DESC) = 1
"""

SCHEDULED_FORECAST_RUNS_SQL = """
WITH runs AS (SELECT max(loaded_at)::DATE - unnest([0, 7, 14, 21]) AS run_date FROM daily_demand),
known AS (
    SELECT * FROM runs JOIN daily_demand ON loaded_at::DATE <= run_date AND ds BETWEEN run_date - 28 AND run_date - 1
    QUALIFY row_number() OVER (PARTITION BY run_date, unique_id, ds ORDER BY loaded_at DESC) = 1 AND isfinite(y)
),
targets AS (SELECT *, run_date + unnest(range(14))::INT AS target FROM known)
SELECT run_date, unique_id, target AS ds, arg_max(y, targets.ds) AS yhat,
       'seasonal_naive' AS model_name, 'v1' AS model_version
FROM targets WHERE isodow(target) = isodow(targets.ds) GROUP BY run_date, unique_id, target
"""

# The experiment table, excluding `logged_at` because it is set at write time.
RUN_METRICS_SQL = f"""
WITH {OBSERVATIONS},
run_rows AS (
    SELECT * FROM forecast_log
    WINDOW w AS (PARTITION BY model_name, model_version, cutoff, unique_id, ds ORDER BY created_at DESC)
    QUALIFY row_number() OVER w = 1
),
runs AS (
    SELECT model_name, model_version, cutoff, {ERROR_MEASURES},
           count(miss) AS n_pairs, count(miss) FILTER (y <> 0) AS n_nonzero
    FROM (SELECT *, if(isfinite(yhat), y - yhat, NULL) AS miss
          FROM run_rows LEFT JOIN observations USING (unique_id, ds))
    GROUP BY ALL
)
SELECT model_name, model_version, cutoff, unnest(['mae', 'rmse', 'mape']) AS metric,
       unnest([mae, rmse, mape]) AS metric_value, unnest([n_pairs, n_pairs, n_nonzero]) AS n
FROM runs
"""
