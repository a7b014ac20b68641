"""DuckDB batch reference queries for the expected final output of the jobs in `streams`."""

from tallycast.jobs.inputs_sql import FORECAST_PAIRS, OBSERVATIONS, QUANTITIES

STREAM_DAILY_ROLLUP_SQL = f"""
WITH {QUANTITIES}
SELECT unique_id, ordered_at::DATE AS ds, sum(quantity) AS y, count(*) AS n_lines
FROM quantities WHERE ordered_at IS NOT NULL GROUP BY ALL
"""

STREAM_PANEL_UPSERT_SQL = f"""
WITH {OBSERVATIONS}
SELECT unique_id, ds, if(isfinite(y), y, NULL) AS y, if(isfinite(price), price, NULL) AS price, promo, loaded_at
FROM current_demand
"""

STREAM_FORECAST_ACCURACY_SQL = f"""
WITH {FORECAST_PAIRS}
SELECT unique_id, model_name, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias
FROM pairs GROUP BY ALL
"""
