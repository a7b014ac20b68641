"""DuckDB reference queries for the jobs in `forecast_quality`."""

from tallycast.jobs.inputs_sql import (
    ERROR_MEASURES,
    FORECAST_PAIRS,
    HOLIDAYS,
    WORKING_DAYS,
)

FORECAST_LEADERBOARD_SQL = f"""
WITH {FORECAST_PAIRS},
scores AS (
    SELECT model_name, min(model_type) AS model_type, count(*) AS n, {ERROR_MEASURES},
           if(min(y) < max(y), 1 - avg(miss * miss) / var_pop(y), NULL) AS r2
    FROM pairs GROUP BY model_name
)
SELECT * REPLACE (round_even(mae, 2) AS mae, round_even(rmse, 2) AS rmse, round_even(r2, 4) AS r2),
       (row_number() OVER (ORDER BY round_even(mae, 2), model_name))::INT AS rank_no
FROM scores
"""

FORECAST_BASELINE_LIFT_SQL = f"""
WITH {FORECAST_PAIRS}
SELECT p.unique_id, model_name, count(*) AS n, avg(abs(miss)) AS model_mae, avg(abs(p.y - o.y)) AS baseline_mae,
       100 * (baseline_mae - model_mae) / nullif(baseline_mae, 0) AS lift_pct,
       baseline_mae - model_mae > 1e-9 AS beats_baseline
FROM pairs p JOIN observations o ON o.unique_id = p.unique_id AND o.ds = p.ds - 7 GROUP BY p.unique_id, model_name
"""

FORECAST_ERROR_BY_DAY_KIND_SQL = f"""
WITH {FORECAST_PAIRS}, days AS (FROM pairs), {HOLIDAYS}, {WORKING_DAYS},
kinds AS (
    SELECT 'weekday_' || (isodow(ds) - 1) AS day_kind, model_name, miss FROM pairs
    UNION ALL SELECT 'holiday', model_name, miss FROM pairs SEMI JOIN holidays USING (unique_id, ds)
    UNION ALL SELECT 'normal', model_name, miss FROM pairs ANTI JOIN holidays USING (unique_id, ds)
    UNION ALL SELECT 'month_start', model_name, miss FROM pairs JOIN month_edges USING (unique_id) WHERE ds = first_day
    UNION ALL SELECT 'month_end', model_name, miss FROM pairs JOIN month_edges USING (unique_id) WHERE ds = final_day
)
SELECT day_kind, model_name, count(*) AS n, avg(abs(miss)) AS mae, avg(miss) AS bias,
       row_number() OVER (PARTITION BY day_kind ORDER BY mae, model_name) = 1 AS is_best
FROM kinds GROUP BY day_kind, model_name
"""

FORECAST_ENSEMBLE_SQL = f"""
WITH {FORECAST_PAIRS},
rated AS (
    SELECT *, (SELECT avg(abs(miss)) FROM pairs p
               WHERE p.unique_id = f.unique_id AND p.model_name = f.model_name AND p.ds <= f.cutoff) AS past_mae
    FROM forecasts f
)
SELECT unique_id, ds, count(*) AS n_models, avg(yhat) AS yhat_mean, median(yhat) AS yhat_median,
       coalesce(sum(yhat * weight) / sum(weight), yhat_mean) AS yhat_weighted
FROM (SELECT *, if(past_mae IS NULL, NULL, 1 / greatest(past_mae, 1e-9)) AS weight FROM rated) GROUP BY unique_id, ds
"""

ENSEMBLE_MEMBER_COMPARISON_SQL = f"""
WITH combined AS ({FORECAST_ENSEMBLE_SQL.replace("FROM forecasts f", "FROM pairs f")}), {FORECAST_PAIRS},
days AS (
    SELECT DISTINCT combined.*, y FROM combined JOIN pairs USING (unique_id, ds)
    WHERE n_models = (SELECT count(DISTINCT model_name) FROM pairs)
),
contenders AS (
    SELECT 'member' AS kind, model_name, y, miss FROM pairs SEMI JOIN days USING (unique_id, ds)
    UNION ALL
    SELECT 'ensemble', unnest(['mean', 'median', 'weighted']), y, y - unnest([yhat_mean, yhat_median, yhat_weighted])
    FROM days
)
SELECT *, min(if(kind = 'member', mae, NULL)) OVER () - mae AS mae_gain,
       (row_number() OVER (ORDER BY round(mae, 6), kind DESC, model_name))::INT AS rank_no
FROM (SELECT kind, model_name, count(*) AS n, {ERROR_MEASURES} FROM contenders GROUP BY kind, model_name)
"""
