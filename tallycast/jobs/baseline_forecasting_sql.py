"""DuckDB reference queries for the jobs in `baseline_forecasting`."""

from tallycast.jobs.inputs_sql import DAILY_PANEL, ERROR_MEASURES, OBSERVATIONS, fenced

SEASONAL_NAIVE_HOLDOUT_SQL = f"""
WITH shipped AS (
    SELECT l_returnflag AS unique_id, l_shipdate::DATE AS ds, sum(l_quantity) AS quantity FROM lineitem
    WHERE l_returnflag IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity) GROUP BY ALL
),
last_days AS (
    SELECT unique_id, max(ds) - unnest(range(21))::INT AS ds
    FROM shipped GROUP BY unique_id HAVING max(ds) - min(ds) >= 20
),
tails AS (
    SELECT unique_id, list(coalesce(quantity, 0) ORDER BY ds) AS tail, unnest(range(14)) AS step
    FROM last_days LEFT JOIN shipped USING (unique_id, ds) GROUP BY unique_id
),
errors AS (
    SELECT unique_id, tail[8 + step] AS y, unnest(['origin', 'rolling']) AS forecast_mode,
           tail[8 + step] - unnest([tail[1 + step % 7], tail[1 + step]]) AS miss
    FROM tails
)
SELECT unique_id, forecast_mode, {ERROR_MEASURES} FROM errors GROUP BY ALL
"""

BASELINE_FORECASTS_SQL = f"""
WITH {DAILY_PANEL},
series AS (
    SELECT unique_id, max(ds) AS cutoff, list(y ORDER BY ds) AS past, unnest(range(14))::INT AS step
    FROM panel GROUP BY unique_id
)
SELECT unique_id, unnest(['naive', 'seasonal_naive', 'mean', 'median']) AS model_name, cutoff + step + 1 AS ds,
       unnest([past[-1], past[step % 7 - 7], list_avg(past), list_median(past)]) AS yhat
FROM series
"""

PRIOR_YEAR_FORECAST_SQL = f"""
WITH {OBSERVATIONS},
targets AS (SELECT unique_id, max(ds) + unnest(range(1, 15))::INT AS ds FROM observations GROUP BY unique_id),
sourced AS (
    SELECT *, date_trunc('week', make_date(isoyear(ds) - 1, 1, 4))::DATE
              + (7 * (least(week(ds), week(make_date(isoyear(ds) - 1, 12, 28))) - 1) + isodow(ds) - 1)::INT AS source_ds
    FROM targets
)
SELECT s.*, y AS yhat FROM sourced s LEFT JOIN observations o ON o.unique_id = s.unique_id AND o.ds = source_ds
"""

BASELINE_BACKTEST_SQL = f"""
WITH {DAILY_PANEL},
copies AS (SELECT *, 42 - 14 * window_no AS reach FROM (SELECT *, unnest([0, 1, 2]) AS window_no FROM panel)),
windows AS (
    SELECT unique_id, window_no, max(ds) - reach AS cutoff, list(y ORDER BY ds) FILTER (age >= reach) AS past,
           list(y ORDER BY ds) FILTER (age < reach) AS later, unnest(range(14)) AS step
    FROM copies WHERE n_rows - reach >= 7 GROUP BY unique_id, window_no, reach
),
errors AS (
    SELECT unique_id, unnest(['naive', 'seasonal_naive', 'mean', 'median']) AS model_name, window_no, cutoff,
           later[step + 1] AS y,
           later[step + 1] - unnest([past[-1], past[step % 7 - 7], list_avg(past), list_median(past)]) AS miss
    FROM windows
)
SELECT *, stddev_pop(mae) OVER (PARTITION BY unique_id, model_name) AS mae_sd
FROM (SELECT unique_id, model_name, window_no, cutoff, {ERROR_MEASURES} FROM errors GROUP BY ALL)
"""

OUTLIER_IMPACT_HOLDOUT_SQL = f"""
WITH {DAILY_PANEL},
training AS (SELECT * FROM panel WHERE n_rows >= 21 AND age >= 14),
{fenced("training", "y", "unique_id")},
treated AS (
    SELECT unique_id, isodow(ds) AS weekday, is_outlier, unnest(['keep', 'remove', 'clip', 'replace']) AS treatment,
           unnest([y, if(is_outlier, NULL, y), least(greatest(y, low), high), if(is_outlier, q2, y)]) AS x
    FROM fenced
),
overall AS (
    SELECT unique_id, treatment, count(*) FILTER (is_outlier) AS n_outliers, avg(x) AS mean FROM treated GROUP BY ALL
),
weekdays AS (SELECT unique_id, treatment, weekday, avg(x) AS weekday_mean FROM treated GROUP BY ALL)
SELECT unique_id, treatment, n_outliers, avg(abs(y - coalesce(weekday_mean, mean))) AS mae
FROM (SELECT *, isodow(ds) AS weekday FROM panel WHERE age < 14)
JOIN overall USING (unique_id) LEFT JOIN weekdays USING (unique_id, treatment, weekday) GROUP BY ALL
"""
