"""DuckDB reference queries for the jobs in `series_features`."""

from tallycast.jobs.inputs_sql import (
    BUSINESS_PANEL,
    DAILY_PANEL,
    HOLIDAYS,
    OBSERVATIONS,
    WORKING_DAYS,
)

DAYS = "days AS (SELECT unique_id, ds FROM daily_demand UNION SELECT unique_id, ds FROM future_regressors)"

WINDOWS = f"""{BUSINESS_PANEL},
windows AS (
    SELECT unique_id, ds AS origin_ds, list(y) OVER (w ROWS 27 PRECEDING) AS past_y,
           list(y) OVER (w ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS future_y,
           list(if(promo = 1, 1, 0)) OVER (w ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS future_promo
    FROM panel WINDOW w AS (PARTITION BY unique_id ORDER BY ds)
    QUALIFY len(past_y) = 28 AND len(future_y) = 14
)"""

HOLIDAY_CALENDAR_SQL = f"""
WITH {HOLIDAYS}
SELECT unique_id, ds, string_agg(holiday_name, '|' ORDER BY holiday_name) AS holiday_names,
       (isodow(ds) - 1)::INT AS weekday_no
FROM holidays WHERE year(ds) BETWEEN 2024 AND 2027 GROUP BY unique_id, ds
"""

CALENDAR_HOLIDAY_FEATURES_SQL = f"""
WITH {DAYS}, {HOLIDAYS}
SELECT unique_id, ds, (isodow(ds) - 1)::INT AS weekday_no, month(ds)::INT AS month_no, quarter(ds)::INT AS quarter_no,
       isodow(ds) > 5 AS is_weekend, month(ds) = 7 AS is_july, month(ds) = 12 AS is_december,
       EXISTS (FROM holidays h WHERE h.unique_id = d.unique_id AND h.ds = d.ds) AS is_holiday,
       EXISTS (FROM holidays h WHERE h.unique_id = d.unique_id AND h.ds = d.ds + 1) AS day_before_holiday,
       EXISTS (FROM holidays h
               WHERE h.unique_id = d.unique_id AND yearweek(h.ds) = yearweek(d.ds) AND isodow(h.ds) <= 5)
           AS is_short_week
FROM days d
"""

MONTH_EDGE_FEATURES_SQL = f"""
WITH {DAYS}, {HOLIDAYS}, {WORKING_DAYS}
SELECT d.unique_id, ds, coalesce(ds = first_day, false) AS is_first_bday_of_month,
       coalesce(ds = final_day, false) AS is_last_bday_of_month
FROM days d LEFT JOIN month_edges e ON e.unique_id = d.unique_id AND e.month = date_trunc('month', ds)
"""

LAG_ROLLING_FEATURES_SQL = f"""
WITH {BUSINESS_PANEL}
SELECT unique_id, ds, y, lag(y, 1) OVER w AS y_lag_1, lag(y, 5) OVER w AS y_lag_5, lag(y, 10) OVER w AS y_lag_10,
       lag(y, 20) OVER w AS y_lag_20,
       if(y_lag_5 IS NULL, NULL, avg(y) OVER last_5) AS roll_mean_5,
       if(y_lag_10 IS NULL, NULL, avg(y) OVER last_10) AS roll_mean_10,
       if(y_lag_20 IS NULL, NULL, avg(y) OVER last_20) AS roll_mean_20,
       if(y_lag_5 IS NULL, NULL, stddev_samp(y) OVER last_5) AS roll_sd_5,
       if(y_lag_10 IS NULL, NULL, stddev_samp(y) OVER last_10) AS roll_sd_10,
       if(y_lag_20 IS NULL, NULL, stddev_samp(y) OVER last_20) AS roll_sd_20
FROM panel
WINDOW w AS (PARTITION BY unique_id ORDER BY ds),
       last_5 AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       last_10 AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
       last_20 AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""

FUTURE_REGRESSOR_FRAME_SQL = f"""
WITH {OBSERVATIONS},
steps AS (
    SELECT *, (row_number() OVER (PARTITION BY unique_id ORDER BY ds))::INT AS step_no
    FROM (SELECT unique_id, max(ds) + unnest(range(1, 22))::INT AS ds FROM observations GROUP BY unique_id)
    WHERE isodow(ds) <= 5 QUALIFY step_no <= 14
),
plans AS (
    SELECT unique_id, ds, if(isfinite(price), price, NULL) AS price, promo FROM future_regressors
    QUALIFY row_number() OVER (PARTITION BY unique_id, ds ORDER BY loaded_at DESC) = 1
)
SELECT *, price IS NOT NULL AND promo IS NOT NULL AS is_complete,
       bool_and(is_complete) OVER (PARTITION BY unique_id) AS series_complete
FROM steps LEFT JOIN plans USING (unique_id, ds)
"""

TRAINING_WINDOWS_SQL = f"WITH {WINDOWS} SELECT * FROM windows"

SCALED_WINDOWS_SQL = f"""
WITH {WINDOWS},
figures AS (
    SELECT *, unnest(['standard', 'robust', 'minmax']) AS scaler,
           unnest([list_avg(past_y), middle, list_min(past_y)]) AS center,
           unnest([list_stddev_pop(past_y), list_median([abs(y - middle) FOR y IN past_y]),
                   list_max(past_y) - list_min(past_y)]) AS width
    FROM (SELECT *, list_median(past_y) AS middle FROM windows)
)
SELECT unique_id, origin_ds, scaler, center, spread, [(y - center) / spread FOR y IN past_y || future_y] AS scaled
FROM (SELECT *, if(width < 1e-9, 1, width) AS spread FROM figures)
"""

TIME_HOLDOUT_SPLIT_SQL = f"""
WITH {DAILY_PANEL},
aged AS (SELECT *, CASE WHEN age < 14 THEN 14 WHEN age < 28 THEN 28 WHEN age < 42 THEN 42 END AS reach FROM panel)
SELECT unique_id, ds, y, age < 14 AS in_test_14, age < 30 AS in_test_30, age < 60 AS in_test_60,
       if(reach < n_rows, 3 - reach // 14, NULL) AS window_no, if(reach < n_rows, ds + age::INT - reach, NULL) AS cutoff
FROM aged
"""
