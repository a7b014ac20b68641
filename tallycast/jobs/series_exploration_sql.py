"""DuckDB reference queries for the jobs in `series_exploration` that have an exact SQL equivalent."""

from tallycast.jobs.inputs_sql import DAILY_PANEL, HOLIDAYS, OBSERVATIONS, fenced

SERIES_EXPLORATION_REPORT_SQL = f"""
WITH {OBSERVATIONS},
days AS (SELECT unique_id, ds, if(isfinite(y), y, NULL) AS y FROM current_demand),
{fenced("days", "y", "unique_id")},
loads AS (SELECT unique_id, count(*) AS n_loads FROM daily_demand GROUP BY unique_id)
SELECT unique_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_days, n_loads - n_days AS n_surplus,
       last_ds - first_ds + 1 - n_days AS n_absent, n_days - count(y) AS n_missing, count(*) FILTER (y = 0) AS n_zero,
       avg(y) AS mean_y, stddev_samp(y) AS sd_y, min(y) AS min_y, median(y) AS median_y, max(y) AS max_y,
       if(count(y) > 1, regr_slope(y, ds - DATE '2000-01-01'), NULL) AS trend_per_day,
       count(*) FILTER (is_outlier) AS n_outliers
FROM fenced JOIN loads USING (unique_id) GROUP BY unique_id, n_loads
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {OBSERVATIONS}, {fenced("observations", "y", "unique_id, isodow(ds)")}
SELECT unique_id, (isodow(ds) - 1)::INT AS weekday_no, count(*) AS n, avg(y) AS mean_y, q1, q2, q3,
       min(y) FILTER (NOT is_outlier) AS whisker_low, max(y) FILTER (NOT is_outlier) AS whisker_high,
       count(*) FILTER (is_outlier) AS n_outliers
FROM fenced GROUP BY ALL
"""

MONTHLY_YEAR_OVER_YEAR_SQL = f"""
WITH {OBSERVATIONS},
months AS (
    SELECT unique_id, year(ds)::INT AS year_no, month(ds)::INT AS month_no, count(*) AS n, avg(y) AS mean_y
    FROM observations GROUP BY ALL
),
all_years AS (SELECT unique_id, month(ds)::INT AS month_no, avg(y) AS all_years_mean FROM observations GROUP BY ALL),
earlier AS (SELECT unique_id, year_no + 1 AS year_no, month_no, mean_y AS prior_mean FROM months)
SELECT months.*, all_years_mean, prior_mean, 100 * (mean_y - prior_mean) / nullif(abs(prior_mean), 0) AS change_pct
FROM months JOIN all_years USING (unique_id, month_no) LEFT JOIN earlier USING (unique_id, year_no, month_no)
"""

SERIES_GAP_RUNS_SQL = f"""
WITH {OBSERVATIONS},
present AS (
    SELECT unique_id, 'D' AS freq, ds FROM observations
    UNION SELECT unique_id, 'B', ds FROM observations WHERE isodow(ds) <= 5
    UNION SELECT unique_id, 'MS', date_trunc('month', ds)::DATE FROM observations
),
stretches AS (SELECT *, lead(ds) OVER (PARTITION BY unique_id, freq ORDER BY ds) AS next_ds FROM present),
absent AS (SELECT *, unnest(generate_series(ds + 1, next_ds - 1, INTERVAL 1 DAY))::DATE AS gap_day FROM stretches)
SELECT unique_id, freq, min(gap_day) AS gap_start, max(gap_day) AS gap_end, count(*)::INT AS n_periods
FROM absent WHERE CASE freq WHEN 'B' THEN isodow(gap_day) <= 5 WHEN 'MS' THEN day(gap_day) = 1 ELSE true END
GROUP BY unique_id, freq, ds
"""

GAP_FILL_VARIANTS_SQL = f"""
WITH {DAILY_PANEL}, medians AS (SELECT unique_id, median(y) AS middle FROM observations GROUP BY unique_id)
SELECT unique_id, ds, if(is_filled, NULL, panel.y) AS y, if(is_filled, middle, panel.y) AS y_median,
       panel.y AS y_forward, if(is_filled, 0, panel.y) AS y_zero
FROM panel JOIN medians USING (unique_id)
"""

SERIES_OUTLIER_TREATMENT_SQL = f"""
WITH {OBSERVATIONS}, {fenced("observations", "y", "unique_id")}
SELECT unique_id, ds, y, is_outlier AS iqr_outlier,
       min(y) OVER w < max(y) OVER w AND abs(y - avg(y) OVER w) > 3 * stddev_samp(y) OVER w AS z_outlier,
       if(is_outlier, NULL, y) AS y_removed, least(greatest(y, low), high) AS y_clipped,
       if(is_outlier, q2, y) AS y_replaced
FROM fenced WINDOW w AS (PARTITION BY unique_id)
"""

OUTLIER_EVENT_TAGS_SQL = f"""
WITH {OBSERVATIONS}, {fenced("observations", "y", "unique_id")}, {HOLIDAYS},
tagged AS (
    SELECT f.unique_id, ds, y, count(event_id) AS n_events,
           coalesce(string_agg(DISTINCT event_kind, ',' ORDER BY event_kind), '') AS event_kinds
    FROM fenced f
    LEFT JOIN special_events e ON e.unique_id = f.unique_id AND ds BETWEEN start_date AND coalesce(end_date, start_date)
    WHERE is_outlier GROUP BY ALL
),
flagged AS (
    SELECT *, EXISTS (FROM holidays h WHERE h.unique_id = t.unique_id AND h.ds = t.ds) AS is_holiday FROM tagged t
)
SELECT *, is_holiday OR n_events > 0 AS explained FROM flagged
"""

SEASON_PERIOD_DETECT_SQL = f"""
WITH {OBSERVATIONS},
changes AS (SELECT unique_id, ds, y - lag(y) OVER (PARTITION BY unique_id ORDER BY ds) AS change FROM observations),
pairs AS (
    SELECT unique_id, k, lag(change, k) OVER (PARTITION BY unique_id, k ORDER BY ds) AS u, change + 0 * u AS v
    FROM (SELECT *, unnest([5, 7, 12]) AS k FROM changes)
),
lags AS (
    SELECT unique_id, k, if(count(v) >= 3 AND min(u) < max(u) AND min(v) < max(v), corr(u, v), NULL) AS acf
    FROM pairs GROUP BY ALL
)
SELECT unique_id, max(acf) FILTER (k = 5) AS acf_5, max(acf) FILTER (k = 7) AS acf_7,
       max(acf) FILTER (k = 12) AS acf_12,
       first(k ORDER BY round(acf, 9) DESC, k) FILTER (acf IS NOT NULL) AS season_length
FROM lags GROUP BY unique_id
"""

STRUCTURAL_BREAKS_SQL = f"""
WITH {OBSERVATIONS},
cuts AS (
    SELECT unique_id, ds AS break_ds, count(*) OVER head AS n_before, count(*) OVER tail AS n_after,
           avg(y) OVER head AS mean_before, avg(y) OVER tail AS mean_after,
           n_before * var_pop(y) OVER head + n_after * var_pop(y) OVER tail AS sse,
           (n_before + n_after) * var_pop(y) OVER whole - sse AS gain,
           min(y) OVER whole < max(y) OVER whole AS varies,
           min(y) OVER head < max(y) OVER head OR min(y) OVER tail < max(y) OVER tail AS a_side_varies
    FROM observations
    WINDOW whole AS (PARTITION BY unique_id),
           head AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           tail AS (PARTITION BY unique_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
best AS (
    SELECT * FROM cuts WHERE varies AND n_before >= 28 AND n_after >= 28
    QUALIFY gain >= (1 - 1e-9) * max(gain) OVER (PARTITION BY unique_id)
)
SELECT unique_id, break_ds, n_before, n_after, mean_before, mean_after,
       if(a_side_varies, gain / (sse / (n_before + n_after - 2)), NULL) AS f_stat
FROM best QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY break_ds) = 1
"""

DEMAND_OVERVIEW_SQL = f"""
WITH {OBSERVATIONS}
SELECT count(*) AS n_rows, min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT unique_id) AS n_series
FROM observations
"""
