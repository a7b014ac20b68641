"""DuckDB reference queries for the jobs in `table_exploration` that produce exact results."""

from tallycast.jobs.inputs_sql import (
    ACCOUNT_NUMERIC_COLUMNS,
    ACCOUNT_CATEGORICAL_COLUMNS,
    DELIVERY_NUMERIC_COLUMNS,
    DELIVERY_CATEGORICAL_COLUMNS,
    ORDER_LINES,
    QUANTITIES,
    fenced,
    unpivot_numeric_cte,
    skewness,
    unpivot_categorical_cte,
)

ACCOUNT_CELLS = unpivot_numeric_cte(
    "account_features", (*ACCOUNT_NUMERIC_COLUMNS, "churned"), "account_id"
)
DELIVERY_CELLS = unpivot_numeric_cte(
    "deliveries", (*DELIVERY_NUMERIC_COLUMNS, "trip_cost"), "trip_cost"
)

TABLE_EXPLORATION_REPORT_SQL = f"""
WITH {ACCOUNT_CELLS}, {fenced("cells", "x", "column_name")},
{unpivot_categorical_cte("account_features", ("account_id", *ACCOUNT_CATEGORICAL_COLUMNS, "next_tier"), "account_id")},
counts AS (
    SELECT column_name, 'numeric' AS column_role, count(*) AS n_rows, count(*) - count(x) AS n_missing,
           count(DISTINCT x) AS n_distinct, count(*) FILTER (is_outlier) AS n_outliers
    FROM fenced GROUP BY column_name
    UNION ALL
    SELECT column_name, if(column_name = 'account_id', 'key', 'categorical'), count(*), count(*) - count(category),
           count(DISTINCT category), NULL
    FROM texts GROUP BY column_name
)
SELECT column_name, column_role, n_rows, n_missing, 100 * n_missing / n_rows AS missing_pct, n_distinct, n_outliers,
       CASE WHEN (n_missing + coalesce(n_outliers, 0)) * 20 < n_rows THEN 'good'
            WHEN (n_missing + coalesce(n_outliers, 0)) * 5 < n_rows THEN 'moderate' ELSE 'poor' END AS grade
FROM counts
"""

NUMERIC_DESCRIBE_SQL = f"""
WITH {DELIVERY_CELLS}
SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS sd_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
       {skewness("x")} AS skewness, coalesce(abs(skewness) > 0.5, false) AS transform_advised
FROM cells GROUP BY column_name
"""

MISSING_PATTERNS_SQL = f"""
WITH {ORDER_LINES}
SELECT channel,
       concat_ws(',', if(account_id IS NULL, 'account_id', NULL), if(ordered_at IS NULL, 'ordered_at', NULL),
                 if(isfinite(quantity), NULL, 'quantity'), if(remark IS NULL, 'remark', NULL),
                 if(unique_id IS NULL, 'unique_id', NULL),
                 if(unit_price IS NULL, 'unit_price', NULL)) AS missing_columns,
       count(*) AS n_lines, count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM order_lines GROUP BY channel, missing_columns
"""

NUMERIC_HISTOGRAMS_SQL = f"""
WITH {DELIVERY_CELLS},
bins AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
           unnest(range(40))::INT AS bin_no
    FROM cells WHERE x IS NOT NULL GROUP BY column_name
)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 40 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 40 AS bin_high,
       count(x) FILTER (least(floor(40 * (x - lo) / (hi - lo)), 39) = bin_no) AS n
FROM bins JOIN cells USING (column_name) GROUP BY ALL
"""

QUANTITY_BOX_STATS_SQL = f"""
WITH {QUANTITIES}, {fenced("quantities", "quantity", "unique_id")}
SELECT unique_id, count(*) AS n, q1, q2, q3,
       min(quantity) FILTER (NOT is_outlier) AS whisker_low, max(quantity) FILTER (NOT is_outlier) AS whisker_high,
       count(*) FILTER (is_outlier) AS n_outliers, 100 * n_outliers / n AS outlier_pct
FROM fenced GROUP BY unique_id, q1, q2, q3
"""

CATEGORY_TARGET_SUMMARY_SQL = f"""
WITH {unpivot_categorical_cte("deliveries", DELIVERY_CATEGORICAL_COLUMNS, "if(isfinite(trip_cost), trip_cost, NULL) AS cost")}
SELECT column_name, category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM deliveries) AS share,
       count(cost) AS n_cost, avg(cost) AS mean_cost, median(cost) AS median_cost, stddev_samp(cost) AS sd_cost
FROM texts GROUP BY column_name, category
"""

CORRELATION_MATRIX_SQL = f"""
WITH {ACCOUNT_CELLS},
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.x + 0 * b.x AS u, b.x + 0 * a.x AS v
    FROM cells a JOIN cells b USING (account_id)
)
SELECT column_a, column_b, count(u) AS n, if(min(u) < max(u) AND min(v) < max(v), corr(u, v), NULL) AS correlation
FROM pairs GROUP BY ALL
"""

TOP_CORRELATION_DENSITY_SQL = f"""
WITH {DELIVERY_CELLS},
pairs AS (
    SELECT column_name AS feature, x, trip_cost AS y FROM cells
    WHERE column_name <> 'trip_cost' AND x IS NOT NULL AND isfinite(trip_cost)
),
strongest AS (
    SELECT feature, corr(x, y) AS correlation, min(x) AS x_lo, max(x) AS x_hi, min(y) AS y_lo, max(y) AS y_hi,
           (row_number() OVER (ORDER BY abs(corr(x, y)) DESC, feature))::INT AS rank_no
    FROM pairs GROUP BY feature HAVING x_lo < x_hi AND y_lo < y_hi
)
SELECT feature, rank_no, correlation, least(floor(40 * (x - x_lo) / (x_hi - x_lo)), 39)::INT AS feature_bin,
       least(floor(40 * (y - y_lo) / (y_hi - y_lo)), 39)::INT AS cost_bin, count(*) AS n
FROM pairs JOIN strongest USING (feature) WHERE rank_no <= 3 GROUP BY ALL
"""

EXTREME_QUANTITIES_SQL = f"""
WITH {QUANTITIES}, sides AS (SELECT *, unnest(['high', 'low']) AS side FROM quantities)
SELECT unique_id, side,
       (row_number() OVER (PARTITION BY unique_id, side ORDER BY if(side = 'low', quantity, -quantity), line_id))::INT
           AS rank_no,
       line_id, quantity
FROM sides QUALIFY rank_no <= 5
"""

CATEGORY_FREQUENCIES_SQL = f"""
WITH {unpivot_categorical_cte("account_features", (*ACCOUNT_CATEGORICAL_COLUMNS, "next_tier"), "account_id")}
SELECT column_name, category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM account_features) AS share
FROM texts GROUP BY column_name, category
"""

COST_OUTLIER_TREATMENT_SQL = f"""
WITH costed AS (FROM deliveries WHERE isfinite(trip_cost)), {fenced("costed", "trip_cost", "vehicle")}
SELECT delivery_id, vehicle, trip_cost, is_outlier AS iqr_outlier,
       min(trip_cost) OVER w < max(trip_cost) OVER w
           AND abs(trip_cost - avg(trip_cost) OVER w) > 3 * stddev_samp(trip_cost) OVER w AS z_outlier,
       if(is_outlier, NULL, trip_cost) AS cost_removed, least(greatest(trip_cost, low), high) AS cost_clipped,
       if(is_outlier, q2, trip_cost) AS cost_replaced
FROM fenced WINDOW w AS (PARTITION BY vehicle)
"""
