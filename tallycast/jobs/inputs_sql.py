"""DuckDB common table expressions (CTEs) that mirror the views in `inputs`, shared by the reference queries."""

ORDER_LINES = "order_lines AS (SELECT DISTINCT * FROM demand_lines)"

QUANTITIES = f"""{ORDER_LINES},
quantities AS (SELECT * FROM order_lines WHERE unique_id IS NOT NULL AND isfinite(quantity))"""

OBSERVATIONS = """current_demand AS (
    SELECT * FROM daily_demand QUALIFY row_number() OVER (PARTITION BY unique_id, ds ORDER BY loaded_at DESC) = 1
),
observations AS (SELECT * FROM current_demand WHERE isfinite(y))"""


def forward_fill_cte(predicate: str = "true", last_weekday: int = 7) -> str:
    """Build the `panel` CTE by forward-filling the observations that match `predicate`.

    Covers Monday (1) to `last_weekday`. `age` is the row offset from the end of the series.
    """
    return f"""{OBSERVATIONS},
kept AS (SELECT * FROM observations WHERE {predicate} AND isodow(ds) <= {last_weekday}),
spine AS (
    SELECT unique_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM kept GROUP BY unique_id
),
panel AS (
    SELECT spine.unique_id, spine.ds, y, price, promo, spine.ds <> kept.ds AS is_filled,
           row_number() OVER (PARTITION BY spine.unique_id ORDER BY spine.ds DESC) - 1 AS age,
           count(*) OVER (PARTITION BY spine.unique_id) AS n_rows
    FROM spine ASOF JOIN kept ON spine.unique_id = kept.unique_id AND spine.ds >= kept.ds
    WHERE isodow(spine.ds) <= {last_weekday}
)"""


DAILY_PANEL = forward_fill_cte()
BUSINESS_PANEL = forward_fill_cte(last_weekday=5)


def fenced(source: str, value: str, partition_by: str) -> str:
    """Build the `fenced` CTE, which adds per-group quartiles, IQR fences and `is_outlier` to the source rows."""
    return f"""fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
           coalesce({value} < low OR {value} > high, false) AS is_outlier
    FROM (
        SELECT *, quantile_cont({value}, 0.25) OVER w AS q1, quantile_cont({value}, 0.5) OVER w AS q2,
               quantile_cont({value}, 0.75) OVER w AS q3
        FROM {source} WINDOW w AS (PARTITION BY {partition_by})
    )
)"""


def skewness(value: str) -> str:
    """Build a bias-corrected skewness expression: null for fewer than three values, 0 if all are equal."""
    return f"CASE WHEN count({value}) < 3 THEN NULL WHEN min({value}) = max({value}) THEN 0 ELSE skewness({value}) END"


def unpivot_numeric_cte(table: str, columns: tuple[str, ...], id_columns: str) -> str:
    """Build the `cells` CTE, which unpivots numeric columns to `column_name, x` rows and nulls non-finite values."""
    selects = [
        f"SELECT {id_columns}, '{name}' AS column_name, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS x "
        f"FROM {table}"
        for name in columns
    ]
    return f"cells AS ({' UNION ALL '.join(selects)})"


def unpivot_categorical_cte(
    table: str, columns: tuple[str, ...], id_columns: str
) -> str:
    """Build the `texts` CTE, which unpivots categorical columns to `column_name, category` rows."""
    selects = [
        f"SELECT {id_columns}, '{name}' AS column_name, {name}::VARCHAR AS category FROM {table}"
        for name in columns
    ]
    return f"texts AS ({' UNION ALL '.join(selects)})"


ACCOUNT_NUMERIC_COLUMNS = (
    "tenure_months",
    "orders_90d",
    "avg_basket",
    "idle_days",
    "complaint_rate",
    "balance",
    "contact_hour",
    "vat_rate",
)
ACCOUNT_CATEGORICAL_COLUMNS = ("segment", "payment_terms", "sales_area")
DELIVERY_NUMERIC_COLUMNS = (
    "distance_km",
    "weight_kg",
    "volume_m3",
    "stop_count",
    "outside_temp",
    "toll_rate",
)
DELIVERY_CATEGORICAL_COLUMNS = ("vehicle", "depot", "route_code")

# Easter is computed with Gauss's algorithm, using constants valid from 1900 to 2099.
HOLIDAYS = """easters AS (
    SELECT year_no, (19 * (year_no % 19) + 24) % 30 AS moon,
           (2 * (year_no % 4) + 4 * (year_no % 7) + 6 * moon + 5) % 7 AS to_sunday,
           make_date(year_no, 3, 22) + (moon + to_sunday - if(moon >= 28 AND to_sunday = 6, 7, 0))::INT AS easter
    FROM generate_series(2000, 2060) years(year_no)
),
holidays AS (
    SELECT DISTINCT unique_id, holiday_name,
           coalesce(easter + easter_offset, try(make_date(year_no, month_no, day_no))) AS ds
    FROM series_catalog c
    JOIN holiday_rules r ON r.country = c.country AND (r.province IS NULL OR r.province = c.province), easters
)"""

WORKING_DAYS = """month_days AS (
    SELECT unique_id, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS ds
    FROM (SELECT DISTINCT unique_id, date_trunc('month', ds)::DATE AS month FROM days)
),
month_edges AS (
    SELECT unique_id, date_trunc('month', ds) AS month, min(ds) AS first_day, max(ds) AS final_day
    FROM month_days ANTI JOIN holidays USING (unique_id, ds) WHERE isodow(ds) <= 5 GROUP BY ALL
)"""

FORECAST_PAIRS = f"""{OBSERVATIONS},
forecasts AS (
    SELECT * FROM forecast_log
    QUALIFY row_number() OVER (PARTITION BY unique_id, ds, model_name ORDER BY created_at DESC) = 1 AND isfinite(yhat)
),
pairs AS (SELECT forecasts.*, y, y - yhat AS miss FROM forecasts JOIN observations USING (unique_id, ds))"""

ERROR_MEASURES = "avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(100 * abs(miss / nullif(y, 0))) AS mape"
