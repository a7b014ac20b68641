"""DuckDB reference queries for the jobs in `ingestion`."""

from tallycast.jobs.inputs_sql import QUANTITIES, forward_fill_cte

DAILY_TABLE_BUILD_SQL = f"""
WITH {QUANTITIES},
sales AS (
    SELECT unique_id, ordered_at::DATE AS ds, greatest(round(sum(quantity::DECIMAL(30, 9)), 1), 0) AS y
    FROM quantities JOIN series_catalog USING (unique_id) WHERE ordered_at IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT unique_id, unnest((SELECT generate_series(min(ds), max(ds), INTERVAL 1 DAY) FROM sales))::DATE AS ds
    FROM series_catalog
)
SELECT unique_id, count(*) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds,
       floor(sum(coalesce(y, 0) * 10) / count(*) + 0.5) / 10 AS mean_y, round(stddev_samp(coalesce(y, 0)), 1) AS sd_y
FROM grid LEFT JOIN sales USING (unique_id, ds) GROUP BY unique_id
"""

TIMESERIES_LOAD_CLEAN_SQL = f"""
WITH {forward_fill_cte("y > 0", last_weekday=5)}
SELECT unique_id, ds, y, price, promo, is_filled FROM panel
"""

CSV_UPLOAD_INGEST_SQL = r"""
WITH split AS (
    SELECT file_id, regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS parts, raw_line
    FROM demand_uploads WHERE line_no <> 1 AND NOT regexp_matches(raw_line, '[\r\n]')
),
records AS (
    SELECT file_id, [trim(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), ' ') FOR part IN parts] AS field
    FROM split WHERE len(parts) = 3 AND array_to_string(parts, ',') = raw_line
)
SELECT file_id, field[1] AS unique_id, try_cast(field[2] AS DATE) AS ds, try_cast(field[3] AS DOUBLE) AS y
FROM records
WHERE field[1] <> '' AND regexp_full_match(field[2], '\d{4}-\d\d-\d\d') AND year(ds) > 0
  AND regexp_full_match(field[3], '(-?\d+(\.\d+)?)?')
"""

MONTHLY_PANEL_ROLLUP_SQL = f"""
WITH {QUANTITIES},
dated AS (SELECT *, date_trunc('month', ordered_at)::DATE AS ds FROM quantities WHERE ordered_at IS NOT NULL),
grid AS (
    SELECT unique_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds
    FROM dated GROUP BY unique_id
)
SELECT unique_id, ds, coalesce(sum(quantity), 0) AS y, count(line_id) AS n_lines,
       count(DISTINCT account_id) AS n_accounts
FROM grid LEFT JOIN dated USING (unique_id, ds) GROUP BY ALL
"""
