"""DuckDB reference queries for the jobs in `training_data` that produce exact results."""

from tallycast.jobs.inputs_sql import (
    ACCOUNT_NUMERIC_COLUMNS,
    ACCOUNT_CATEGORICAL_COLUMNS,
    DELIVERY_CATEGORICAL_COLUMNS,
    unpivot_numeric_cte,
    skewness,
    unpivot_categorical_cte,
)

ACCOUNT_CELLS = unpivot_numeric_cte(
    "account_features", ACCOUNT_NUMERIC_COLUMNS, "account_id, churned"
)

BOX_COX = "if(l = 0, ln(x), (pow(x, l) - 1) / l)"
YEO_JOHNSON = """CASE WHEN x >= 0 THEN if(l = 0, ln(1 + x), (pow(1 + x, l) - 1) / l)
                      ELSE if(l = 2, -ln(1 - x), -(pow(1 - x, 2 - l) - 1) / (2 - l)) END"""


def best_lambda_query(table: str, transform: str, jacobian_term: str) -> str:
    """Build a subquery that grid-searches 10,001 values for the maximum-likelihood lambda of column `x`.

    The subquery returns null if `x` has fewer than two distinct values.
    """
    return f"""(
    SELECT l FROM (SELECT x, unnest(range(-5000, 5001)) / 1000 AS l FROM {table})
    GROUP BY l HAVING min(x) < max(x) AND var_pop({transform}) > 0
    ORDER BY (l - 1) * sum({jacobian_term}) - count(*) / 2 * ln(var_pop({transform})) DESC LIMIT 1
)"""


CLASS_BALANCE_WEIGHTS_SQL = f"""
WITH {unpivot_categorical_cte("account_features", ("churned", "next_tier"), "account_id")}
SELECT column_name AS target_name, category AS class_label, count(*) AS n, n / sum(n) OVER w AS share,
       sum(n) OVER w / (count(*) OVER w * n) AS weight, max(n) OVER w / min(n) OVER w AS imbalance_ratio
FROM texts WHERE category IS NOT NULL GROUP BY column_name, category WINDOW w AS (PARTITION BY column_name)
"""

DERIVED_FEATURES_SQL = """
SELECT delivery_id, if(distance_km > 0, ln(distance_km), NULL) AS log_distance,
       if(trip_cost > 0, ln(trip_cost), NULL) AS log_cost, if(weight_kg >= 0, sqrt(weight_kg), NULL) AS sqrt_weight,
       if(isfinite(outside_temp) AND outside_temp >= 0, sqrt(outside_temp), NULL) AS sqrt_temp,
       weight_kg / nullif(stop_count, 0) AS kg_per_stop, weight_kg / nullif(distance_km, 0) AS kg_per_km
FROM deliveries WHERE isfinite(distance_km) AND isfinite(weight_kg) AND isfinite(trip_cost)
"""

FEATURE_MATRIX_SQL = f"""
WITH {ACCOUNT_CELLS}, {unpivot_categorical_cte("account_features", ACCOUNT_CATEGORICAL_COLUMNS, "account_id, churned")},
medians AS (SELECT column_name, median(x) AS middle FROM cells WHERE churned IN (0, 1) AND x IS NOT NULL GROUP BY ALL),
imputed AS (
    SELECT account_id, churned, column_name, coalesce(x, middle) AS x FROM cells JOIN medians USING (column_name)
),
scales AS (
    SELECT column_name, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM imputed WHERE churned IN (0, 1) GROUP BY ALL
),
seen AS (
    SELECT column_name, category, count(*) AS n FROM texts WHERE churned IN (0, 1) AND category NOTNULL GROUP BY ALL
),
modes AS (SELECT column_name, first(category ORDER BY n DESC, category) AS usual FROM seen GROUP BY ALL)
SELECT account_id, 'num__' || column_name AS feature, (x - centre) / scale AS feature_value
FROM imputed JOIN scales USING (column_name)
UNION ALL
SELECT account_id, 'cat__' || column_name || '_' || category, 1
FROM (SELECT account_id, column_name, coalesce(category, usual) AS category FROM texts JOIN modes USING (column_name))
JOIN seen USING (column_name, category)
"""

ORDINAL_ENCODE_SQL = f"""
WITH {unpivot_categorical_cte("deliveries", DELIVERY_CATEGORICAL_COLUMNS, "delivery_id, trip_cost")},
seen AS (
    SELECT column_name, category, count(*) AS n,
           row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM texts WHERE isfinite(trip_cost) AND category IS NOT NULL GROUP BY column_name, category
),
modes AS (SELECT column_name, first(category ORDER BY n DESC, category) AS usual FROM seen GROUP BY ALL),
imputed AS (
    SELECT delivery_id, column_name, coalesce(category, usual) AS category
    FROM texts LEFT JOIN modes USING (column_name)
)
SELECT delivery_id, coalesce(max(code) FILTER (column_name = 'vehicle'), -1) AS vehicle_no,
       coalesce(max(code) FILTER (column_name = 'depot'), -1) AS depot_no,
       coalesce(max(code) FILTER (column_name = 'route_code'), -1) AS route_no
FROM imputed LEFT JOIN seen USING (column_name, category) GROUP BY delivery_id
"""

TARGET_ENCODE_OUT_OF_FOLD_SQL = """
WITH folded AS (SELECT *, if(isfinite(trip_cost), (delivery_id % 5 + 5) % 5, NULL)::INT AS fold_no FROM deliveries),
totals AS (
    SELECT route_code, fold_no, count(*) AS n, sum(trip_cost) AS cost FROM folded WHERE fold_no IS NOT NULL GROUP BY ALL
),
evidence AS (
    SELECT *,
           (SELECT sum(cost) / sum(n) FROM totals t WHERE t.fold_no IS DISTINCT FROM f.fold_no) AS overall,
           (SELECT [coalesce(sum(cost), 0), coalesce(sum(n), 0)] FROM totals t
            WHERE t.fold_no IS DISTINCT FROM f.fold_no AND t.route_code IS NOT DISTINCT FROM f.route_code) AS route
    FROM folded f
)
SELECT delivery_id, fold_no, (route[1] + 10 * overall) / (route[2] + 10) AS route_encoded FROM evidence
"""

FEATURE_SELECTION_F_SCORE_SQL = f"""
WITH {ACCOUNT_CELLS},
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY column_name) AS overall, avg(x) OVER w AS own, min(x) OVER w AS lowest
    FROM cells WHERE churned IN (0, 1) WINDOW w AS (PARTITION BY column_name, churned)
),
scores AS (
    SELECT column_name AS feature, count(x) AS n,
           if(count(DISTINCT churned) FILTER (x IS NOT NULL) = 2 AND bool_or(x > lowest),
              sum((own - overall) ** 2) FILTER (x IS NOT NULL) / (sum((x - own) ** 2) / (n - 2)), NULL) AS f_score
    FROM centred GROUP BY column_name
)
SELECT *, if(f_score IS NULL, NULL, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INT AS rank_no,
       coalesce(rank_no <= 5, false) AS selected
FROM scores
"""

TARGET_TRANSFORM_COMPARE_SQL = f"""
WITH costs AS (SELECT trip_cost AS x FROM deliveries WHERE isfinite(trip_cost)),
positive AS (SELECT * FROM costs WHERE x > 0),
variants AS (
    SELECT 'none' AS transform_name, NULL::DOUBLE AS l, x AS t FROM costs
    UNION ALL SELECT 'log', NULL, ln(x) FROM positive
    UNION ALL SELECT 'box_cox', l, {BOX_COX}
    FROM (SELECT x, coalesce({best_lambda_query("positive", BOX_COX, "ln(x)")}, 1) AS l FROM positive)
    UNION ALL SELECT 'yeo_johnson', l, {YEO_JOHNSON}
    FROM (SELECT x, coalesce({best_lambda_query("costs", YEO_JOHNSON, "sign(x) * ln(1 + abs(x))")}, 1) AS l FROM costs)
),
shapes AS (
    SELECT transform_name, count(*) AS n, l AS lambda_value, {skewness("t")} AS skewness FROM variants GROUP BY ALL
)
SELECT *, transform_name = if(
    (SELECT abs(skewness) > 0.5 FROM shapes WHERE transform_name = 'none'),
    (SELECT first(transform_name ORDER BY abs(skewness), transform_name)
     FROM shapes WHERE n = (SELECT count(*) FROM costs)),
    'none'
) AS recommended
FROM shapes
"""

YEO_JOHNSON_TRANSFORM_SQL = f"""
WITH training AS (SELECT balance::DOUBLE AS x FROM account_features WHERE churned IN (0, 1) AND balance IS NOT NULL),
bent AS (
    SELECT account_id, l, {YEO_JOHNSON} AS t, if(churned IN (0, 1), t, NULL) AS learned
    FROM (
        SELECT *, balance::DOUBLE AS x, {best_lambda_query("training", YEO_JOHNSON, "sign(x) * ln(1 + abs(x))")} AS l
        FROM account_features
    )
)
SELECT account_id, l AS lambda_value, (t - avg(learned) OVER ()) / stddev_pop(learned) OVER () AS transformed FROM bent
"""
