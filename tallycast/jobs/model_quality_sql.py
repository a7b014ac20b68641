"""DuckDB reference queries for the jobs in `model_quality`."""

from tallycast.jobs.inputs_sql import skewness

QUOTES = """quotes AS (
    SELECT model_name, trip_cost AS y, predicted_cost AS x, trip_cost - predicted_cost AS miss
    FROM cost_quotes JOIN deliveries USING (delivery_id)
    QUALIFY row_number() OVER (PARTITION BY delivery_id, model_name ORDER BY quoted_at DESC) = 1 AND isfinite(miss)
)"""

SCORES = """scores AS (
    SELECT * FROM account_scores JOIN account_features USING (account_id)
    QUALIFY row_number() OVER (PARTITION BY account_id, model_name ORDER BY scored_at DESC) = 1
)"""

TIERS = f"""{SCORES},
tiers AS (
    SELECT model_name, next_tier AS truth, predicted_tier AS guess FROM scores WHERE truth NOTNULL AND guess NOTNULL
),
classes AS (SELECT DISTINCT model_name, unnest([truth, guess]) AS tier FROM tiers)"""

CURVES = f"""{SCORES},
ranked AS (SELECT * FROM scores WHERE isfinite(churn_score) AND churned IN (0, 1)),
curves AS (
    SELECT model_name, churned, churn_score AS threshold,
           (sum(churned) OVER above)::BIGINT AS tp, (sum(1 - churned) OVER above)::BIGINT AS fp,
           tp / nullif(sum(churned) OVER whole, 0) AS tpr, fp / nullif(sum(1 - churned) OVER whole, 0) AS fpr,
           tp / (tp + fp) AS precision_value
    FROM ranked WINDOW whole AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY churn_score DESC)
)"""

CONSTANT_BASELINES_SQL = """
WITH labelled AS (
    SELECT 'most_frequent' AS strategy, (account_id % 5 + 5) % 5 AS own_fold, churned::DOUBLE AS y
    FROM account_features WHERE churned IN (0, 1)
    UNION ALL
    SELECT unnest(['mean', 'median']), (delivery_id % 5 + 5) % 5, trip_cost FROM deliveries WHERE isfinite(trip_cost)
),
constants AS (
    SELECT strategy, fold_no,
           CASE strategy WHEN 'mean' THEN avg(y) WHEN 'median' THEN median(y) ELSE (avg(y) > 0.5)::DOUBLE END AS guess
    FROM (SELECT *, unnest(range(5))::INT AS fold_no FROM labelled) WHERE fold_no <> own_fold GROUP BY strategy, fold_no
),
scores AS (
    SELECT strategy, fold_no, count(*) AS n, guess AS prediction, avg((y = guess)::INT) AS accuracy,
           2 * accuracy * accuracy / (1 + accuracy) AS f1_weighted, avg(abs(y - guess)) AS mae,
           sqrt(avg((y - guess) ** 2)) AS rmse, if(min(y) < max(y), 1 - rmse * rmse / var_pop(y), NULL) AS r2
    FROM constants JOIN labelled USING (strategy) WHERE fold_no = own_fold GROUP BY strategy, fold_no, guess
)
SELECT strategy, fold_no, metric, n, prediction, metric_value
FROM scores UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (accuracy, f1_weighted, mae, rmse, r2))
WHERE (strategy = 'most_frequent') = (metric IN ('accuracy', 'f1_weighted'))
"""

REGRESSION_METRICS_SQL = f"""
WITH {QUOTES}
SELECT model_name, count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(100 * abs(miss / nullif(y, 0))) AS mape, count(*) FILTER (y = 0) AS n_zero,
       if(min(y) < max(y), 1 - sum(miss * miss) / sum((y - centre) ** 2), NULL) AS r2,
       if(n > 9, 1 - (1 - r2) * (n - 1) / (n - 9), NULL) AS adjusted_r2, avg(abs(y - centre)) AS baseline_mae,
       if(min(y) < max(y), 100 * (baseline_mae - mae) / baseline_mae, NULL) AS lift_pct
FROM (SELECT *, avg(y) OVER (PARTITION BY model_name) AS centre FROM quotes) GROUP BY model_name
"""

RESIDUAL_DIAGNOSTICS_SQL = f"""
WITH {QUOTES}
SELECT model_name, count(*) AS n, avg(miss) AS mean_residual, stddev_samp(miss) AS sd_residual,
       {skewness("miss")} AS skewness,
       if(min(x) < max(x) AND min(abs(miss)) < max(abs(miss)), n * corr(miss * miss, x) ** 2, NULL) AS variance_stat,
       coalesce(variance_stat > 3.841, false) AS uneven_variance
FROM quotes GROUP BY model_name
"""

RESIDUALS_BY_FITTED_SQL = f"""
WITH {QUOTES}, ranges AS (SELECT model_name, min(x) AS lo, max(x) AS hi FROM quotes GROUP BY model_name)
SELECT model_name, if(x = hi, 39, least(floor(40 * (x - lo) / (hi - lo)), 39))::INT AS bin_no, count(*) AS n,
       avg(x) AS mean_predicted, avg(y) AS mean_cost, avg(miss) AS mean_residual, stddev_samp(miss) AS sd_residual
FROM quotes JOIN ranges USING (model_name) GROUP BY ALL
"""

TIER_CONFUSION_COUNTS_SQL = f"""
WITH {TIERS}
SELECT a.model_name, a.tier AS actual_tier, p.tier AS predicted_tier, count(truth) AS n
FROM classes a JOIN classes p ON p.model_name = a.model_name
LEFT JOIN tiers t ON t.model_name = a.model_name AND truth = a.tier AND guess = p.tier GROUP BY ALL
"""

TIER_PRECISION_RECALL_REPORT_SQL = f"""
WITH {TIERS},
per_class AS (
    SELECT model_name, tier, count(*) FILTER (truth = tier) AS n_true, count(*) FILTER (guess = tier) AS n_guessed,
           count(*) FILTER (truth = tier AND guess = tier) AS hits, if(hits = 0, 0, hits / n_guessed) AS p,
           if(hits = 0, 0, hits / n_true) AS r, if(hits = 0, 0, 2 * p * r / (p + r)) AS f,
           avg((truth = guess)::INT) AS accuracy
    FROM classes JOIN tiers USING (model_name) GROUP BY model_name, tier
)
SELECT model_name, 'class' AS row_kind, tier AS class_label, n_true AS support,
       p AS precision_value, r AS recall_value, f AS f1_value, accuracy
FROM per_class
UNION ALL
SELECT model_name, 'macro', '', sum(n_true)::BIGINT, avg(p), avg(r), avg(f), max(accuracy) FROM per_class GROUP BY ALL
UNION ALL
SELECT model_name, 'weighted', '', sum(n_true)::BIGINT,
       weighted_avg(p, n_true), weighted_avg(r, n_true), weighted_avg(f, n_true), max(accuracy)
FROM per_class GROUP BY ALL
"""

ROC_PR_CURVES_SQL = f"WITH {CURVES} SELECT DISTINCT * EXCLUDE (churned) FROM curves"

AUC_SUMMARY_SQL = f"""
WITH {CURVES},
midranks AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY threshold)
              + (count(*) OVER (PARTITION BY model_name, threshold) - 1) / 2 AS midrank
    FROM curves
)
SELECT model_name, count(*) AS n, count(*) FILTER (churned = 1) AS n_positive, n_positive / n AS positive_share,
       (sum(midrank * churned) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n - n_positive), 0)
           AS roc_auc,
       avg(precision_value) FILTER (churned = 1) AS pr_auc
FROM midranks GROUP BY model_name
"""
