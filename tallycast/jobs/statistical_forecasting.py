"""Jobs that fit a statistical forecasting model per series.

The holdout jobs forecast the last 14 rows of each business-day series from the preceding rows. If a
method cannot fit a series, it uses a seasonal naive forecast (repeating the last week) and sets `fallback`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.forecasting import methods
from tallycast.forecasting.auto import (
    AutoForecastModel,
    create_forecast_model,
    open_forecast_model,
)
from tallycast.forecasting.backtest import backtest, last_date, window_errors
from tallycast.forecasting.evaluation import pair_with_actuals
from tallycast.forecasting.frames import (
    DEFAULT_HORIZON,
    DEFAULT_WINDOWS,
    extend,
    hold_out_last,
    is_target,
)
from tallycast.forecasting.hierarchy import compare_grains
from tallycast.forecasting.importance import linear_importance
from tallycast.forecasting.methods.smoothing import ERRORS, SEASONS, TRENDS
from tallycast.forecasting.per_series import PerSeriesModel
from tallycast.functions.accuracy import measures
from tallycast.functions.dates import Frequency
from tallycast.functions.numeric import finite, indicator
from tallycast.functions.reshape import explode_entries
from tallycast.jobs.inputs import REGRESSORS, Inputs
from tallycast.learning.search import full_grid
from tallycast.operators.holidays import get_distinct_years
from tallycast.operators.panel import (
    PANEL_KEY,
    series_window,
    fill_regressors,
    fill_zero_until,
    sort_panel,
    to_panel,
    full_series_window,
)
from tallycast.plans.execution import (
    materialize,
    run_concurrently,
    repartition_for_compute,
    union_all,
)
from tallycast.sources.model_store import ModelStore
from tallycast.sources.storage import Location, RunFolder, output_root

BUSINESS = Frequency.BUSINESS
WEEK = BUSINESS.season_length
HOLDOUT_COLUMNS = (*PANEL_KEY, "y", "yhat", "fallback")
ORDER_GRID = {
    "p": (0, 1),
    "d": (0, 1),
    "q": (0, 1),
    "seasonal_p": (0, 1),
    "seasonal_q": (0, 1),
}
MIN_TUNING_ROWS = DEFAULT_WINDOWS * DEFAULT_HORIZON + 28


def _hold_out(panel: DataFrame) -> DataFrame:
    return hold_out_last(panel, BUSINESS, min_history=WEEK)


def _get_parameter(name: str) -> Column:
    return F.col("parameters")[name]


def ols_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with a per-series linear regression on trend, weekday and promotion."""
    features = {
        "trend": F.row_number().over(series_window()) - 1,
        **{
            f"weekday_{day}": indicator(F.weekday("ds") == day)
            for day in range(1, WEEK)
        },
        "promo": indicator(F.col("promo") == 1),
    }
    panel = Inputs(spark, data_dir).panel(BUSINESS).withColumns(features)
    frame = hold_out_last(panel, BUSINESS, min_history=2 * WEEK)
    return (
        methods.LeastSquares(WEEK, tuple(features))
        .forecast(frame)
        .select(*PANEL_KEY, "y", "yhat")
    )


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importance of trend, weekend, December, promotion and the weekly lag per daily series."""
    panel = Inputs(spark, data_dir).panel(Frequency.DAILY)
    return linear_importance(
        panel, Frequency.DAILY, {"promo": indicator(F.col("promo") == 1)}
    )


def sarimax_forecast(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Forecast the holdout with SARIMAX(1,1,1)(1,1,1) using price and promotion regressors, and save the `model`."""
    frame = _hold_out(
        fill_regressors(Inputs(spark, data_dir).panel(BUSINESS), REGRESSORS)
    )
    method = methods.Sarimax(WEEK, REGRESSORS)
    forecasts = materialize(method.forecast(frame))
    coefficients = forecasts.groupBy("unique_id").agg(
        F.first("parameters").alias("parameters")
    )
    PerSeriesModel(method, coefficients).save(
        RunFolder.create(spark, "sarimax_forecast", output_dir) / "model"
    )
    return forecasts.select(*HOLDOUT_COLUMNS)


def auto_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with a seasonal ARIMA selected per series; `model_order` is [p, d, q, P, D, Q]."""
    d, seasonal_d = (
        _get_parameter("differencing")[position].cast("int") for position in (0, 1)
    )
    p, q, seasonal_p, seasonal_q = (
        F.size(_get_parameter(name))
        for name in ("ar", "ma", "seasonal_ar", "seasonal_ma")
    )
    order = F.when(
        ~F.col("fallback"), F.array(p, d, q, seasonal_p, seasonal_d, seasonal_q)
    )
    forecasts = methods.AutoArima(WEEK).forecast(
        _hold_out(Inputs(spark, data_dir).panel(BUSINESS))
    )
    return forecasts.select(*HOLDOUT_COLUMNS, order.alias("model_order"))


def auto_ets_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with an ETS model selected per series, reported in `model_form` (e.g. 'A,Ad,N')."""
    form_indices = _get_parameter("form").cast("array<int>")
    components = [
        F.lit(list(names))[form_indices[i]]
        for i, names in enumerate([ERRORS, TRENDS, SEASONS])
    ]
    form = F.when(~F.col("fallback"), F.concat_ws(",", *components))
    forecasts = methods.AutoEts(WEEK).forecast(
        _hold_out(Inputs(spark, data_dir).panel(BUSINESS))
    )
    return forecasts.select(*HOLDOUT_COLUMNS, form.alias("model_form"))


def theta_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with the Theta method and report each series' smoothing parameter `alpha`."""
    forecasts = methods.Theta(WEEK).forecast(
        _hold_out(Inputs(spark, data_dir).panel(BUSINESS))
    )
    return forecasts.select(*HOLDOUT_COLUMNS, _get_parameter("alpha")[0].alias("alpha"))


def ces_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout with complex exponential smoothing and report the real and imaginary parts of `alpha`."""
    forecasts = methods.ComplexSmoothing(WEEK).forecast(
        _hold_out(Inputs(spark, data_dir).panel(BUSINESS))
    )
    alpha = _get_parameter("alpha")
    return forecasts.select(
        *HOLDOUT_COLUMNS, alpha[0].alias("alpha_real"), alpha[1].alias("alpha_imag")
    )


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout as a sum of trend, seasonality, autoregression, and price, promotion and holiday effects."""
    inputs = Inputs(spark, data_dir)
    holiday_columns = ("is_holiday", "day_before_holiday")
    frame = _hold_out(fill_regressors(inputs.panel(BUSINESS), REGRESSORS))
    with_holidays = inputs.calendar().with_day_flags(
        frame, get_distinct_years(inputs.demand_loads())
    )
    components = [
        F.col("components")[c].alias(c)
        for c in ("trend", "seasonal", "regressors", "autoregression")
    ]
    forecasts = methods.Additive(WEEK, REGRESSORS + holiday_columns).forecast(
        with_holidays
    )
    return forecasts.select(*PANEL_KEY, "y", "yhat", *components, "fallback")


def sarimax_order_tuning(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Grid-search 32 seasonal ARIMA orders for each series with at least 70 business days.

    Returns the backtest MAE of each order, with the selected order flagged as `is_best`.
    Also writes `search.json`, the refitted `model`, and the `best_orders` and `forecast` tables.
    """
    run = RunFolder.create(spark, "sarimax_order_tuning", output_dir)
    orders = full_grid(ORDER_GRID)
    candidates = [
        methods.Sarimax(
            WEEK,
            order=(o["p"], o["d"], o["q"]),
            seasonal_order=(o["seasonal_p"], 1, o["seasonal_q"]),
        )
        for o in orders
    ]
    panel = (
        Inputs(spark, data_dir)
        .panel(BUSINESS)
        .withColumn("n_rows", F.count("*").over(full_series_window()))
    )
    frame = materialize(
        extend(
            panel.filter(F.col("n_rows") >= MIN_TUNING_ROWS).select(*PANEL_KEY, "y"),
            BUSINESS,
        )
    )
    model = methods.BestOf(WEEK, candidates=tuple(candidates)).fit(frame)

    order_array = F.array(
        *[
            F.struct(*[F.lit(value).alias(name) for name, value in o.items()])
            for o in orders
        ]
    )
    mae_by_candidate = F.map_from_arrays(
        _get_parameter("tested").cast("array<int>"), _get_parameter("backtest_mae")
    )
    trials = model.parameters.select(
        "*", F.posexplode(order_array).alias("candidate_no", "order")
    ).select(
        "unique_id",
        "order.*",
        F.try_element_at(mae_by_candidate, F.col("candidate_no")).alias("mae"),
        (F.col("candidate_no") == _get_parameter("choice")[0]).alias("is_best"),
    )
    run.report("search", space=ORDER_GRID, seasonal_d=1, season_length=WEEK)
    model.save(run / "model")
    run.write_frames(
        best_orders=trials.filter("is_best"),
        forecast=model.predict(frame).select(*PANEL_KEY, "yhat"),
    )
    return trials


def _open_model_store(spark: SparkSession, output_dir: str | None) -> ModelStore:
    """Open a model store that persists across runs, so each run overwrites the previous model."""
    return ModelStore(
        (Location(spark, output_dir) if output_dir else output_root(spark)) / "models"
    )


def _union_forecast_and_evaluation(
    model: AutoForecastModel, forecast: DataFrame
) -> DataFrame:
    evaluation = model.evaluation.select(
        F.lit("evaluation").alias("phase"), *PANEL_KEY, "y", "yhat"
    )
    return evaluation.unionByName(
        forecast.withColumn("phase", F.lit("forecast")), allowMissingColumns=True
    )


def auto_forecast_single_series(
    spark: SparkSession,
    data_dir: str,
    *,
    unique_id: str = "flour_0000000",
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the next 14 days of one series with automatic model selection, and evaluate on its last 14 days.

    Also saves the model and writes the `evaluation_metrics` and `feature_importance` tables.
    """
    run = RunFolder.create(spark, "auto_forecast_single_series", output_dir)
    store = _open_model_store(spark, output_dir)
    history = Inputs(spark, data_dir).observations(unique_id)
    create_forecast_model(store, "single_series", history, time="ds", target="y")
    model = open_forecast_model(store, "single_series")
    run.write_frames(
        evaluation_metrics=model.evaluation_metrics(),
        feature_importance=model.feature_importance(),
    )
    return _union_forecast_and_evaluation(model, model.forecast()).drop("unique_id")


def auto_forecast_all_series(
    spark: SparkSession,
    data_dir: str,
    *,
    view: str = "demand_forecast",
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the next 14 days of all series with per-series model selection, and evaluate on their last 14 days.

    Registers the forecast as the temp view `view`. Also saves the model and writes the `evaluation_metrics` table.
    """
    run = RunFolder.create(spark, "auto_forecast_all_series", output_dir)
    store = _open_model_store(spark, output_dir)
    history = Inputs(spark, data_dir).observations()
    create_forecast_model(
        store, "all_series", history, series="unique_id", time="ds", target="y"
    )
    model = open_forecast_model(store, "all_series")
    forecast, _ = run_concurrently(
        spark,
        lambda: (run / "forecast").write_frame(model.forecast()),
        lambda: run.write_frames(evaluation_metrics=model.evaluation_metrics()),
    )
    forecast.createOrReplaceTempView(view)
    return _union_forecast_and_evaluation(model, forecast)


def auto_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' selected method, plus the one selected with the last 14 days held out and its errors."""
    return AutoForecastModel.fit(
        Inputs(spark, data_dir).observations(), "ds", "y", "unique_id"
    ).evaluation_metrics()


def _build_planned_regressor_frame(inputs: Inputs) -> DataFrame:
    """Extend each series by 14 business days of planned regressors, defaulting to the last price and no promotion."""
    plans = inputs.plans().select(
        *PANEL_KEY, *[finite(name).alias(f"planned_{name}") for name in REGRESSORS]
    )
    regressors = {
        name: F.when(is_target(), F.col(f"planned_{name}")).otherwise(F.col(name))
        for name in REGRESSORS
    }
    frame = (
        extend(inputs.panel(BUSINESS), BUSINESS)
        .join(plans, list(PANEL_KEY), "left")
        .withColumns(regressors)
    )
    return fill_regressors(
        repartition_for_compute(frame, "unique_id").fillna(0, "promo"), ["price"]
    )


def planned_regressor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 14 business days per series with auto ARIMA, using planned prices and promotions.

    If a day's plan is incomplete, `is_planned` is false and missing values default to the last price and no promotion.
    """
    inputs = Inputs(spark, data_dir)
    complete_plans = (
        inputs.plans()
        .select(*PANEL_KEY, *[finite(name).alias(name) for name in REGRESSORS])
        .dropna()
    )
    return (
        methods.AutoArima(WEEK, REGRESSORS)
        .forecast(_build_planned_regressor_frame(inputs))
        .select(*PANEL_KEY, "yhat", "fallback")
        .join(
            complete_plans.select(*PANEL_KEY, F.lit(True).alias("is_planned")),
            list(PANEL_KEY),
            "left",
        )
        .fillna(False, "is_planned")
    )


def out_of_time_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate auto ARIMA (with and without planned regressors) and the baseline against out-of-time actuals."""
    inputs = Inputs(spark, data_dir)
    frame = materialize(_build_planned_regressor_frame(inputs))
    forecasters = {
        "with_plans": methods.AutoArima(WEEK, REGRESSORS),
        "without_plans": methods.AutoArima(WEEK),
        "baseline": methods.SeasonalMedian(WEEK, n_seasons=1),
    }
    forecasts = union_all(
        method.forecast(frame).select(
            *PANEL_KEY, "yhat", "fallback", F.lit(name).alias("model_name")
        )
        for name, method in forecasters.items()
    )
    counts = F.count("*").alias("n"), F.count_if("fallback").alias("n_fallback")
    with_actuals = pair_with_actuals(forecasts, inputs.later_observations())
    return with_actuals.groupBy("model_name").agg(
        *counts, *measures("mae", "rmse", "mape", "bias")
    )


def monthly_ets_forecast(
    spark: SparkSession, data_dir: str, *, months: int = 6
) -> DataFrame:
    """Forecast monthly order quantity per article with ETS, starting after the feed's last complete month.

    A trailing partial month is excluded because it would look like a drop in demand.
    Months without orders are zero-filled.
    """
    freq = Frequency.MONTHLY
    inputs = Inputs(spark, data_dir)
    partial_month = F.trunc(F.date_add(F.max("ordered_at").cast("date"), 1), "month")
    last_full_month = (
        inputs.table("demand_lines").agg(F.add_months(partial_month, -1)).first()[0]
    )
    panel = to_panel(
        inputs.quantities("ordered_at"), "unique_id", "ordered_at", "quantity", freq
    )
    history = fill_zero_until(
        materialize(panel.filter(F.col("ds") <= F.lit(last_full_month))),
        last_full_month,
        freq,
    )
    forecasts = methods.AutoEts(freq.season_length).forecast(
        extend(history, freq, months)
    )
    return forecasts.select(*PANEL_KEY, "yhat", "fallback")


def statistical_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seven methods and the baseline over three 14-day windows; return pooled errors and their spread."""
    panel = materialize(Inputs(spark, data_dir).panel(BUSINESS).select(*PANEL_KEY, "y"))
    forecasters = {
        "auto_arima": methods.AutoArima(WEEK),
        "auto_ets": methods.AutoEts(WEEK),
        "ces": methods.ComplexSmoothing(WEEK),
        "sarima": methods.Sarimax(WEEK),
        "theta": methods.Theta(WEEK),
        "additive": methods.Additive(WEEK),
        "ols": methods.LeastSquares(WEEK, trend=True, seasonal=True),
        "seasonal_naive": methods.SeasonalMedian(WEEK, n_seasons=1),
    }
    return window_errors(backtest(panel, forecasters, last_date(panel), BUSINESS))


def category_forecast_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    by: str = "category",
    output_dir: str | None = None,
) -> DataFrame:
    """Compare direct, bottom-up and seasonal naive forecasts of each category's last 14 days of orders.

    Also writes `article_forecasts` and a `comparison` table of errors per category and overall (`is_pooled`).
    """
    inputs = Inputs(spark, data_dir)
    freq = Frequency.DAILY
    catalog = inputs.table("series_catalog")
    orders = to_panel(
        inputs.quantities("ordered_at"), "unique_id", "ordered_at", "quantity", freq
    )
    matched_orders = orders.join(catalog, "unique_id", "left_semi")
    categories, articles = compare_grains(
        matched_orders, catalog, by, methods.AutoEts(freq.season_length), freq
    )
    grains = {
        "baseline": F.col("baseline"),
        "direct": F.col("yhat_direct"),
        "summed": F.col("yhat_summed"),
    }
    comparison = (
        categories.select(by, "y", explode_entries(grains, "grain", "yhat"))
        .groupingSets([["grain", by], ["grain"]], "grain", by)
        .agg((F.grouping(by) == 1).alias("is_pooled"), *measures("mae", "rmse", "mape"))
    )
    run = RunFolder.create(spark, "category_forecast_comparison", output_dir)
    run.write_frames(article_forecasts=sort_panel(articles), comparison=comparison)
    return categories.withColumnRenamed("n_series", "n_articles")
