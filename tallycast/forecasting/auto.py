"""Automatic forecasting: select and fit a method for each series in a single call."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.forecasting.frames import DEFAULT_HORIZON, extend, hold_out_last
from tallycast.forecasting.importance import linear_importance
from tallycast.forecasting.methods import (
    Additive,
    BestState,
    LastValue,
    SeasonalMedian,
    Theta,
)
from tallycast.forecasting.per_series import PerSeriesModel
from tallycast.functions.accuracy import measures
from tallycast.functions.dates import Frequency
from tallycast.operators.panel import PANEL_KEY, fill_forward, to_panel
from tallycast.plans.execution import materialize, repartition_for_compute
from tallycast.sources.model_store import ModelStore
from tallycast.sources.storage import Location
from tallycast.sources.tables import (
    ANY,
    NUMBER,
    TIME,
    load_query,
    load_table,
    require_columns,
)

CANDIDATES = (SeasonalMedian, Theta, Additive, LastValue)
MIN_EVALUATION_HISTORY = 28
DEFAULT_SERIES_ID = "series"
CURRENT_VERSION = "current"
STORED_TABLES = ("last_season", "evaluation", "importance")


def _selected_candidate_index() -> Column:
    return F.col("parameters")["choice"][0].cast("int")


@dataclass(frozen=True)
class AutoForecastModel:
    """The fitted model and final state of each series, with a holdout evaluation of selection and fitting.

    `evaluation` holds `y`, `yhat` and the selected method (`choice`) for the last periods of each series
    with enough history. Those periods are held out when selecting and fitting the evaluated method.
    Only the `last_season` of history is retained, to derive forecast dates and fallback forecasts, so
    model size does not grow with series length.
    """

    freq: Frequency
    fitted: PerSeriesModel
    last_season: DataFrame
    evaluation: DataFrame
    importance: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        time: str,
        target: str,
        series: str | None = None,
        freq: Frequency = Frequency.DAILY,
    ) -> AutoForecastModel:
        """Sum `target` by series and period, forward-fill gaps and fit. Without `series`, all rows form one series."""
        require_columns(
            df, {time: TIME, target: NUMBER} | ({series: ANY} if series else {})
        )
        keyed_df = df.withColumn(
            "_series", F.col(series) if series else F.lit(DEFAULT_SERIES_ID)
        )
        panel = materialize(
            fill_forward(to_panel(keyed_df, "_series", time, target, freq), freq).drop(
                "is_filled"
            )
        )
        # Repartition explicitly: the window shuffle below would be coalesced into too few tasks for model fitting.
        history = repartition_for_compute(panel, "unique_id")
        method = BestState(
            freq.season_length,
            candidates=tuple(factory(freq.season_length) for factory in CANDIDATES),
        )
        evaluation = method.forecast(
            hold_out_last(history, freq, min_history=MIN_EVALUATION_HISTORY)
        )
        frame = extend(history, freq, horizon=0)
        return cls(
            freq,
            method.fit(frame),
            frame.filter(F.col("step_no") > -freq.season_length).drop("step_no"),
            evaluation.select(
                *PANEL_KEY, "y", "yhat", _selected_candidate_index().alias("choice")
            ),
            linear_importance(history, freq),
        )

    def forecast(self, periods: int = DEFAULT_HORIZON) -> DataFrame:
        """`unique_id, ds, yhat` for the periods after each series' end."""
        return self.fitted.predict(extend(self.last_season, self.freq, periods)).select(
            *PANEL_KEY, "yhat"
        )

    def evaluation_metrics(self) -> DataFrame:
        """Return each series' current `method`, its `evaluated_method` and the holdout error metrics.

        The evaluation columns are null for series that are too short. The two methods differ when
        including the holdout periods changed the selection.
        """
        names = F.lit(
            [type(candidate).__name__ for candidate in self.fitted.method.candidates]
        )
        selected_df = self.fitted.parameters.select(
            "unique_id", names[_selected_candidate_index()].alias("method")
        )
        grouped_evaluation = self.evaluation.groupBy(
            "unique_id", names[F.col("choice")].alias("evaluated_method")
        )
        return selected_df.join(
            grouped_evaluation.agg(*measures("mae", "rmse", "mape", "bias")),
            "unique_id",
            "left",
        )

    def feature_importance(self) -> DataFrame:
        """Return `importance` per series and `feature`, from a linear model fitted on the full history."""
        return self.importance

    def save(self, location: Location) -> None:
        location.write_frames(**{name: getattr(self, name) for name in STORED_TABLES})
        self.fitted.save(location)
        (location / "frequency.json").write_json(self.freq.value)

    @classmethod
    def load(cls, location: Location) -> AutoForecastModel:
        freq = Frequency((location / "frequency.json").read_json())
        tables = {name: (location / name).read_frame() for name in STORED_TABLES}
        return cls(freq, PerSeriesModel.load(location), **tables)


def create_forecast_model(
    store: ModelStore,
    name: str,
    source: DataFrame | str,
    *,
    time: str,
    target: str,
    series: str | None = None,
    freq: Frequency = Frequency.DAILY,
) -> None:
    """Create or replace a named model from a DataFrame, a table name or a SELECT statement."""
    if isinstance(source, str):
        load = (
            load_query
            if re.match(r"\s*(select|with)\s", source, re.IGNORECASE)
            else load_table
        )
        source = load(store.root.spark, source)
    store.save(
        AutoForecastModel.fit(source, time, target, series, freq), name, CURRENT_VERSION
    )


def open_forecast_model(store: ModelStore, name: str) -> AutoForecastModel:
    """Load the latest model created under this name."""
    return AutoForecastModel.load(store.find(name, CURRENT_VERSION))
