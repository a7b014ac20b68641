"""Fit a separate statistical model to each series in one grouped Spark job.

Spark cleans, splits and distributes the series. A method only implements the computation for a single
series, whose length is bounded by its date range, and never receives the `y` of a target row. Tasks
process series in batches, so a method can vectorize its recursion over time across many series.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from importlib import import_module
from itertools import compress, islice
from typing import Any, ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.operators.panel import series_window
from tallycast.plans.execution import materialize, repartition_for_compute
from tallycast.sources.storage import Location

Parameters = dict[str, np.ndarray]
Components = dict[str, np.ndarray]

SERIES_PER_BATCH = 256
PARAMETER_SCHEMA = "unique_id string, parameters map<string, array<double>>"
FORECAST_SCHEMA = f"{PARAMETER_SCHEMA}, ds date, y double, yhat double, fallback boolean, components map<string, double>"


@dataclass(frozen=True)
class Series:
    """A single time series. `y` covers the history; `days` (since the epoch) and `regressors` also cover targets."""

    y: np.ndarray
    days: np.ndarray
    regressors: np.ndarray

    @property
    def horizon(self) -> int:
        return len(self.days) - len(self.y)

    def as_of(self, n_rows: int, horizon: int) -> Series:
        """Return the series truncated to `n_rows` history rows followed by `horizon` target rows."""
        return Series(
            self.y[:n_rows],
            self.days[: n_rows + horizon],
            self.regressors[: n_rows + horizon],
        )

    def future(self) -> Series:
        """Return only the target rows, with an empty history."""
        return Series(
            self.y[:0], self.days[len(self.y) :], self.regressors[len(self.y) :]
        )

    def last_season_repeated(self, season_length: int) -> np.ndarray:
        """Return the seasonal naive forecast, or repeat the last value if the history is shorter than a season."""
        return np.resize(
            self.y[-season_length:] if len(self.y) >= season_length else self.y[-1],
            self.horizon,
        )


@dataclass(frozen=True)
class SeriesMethod(ABC):
    """A forecasting method fitted to each series independently. `regressors` must not contain nulls."""

    series_per_batch: ClassVar[int] = SERIES_PER_BATCH

    season_length: int = 5
    regressors: tuple[str, ...] = ()

    @abstractmethod
    def estimate(self, series: Series) -> Parameters | None:
        """Estimate parameters from the history, or return None if the series cannot be fitted."""

    @abstractmethod
    def extrapolate(self, parameters: Parameters, series: Series) -> Components:
        """Return the forecast's additive components by name, each of length `series.horizon`."""

    def estimate_batch(self, batch: Sequence[Series]) -> list[Parameters | None]:
        """Run `estimate` on each series. Each result must be independent of the other series in the batch."""
        return list(map(self.estimate, batch))

    def extrapolate_batch(
        self, fits: Sequence[Parameters], batch: Sequence[Series]
    ) -> list[Components]:
        """Run `extrapolate` on each series."""
        return list(map(self.extrapolate, fits, batch))

    def try_estimate(self, series: Series) -> Parameters | None:
        """Run `estimate`, returning None on numerical failure so that one bad series cannot fail the job."""
        try:
            with np.errstate(all="ignore"):
                parameters = self.estimate(series) if len(series.y) else None
        except np.linalg.LinAlgError:
            return None
        return parameters if _all_finite(parameters) else None

    def try_extrapolate(
        self, parameters: Parameters | None, series: Series
    ) -> Components:
        """Run `extrapolate`, returning an empty dict if parameters are missing or the forecast is not finite."""
        with np.errstate(all="ignore"):
            components = self.extrapolate(parameters, series) if parameters else {}
        return components if _all_finite(components) else {}

    def try_estimate_batch(self, batch: Sequence[Series]) -> list[Parameters | None]:
        """Batch version of `try_estimate`. Falls back to fitting each series individually on `LinAlgError`."""
        has_history = [len(series.y) > 0 for series in batch]
        try:
            with np.errstate(all="ignore"):
                fits = self.estimate_batch(list(compress(batch, has_history)))
        except np.linalg.LinAlgError:
            return list(map(self.try_estimate, batch))
        return [
            parameters if _all_finite(parameters) else None
            for parameters in _scatter_by_mask(fits, has_history)
        ]

    def try_extrapolate_batch(
        self, fits: Sequence[Parameters | None], batch: Sequence[Series]
    ) -> list[Components]:
        """Batch version of `try_extrapolate`."""
        with np.errstate(all="ignore"):
            forecasts = self.extrapolate_batch(
                list(filter(None, fits)), list(compress(batch, fits))
            )
        return [
            components if _all_finite(components) else {}
            for components in _scatter_by_mask(forecasts, fits)
        ]

    def to_json(self) -> dict:
        return {
            "method": f"{type(self).__module__}.{type(self).__name__}",
            **asdict(self),
        }

    @staticmethod
    def from_json(config: dict) -> SeriesMethod:
        def deserialize(value: Any) -> Any:
            if isinstance(value, dict):
                return SeriesMethod.from_json(value)
            return tuple(map(deserialize, value)) if isinstance(value, list) else value

        kwargs = {name: deserialize(value) for name, value in config.items()}
        module, _, name = kwargs.pop("method").rpartition(".")
        method_cls = getattr(
            import_module(module or "tallycast.forecasting.methods"), name
        )
        if not issubclass(method_cls, SeriesMethod):
            raise TypeError(f"{name} is not a forecasting method.")
        return method_cls(**kwargs)

    def fit(self, frame: DataFrame) -> PerSeriesModel:
        """Fit every series. The model's parameter table has null parameters for series that cannot be fitted."""

        def fit_batch(tables: list[pa.Table]) -> pa.Table:
            fits = self.try_estimate_batch(
                [_to_series(table, self) for table in tables]
            )
            ids = pa.concat_tables(table[:1] for table in tables)["unique_id"]
            return pa.table(
                {"unique_id": ids, "parameters": _build_parameter_column(fits)}
            )

        parameters_df = _map_batches(
            _select_series_columns(frame, self), self, fit_batch, PARAMETER_SCHEMA
        )
        return PerSeriesModel(self, materialize(parameters_df))

    def forecast(self, frame: DataFrame) -> DataFrame:
        """Fit and predict in a single pass. Equivalent to `fit` followed by `PerSeriesModel.predict`."""

        def forecast_batch(tables: list[pa.Table]) -> pa.Table:
            batch = [_to_series(table, self) for table in tables]
            has_targets = [series.horizon > 0 for series in batch]
            fits = self.try_estimate_batch(list(compress(batch, has_targets)))
            return _build_forecast_table(
                self, tables, batch, _scatter_by_mask(fits, has_targets)
            )

        return _map_batches(
            _select_series_columns(frame, self), self, forecast_batch, FORECAST_SCHEMA
        )


@dataclass(frozen=True)
class StateMethod(SeriesMethod):
    """A method that forecasts from a small state whose size is independent of the history length."""

    @abstractmethod
    def final_state(self, parameters: Parameters, series: Series) -> Parameters:
        """Return the state at the end of the history. Its keys must not collide with those of `parameters`."""

    @abstractmethod
    def project(self, state: Parameters, future: Series) -> Components:
        """Return the forecast components from the merged parameters and final state."""

    def extrapolate(self, parameters: Parameters, series: Series) -> Components:
        return self.project(
            parameters | self.final_state(parameters, series), series.future()
        )


@dataclass(frozen=True)
class PerSeriesModel:
    """A forecasting method and its fitted `unique_id, parameters` table."""

    method: SeriesMethod
    parameters: DataFrame

    def predict(self, frame: DataFrame) -> DataFrame:
        """Return `FORECAST_SCHEMA` rows for the targets of every series with history.

        The history may have grown since fitting, but must still start on the same date.
        Series without usable parameters get a seasonal naive forecast and are flagged as `fallback`.
        """
        method = self.method

        def predict_batch(tables: list[pa.Table]) -> pa.Table:
            data_tables, batch, fits = [], [], []
            for table in tables:
                parameter_rows = table["_stored"].drop_null()
                entries = (
                    parameter_rows[0]["parameters"].as_py()
                    if len(parameter_rows)
                    else None
                )
                data_tables.append(
                    table.drop_columns("_stored").filter(table["_stored"].is_null())
                )
                batch.append(series := _to_series(data_tables[-1], method))
                can_predict = entries and len(series.y) and series.horizon
                fits.append(
                    {name: np.array(values) for name, values in entries}
                    if can_predict
                    else None
                )
            return _build_forecast_table(method, data_tables, batch, fits)

        # Union the parameters in as an extra row per series to avoid a separate UDF call for each series.
        parameters_df = self.parameters.select(
            "unique_id", F.struct("parameters").alias("_stored")
        )
        input_df = _select_series_columns(frame, method).unionByName(
            parameters_df, allowMissingColumns=True
        )
        return _map_batches(input_df, method, predict_batch, FORECAST_SCHEMA)

    def save(self, location: Location) -> None:
        location.write_frames(parameters=self.parameters)
        (location / "method.json").write_json(self.method.to_json())

    @classmethod
    def load(cls, location: Location) -> PerSeriesModel:
        method = SeriesMethod.from_json((location / "method.json").read_json())
        return cls(method, (location / "parameters").read_frame())


def _all_finite(arrays: dict[str, np.ndarray] | None) -> bool:
    return bool(arrays) and all(np.isfinite(values).all() for values in arrays.values())


def _scatter_by_mask(results: Sequence[Any], mask: Sequence[Any]) -> list[Any]:
    """Place `results` at the positions where `mask` is truthy, with None elsewhere."""
    result_iter = iter(results)
    return [next(result_iter) if is_present else None for is_present in mask]


def _select_series_columns(frame: DataFrame, method: SeriesMethod) -> DataFrame:
    return frame.select("unique_id", "ds", "y", "step_no", *method.regressors)


def _split_by_series(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per series, splitting the record batches before each row flagged `_is_first`."""
    buffer = []
    for record_batch in record_batches:
        offset = 0
        for series_start in np.flatnonzero(
            record_batch["_is_first"].to_numpy(zero_copy_only=False)
        ).tolist():
            if buffer or series_start:
                yield pa.Table.from_batches(
                    [*buffer, record_batch[offset:series_start]]
                )
            buffer, offset = [], series_start
        if record_batch.num_rows:
            buffer.append(record_batch[offset:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _map_batches(
    df: DataFrame,
    method: SeriesMethod,
    process_batch: Callable[[list[pa.Table]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `process_batch` to up to `method.series_per_batch` complete series at a time, each sorted by date."""

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        series_tables = _split_by_series(record_batches)
        while tables := list(islice(series_tables, method.series_per_batch)):
            yield from process_batch(tables).combine_chunks().to_batches()

    flagged_df = repartition_for_compute(df, "unique_id").withColumn(
        "_is_first", F.row_number().over(series_window()) == 1
    )
    return flagged_df.mapInArrow(process_partition, schema)


def _to_series(table: pa.Table, method: SeriesMethod) -> Series:
    n_history = np.count_nonzero(table["step_no"].to_numpy() <= 0)
    regressors = np.array([table[name].to_numpy() for name in method.regressors], float)
    days = table["ds"].cast(pa.int32()).to_numpy()
    return Series(
        table["y"][:n_history].to_numpy(),
        days,
        regressors.reshape(len(method.regressors), len(days)).T,
    )


def _build_parameter_column(fits: Sequence[Parameters | None]) -> pa.Array:
    entries = [
        fit and [(name, np.asarray(values, float)) for name, values in fit.items()]
        for fit in fits
    ]
    return pa.array(entries, pa.map_(pa.string(), pa.list_(pa.float64())))


def _build_forecast_table(
    method: SeriesMethod,
    tables: Sequence[pa.Table],
    batch: Sequence[Series],
    fits: Sequence[Parameters | None],
) -> pa.Table:
    """Build a `FORECAST_SCHEMA` table for the target rows of every series with history."""
    forecasts = method.try_extrapolate_batch(fits, batch)
    targets = [tables[0][:0]]
    series_indices = []
    yhat = []
    component_rows = []
    for series_idx, (table, series, components) in enumerate(
        zip(tables, batch, forecasts)
    ):
        if len(series.y) and series.horizon:
            targets.append(table[len(series.y) :])
            series_indices += [series_idx] * series.horizon
            predictions = sum(components.values(), np.zeros(series.horizon))
            yhat += (
                predictions
                if components
                else series.last_season_repeated(method.season_length)
            ).tolist()
            component_rows += [
                [(name, values[step]) for name, values in components.items()]
                for step in range(series.horizon)
            ]
    valid_fits = [
        fit if components else None for fit, components in zip(fits, forecasts)
    ]
    table = pa.concat_tables(targets)
    parameters = _build_parameter_column(valid_fits).take(
        pa.array(series_indices, pa.int64())
    )
    return pa.table(
        {
            "unique_id": table["unique_id"],
            "parameters": parameters,
            "ds": table["ds"],
            "y": table["y"],
            "yhat": pa.array(yhat, pa.float64()),
            "fallback": parameters.is_null(),
            "components": pa.array(component_rows, pa.map_(pa.string(), pa.float64())),
        }
    )
