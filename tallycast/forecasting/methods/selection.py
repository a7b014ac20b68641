"""Per-series model selection by backtest error on recent history."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallycast.forecasting.frames import DEFAULT_HORIZON, DEFAULT_WINDOWS
from tallycast.forecasting.methods.estimation import batch_indices_by_key
from tallycast.forecasting.per_series import (
    Components,
    Parameters,
    Series,
    SeriesMethod,
    StateMethod,
)


@dataclass(frozen=True)
class BestOf(SeriesMethod):
    """Backtests every candidate over expanding windows and refits the best on the full history.

    All candidates for a series run in the same task, so the data is shuffled once regardless of the
    number of candidates. Windows with less than one season of training data are skipped. Ties go to
    the earlier candidate, including when a series has no backtest windows.

    The fitted parameters include the selected candidate's parameters, its index (`choice`), and the
    `backtest_mae` of the candidates whose indices are in `tested`.
    """

    candidates: tuple[SeriesMethod, ...] = ()
    horizon: int = DEFAULT_HORIZON
    n_windows: int = DEFAULT_WINDOWS

    def _backtest_maes(self, batch: Sequence[Series]) -> np.ndarray:
        """Return MAEs indexed by [series, candidate]; infinite if there are no windows or the candidate fails any."""
        series_indices, windows, actuals = [], [], []
        for series_idx, series in enumerate(batch):
            cutoffs = len(series.y) - self.horizon * np.arange(1, self.n_windows + 1)
            for cutoff in cutoffs[cutoffs >= self.season_length]:
                series_indices.append(series_idx)
                windows.append(series.as_of(cutoff, self.horizon))
                actuals.append(series.y[cutoff : cutoff + self.horizon])
        maes = np.full((len(batch), len(self.candidates)), np.inf)
        tested_series, offsets, counts = np.unique(
            series_indices, return_index=True, return_counts=True
        )
        for candidate_idx, candidate in enumerate(self.candidates if windows else ()):
            forecasts = candidate.try_extrapolate_batch(
                candidate.try_estimate_batch(windows), windows
            )
            errors = np.array(actuals, float)
            for error, components in zip(errors, forecasts):
                error -= sum(components.values()) if components else np.inf
            for series_idx, offset, count in zip(tested_series, offsets, counts):
                maes[series_idx, candidate_idx] = np.abs(
                    errors[offset : offset + count]
                ).mean()
        return maes

    def estimate_batch(self, batch: Sequence[Series]) -> list[Parameters | None]:
        maes = self._backtest_maes(batch)
        fits: list[Parameters | None] = [None] * len(batch)
        for choices in np.argsort(maes, axis=1, kind="stable").T.tolist():
            unfitted = [
                (choice, idx) for idx, choice in enumerate(choices) if not fits[idx]
            ]
            for choice, series_indices in batch_indices_by_key(unfitted, len(batch)):
                refits = self.candidates[choice].try_estimate_batch(
                    [batch[idx] for idx in series_indices]
                )
                for idx, parameters in zip(series_indices, refits):
                    tested = np.flatnonzero(np.isfinite(maes[idx]))
                    selection_info = {
                        "choice": np.array([choice]),
                        "tested": tested,
                        "backtest_mae": maes[idx, tested],
                    }
                    fits[idx] = parameters and parameters | selection_info
        return fits

    def estimate(self, series: Series) -> Parameters | None:
        return self.estimate_batch([series])[0]

    def _chosen(self, parameters: Parameters) -> SeriesMethod:
        return self.candidates[int(parameters["choice"][0])]

    def extrapolate(self, parameters: Parameters, series: Series) -> Components:
        return self._chosen(parameters).extrapolate(parameters, series)

    def to_json(self) -> dict:
        return super().to_json() | {
            "candidates": [candidate.to_json() for candidate in self.candidates]
        }


@dataclass(frozen=True)
class BestState(BestOf):
    """Stores the selected method's final state with its parameters, so the history can be discarded.

    Forecasts always start at the end of the training history.
    """

    candidates: tuple[StateMethod, ...] = ()

    def estimate_batch(self, batch: Sequence[Series]) -> list[Parameters | None]:
        fits = super().estimate_batch(batch)
        return [
            fit and fit | self._chosen(fit).final_state(fit, series)
            for fit, series in zip(fits, batch)
        ]

    def extrapolate(self, parameters: Parameters, series: Series) -> Components:
        return self._chosen(parameters).project(parameters, series.future())
