"""Numerical utilities shared by the statistical methods."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

import numpy as np

WRAP_AROUND_WEIGHT = 1e-8
MIN_FFT_PADDING_FACTOR = 1.2  # Minimum ratio of FFT size to series length.


def remembered(function: Callable) -> Callable:
    """Memoize a function with few distinct inputs. Unlike `functools.cache`, this is pickled to tasks by value."""
    cache = {}

    def wrapper(*args: Hashable) -> Any:
        if args not in cache:
            cache[args] = function(*args)
        return cache[args]

    return wrapper


def batch_indices_by_key(
    pairs: Iterable[tuple[Hashable, int]], size: int
) -> Iterator[tuple[Hashable, list[int]]]:
    """Group `(key, index)` pairs by key and yield `(key, indices)` batches of at most `size`, preserving order."""
    indices_by_key: dict[Hashable, list[int]] = {}
    for key, idx in pairs:
        indices_by_key.setdefault(key, []).append(idx)
    for key, indices in indices_by_key.items():
        for start in range(0, len(indices), size):
            yield key, indices[start : start + size]


def corrected_aic(
    sse: np.ndarray | float, n_rows: np.ndarray | int, n_parameters: np.ndarray | int
) -> np.ndarray:
    """Compute the small-sample AIC (AICc) assuming normal errors. Return infinity for a failed fit or too few rows."""
    dof = np.asarray(n_rows - n_parameters - 1)
    likelihood_term = n_rows * np.log(np.maximum(sse / n_rows, 1e-18))
    aicc = likelihood_term + 2 * n_parameters * n_rows / np.maximum(dof, 1)
    return np.where((dof > 0) & np.isfinite(aicc), aicc, np.inf)


@remembered
def _damping_and_lags(size: int, max_lag: int) -> tuple[np.ndarray, np.ndarray]:
    decay = WRAP_AROUND_WEIGHT ** (1 / size)
    lag_operator = decay * np.exp(-2j * np.pi * np.fft.rfftfreq(size))
    return (
        decay ** np.arange(size),
        np.vander(lag_operator, max_lag + 1, increasing=True).T.copy(),
    )


class LagSpectrum:
    """Applies ratios of lag polynomials via FFT, so recursive filters need no loop over time.

    The series is exponentially damped before the transform and rescaled afterwards. This attenuates
    circular convolution wrap-around by `WRAP_AROUND_WEIGHT`, even if the impulse response never decays.
    """

    def __init__(self, n_rows: int, max_lag: int):
        self.n_rows = n_rows
        self.size = 1 << int(MIN_FFT_PADDING_FACTOR * n_rows + max_lag).bit_length()
        self.damping, self.lags = _damping_and_lags(self.size, max_lag)

    @property
    def capacity(self) -> int:
        """Upper bound on the series length for this FFT size."""
        return int(self.size / MIN_FFT_PADDING_FACTOR) + 1

    def forward(self, values: np.ndarray) -> np.ndarray:
        return np.fft.rfft(values * self.damping[: self.n_rows], self.size)

    def backward(self, spectrum: np.ndarray, n_rows: int | None = None) -> np.ndarray:
        values = np.fft.irfft(spectrum, self.size, norm="forward")
        values *= 1 / self.size / self.damping
        return values[..., : n_rows or self.n_rows]
