import numpy as np
import pytest
from pyspark.sql import functions as F
from tallycast.forecasting.frames import hold_out_last, is_target, rolling_origins
from tallycast.forecasting.methods.estimation import LagSpectrum
from tallycast.forecasting.per_series import Series, SeriesMethod
from tallycast.functions.dates import Frequency
from tests.support import day, make_panel

HORIZON = 14
WEEKLY_PATTERN = np.array([12.0, -3.0, 0.0, 5.0, -14.0])


def get_method_name(method: SeriesMethod) -> str:
    return type(method).__name__


def generate_noise(n_rows: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=n_rows)


def make_series(y, *regressors) -> Series:
    n_rows = len(y) + HORIZON
    return Series(
        np.asarray(y, float),
        np.arange(n_rows),
        np.reshape(regressors, (len(regressors), n_rows)).T,
    )


def fit(method: SeriesMethod, y, *regressors) -> tuple[dict, np.ndarray]:
    parameters = method.try_estimate(make_series(y, *regressors))
    return parameters, sum(
        method.try_extrapolate(parameters, make_series(y, *regressors)).values()
    )


def simulate_arma(
    shocks: np.ndarray, ar: dict[int, float], ma: dict[int, float]
) -> np.ndarray:
    values = shocks.copy()
    for t in range(len(values)):
        values[t] += sum(coef * values[t - lag] for lag, coef in ar.items() if lag <= t)
        values[t] += sum(coef * shocks[t - lag] for lag, coef in ma.items() if lag <= t)
    return values


def test_fft_filter_matches_arma_recursion_with_unit_root():
    spectrum = LagSpectrum(800, max_lag=5)
    filtered = spectrum.backward(
        spectrum.forward(generate_noise(800))
        * (1 + 0.4 * spectrum.lags[5])
        / (1 - spectrum.lags[1])
    )
    np.testing.assert_allclose(
        filtered, simulate_arma(generate_noise(800), {1: 1.0}, {5: 0.4}), atol=1e-5
    )


@pytest.fixture(scope="module")
def odd_frame(spark):
    series = {
        "ordinary": 50 + np.resize(WEEKLY_PATTERN, 120) + generate_noise(120),
        "constant": np.full(80, 7.1),
        "zeros": np.zeros(60),
        "huge": 1e200 * generate_noise(60),
        "one spike": np.eye(70)[30],
        "five rows": generate_noise(19),
        "one row": generate_noise(15),
    }
    return hold_out_last(make_panel(spark, series), Frequency.BUSINESS)


def test_backtest_windows_may_overlap(spark):
    panel = make_panel(spark, {"a": range(20)}, "D")
    backtest_df = rolling_origins(
        panel, Frequency.DAILY, horizon=4, n_windows=3, stride=2
    )
    windows_df = backtest_df.groupBy("window_no", "cutoff").agg(
        F.count("*"), F.count_if(is_target())
    )
    assert sorted(map(tuple, windows_df.collect())) == [
        (0, day(11), 16, 4),
        (1, day(13), 18, 4),
        (2, day(15), 20, 4),
    ]
