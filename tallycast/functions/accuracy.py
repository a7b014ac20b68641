"""Regression metrics as aggregate expressions. Error is defined as actual minus predicted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallycast.functions.numeric import as_column, has_multiple_values


def _error(actual: Column | str, predicted: Column | str) -> Column:
    return as_column(actual) - as_column(predicted)


def _mean_squared_error(actual: Column | str, predicted: Column | str) -> Column:
    error = _error(actual, predicted)
    return F.avg(error * error)


def bias(actual: Column | str, predicted: Column | str) -> Column:
    """Mean error; positive when the model underpredicts."""
    return F.avg(_error(actual, predicted))


def mae(actual: Column | str, predicted: Column | str) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(_error(actual, predicted)))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    """Root mean squared error."""
    return F.sqrt(_mean_squared_error(actual, predicted))


def mape(actual: Column | str, predicted: Column | str) -> Column:
    """Mean absolute percentage error over non-zero actuals; null if there are none."""
    return F.avg(
        100 * F.abs(F.try_divide(_error(actual, predicted), as_column(actual)))
    )


def r2(actual: Column | str, predicted: Column | str) -> Column:
    """Coefficient of determination (R-squared); null if the actuals are constant."""
    unexplained_ratio = F.try_divide(
        _mean_squared_error(actual, predicted), F.var_pop(as_column(actual))
    )
    return F.when(has_multiple_values(actual), 1 - unexplained_ratio)


MEASURES = {"bias": bias, "mae": mae, "rmse": rmse, "mape": mape, "r2": r2}


def measures(
    *names: str, actual: Column | str = "y", predicted: Column | str = "yhat"
) -> list[Column]:
    """Return an aggregate expression for each requested metric, aliased to the metric name."""
    return [MEASURES[name](actual, predicted).alias(name) for name in names]
