"""Data exploration, multi-series forecasting and tabular machine learning on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
