"""Per-series forecasting methods."""

from tallycast.forecasting.methods.selection import BestOf, BestState

__all__ = [
    "BestOf",
    "BestState",
]
