"""Distributed forecasting and forecast evaluation for panel data."""
