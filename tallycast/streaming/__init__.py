"""Incremental updates to series, accuracy and score tables as files arrive."""
