"""Gradient-boosted classifiers and regressors: training, validation, tuning and explainability."""
