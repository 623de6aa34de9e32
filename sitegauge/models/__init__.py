"""Fitted models: predictions, forecasts, baselines, peer groups and anomalies."""
