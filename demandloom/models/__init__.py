"""Spark jobs for training, scoring and explaining forecasting models."""
