"""Forecasting, clustering and classification models trained on usage history with Spark."""
