"""Forecasting, risk scoring, clustering and calibration models trained on the feeds."""
