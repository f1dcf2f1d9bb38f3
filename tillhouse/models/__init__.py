"""Segmentation, recommendation, risk and forecasting models, each trained only on data before its cut-off."""
