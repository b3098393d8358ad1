"""Operators for the field sensors: typed readings, alerts, time series and data quality."""
