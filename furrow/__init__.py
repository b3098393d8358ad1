"""Batch and streaming Spark jobs for a farm-supply shop's sales and a fleet of field sensors."""

__version__ = "0.1.0"
