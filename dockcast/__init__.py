"""Bike-share demand analytics and forecasting on Apache Spark."""

__version__ = "0.1.0"
