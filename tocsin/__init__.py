"""Hourly air-alert analytics and forecasting on Apache Spark.

Combines alert intervals, weather, channel messages and daily reports into a region-by-hour panel, used to
train and evaluate models and produce 24-hour forecasts.
"""

__version__ = "0.1.0"
