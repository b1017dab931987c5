"""Daily-rainfall analytics for weather-station data on Apache Spark.

The package rolls hourly station readings up to a daily panel, validates,
enriches and extends that panel, trains and evaluates a random-forest model
of daily rainfall with MLlib, and scores live conditions in batch or as a
stream.  Every operator is a plain function over DataFrames and Columns.
"""

__version__ = "0.1.0"
