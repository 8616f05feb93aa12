"""Crosswind: analysis of weather-related flight delays on Spark."""

__version__ = "0.1.0"
