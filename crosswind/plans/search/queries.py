"""Queries for airport search from user input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswind.catalog import Catalog
