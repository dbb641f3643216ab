"""Spending analytics for game store crawls, built on Spark DataFrames."""

__version__ = "0.1.0"
