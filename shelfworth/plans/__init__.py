"""Predefined reports. Each takes a SparkSession and the path to a crawl folder.

A plan reads its input tables, composes operators and returns monetary columns as doubles. Each
module has a companion ``<module>_sql`` with equivalent DuckDB queries, used as a test reference.
"""
