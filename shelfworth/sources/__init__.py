"""Readers and writers: SQL dumps, CSV, Parquet, versioned tables and scratch space."""
