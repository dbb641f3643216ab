"""Batch jobs that read input paths and write tables.

Jobs with results to display return a ``Report``: small DataFrames keyed by title, which the CLI
prints and other callers can store or ignore. Reports are evaluated lazily.
"""

from pyspark.sql import DataFrame

Report = dict[str, DataFrame]
