"""Cleaning jobs for the marketplace tables and the reports built on them.

Each module holds pure transforms (DataFrame in, DataFrame out) and, at its end,
``*_job(spark, root)`` functions that read the tables stored under ``root`` as
``<root>/<table>.parquet`` and return the result.
"""
