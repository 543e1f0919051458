"""Batch jobs and queries, with one package per domain.

A *job* takes input and output directories and writes tables. A *query* takes ``(spark, data_dir)`` and returns a
DataFrame; if it runs a job, that job writes to a scratch directory. Each package's ``sql`` module holds equivalent
DuckDB queries, which the tests use as reference implementations.
"""
