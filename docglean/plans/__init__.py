"""Batch jobs, organized into one package per domain.

A job is a function of ``(spark, data_dir)`` that reads the input tables and returns a DataFrame.
Jobs that write tables or documents also take an ``output_dir``, which defaults to a new directory
under the shared scratch directory. The transformation logic lives in functions that take and return
DataFrames, so it is independent of the data source.
"""
