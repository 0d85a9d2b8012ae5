"""Batch jobs.

Each job takes a SparkSession and a data directory, reads its input tables and returns a DataFrame.
Years and other options are keyword arguments. Jobs that persist results write to ``out`` or
``target``, defaulting to a new directory in the shared scratch space, and return the written data.
"""
