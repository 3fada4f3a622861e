"""Runnable jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that also write output accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Modules ending in ``_sql`` provide reference SQL queries for tests.
"""
