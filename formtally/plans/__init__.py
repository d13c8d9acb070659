"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that persist data also take an ``output_root``, which defaults to a new subdirectory of the session's shared
directory. Given an ``output_root``, reports read the current ledger state stored there. The ``*_sql`` modules contain
equivalent DuckDB reference queries, which the tests compare against the job results.
"""
