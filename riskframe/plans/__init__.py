"""Predefined batch jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that also write results accept ``output_dir``, which defaults to a new subdirectory of the shared directory.
Where a job can be expressed in SQL, ``sql/<job>.sql`` holds the equivalent DuckDB query, and the tests compare the two.
"""
