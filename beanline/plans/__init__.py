"""Named reports and jobs. Each takes ``(spark, folder)`` where ``folder`` holds the raw datasets.

SQL constants beside a job state the same result for DuckDB over the raw
tables registered as views under their own names; the tests compare the two.
"""
