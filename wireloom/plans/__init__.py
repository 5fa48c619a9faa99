"""Batch jobs and reports.

Each provides a DataFrame transformation for reuse in other jobs, and a ``(spark, data_dir)``
entry point that runs it on the tables stored in that directory.
"""
