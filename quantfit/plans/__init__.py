"""Whole jobs over a folder of Parquet tables, one function per job.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame.
"""
