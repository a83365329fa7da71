"""Whole jobs. Each ``NAME(spark, tables_dir)`` reads the tables it needs from a folder of
Parquet tables (``log_lines.parquet``, ``log_records.parquet``, ...) and returns its result
as a DataFrame; jobs with file outputs write them under the session's shared work folder.
"""
