"""logtally: log-level analytics over application logs, written as Spark DataFrame jobs.

The library reads raw log lines (or collected line tables), counts log-level tokens per
time-of-day interval, ranks error intervals, totals levels, measures the longest last token
or injected pattern per level, writes the reports as sorted text files, parses lines into
typed records, profiles data quality, and generates large repeatable synthetic log tables.

Sub-packages:

- ``functions``: column expressions (tokens, times, labels, patterns, random draws).
- ``sources``: readers and writers (text logs, collected line tables, saved count files).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: whole jobs that read a folder of tables and produce a report.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

DEFAULT_LEVELS = ("ERROR", "WARN", "INFO", "DEBUG")
DEFAULT_ERROR_LEVEL = "ERROR"
DEFAULT_INTERVAL = 3
