"""Log line sources.

Two shapes of input feed the line reports:

- raw text log files (``read_log_text``): one row per line, with the file as ``source``;
- a collected line table (``source, line_no, host, line, received_at``), where the collector
  may deliver one line several times. Rows sharing ``source`` and ``line_no`` are copies of
  one line and count once, as the earliest received copy.

``first_delivery`` keeps the earliest copy. It groups by the line key, so it is one shuffle
whose size is set by the columns it carries: jobs compute their small per-line values first
and pass only those, instead of the full text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.text import strip_one_cr

LINE_KEY = ("source", "line_no")
ROWS_PER_TASK = 100_000


def read_log_text(spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None) -> DataFrame:
    """Reads text log files (a file, folder or glob; gzip is read transparently).

    One row per line: ``source`` (the file path) and ``line``. Files whose names start with
    ``_`` or ``.`` are skipped, as Hadoop-style readers do. Lines end at CR, LF or both, or only at
    ``line_end`` if it is given, for files whose lines may hold line breaks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.text(paths, lineSep=line_end)
    return df.select(F.col("_metadata.file_path").alias("source"), F.col("value").alias("line"))


def is_collected(df: DataFrame) -> bool:
    """Whether the frame carries the collector's line key and receipt time."""
    return all(c in df.columns for c in (*LINE_KEY, "received_at"))


def first_delivery(df: DataFrame, payload: Sequence[str], extra_key: Sequence[str] = ()) -> DataFrame:
    """One row per (source, line_no), with ``payload`` taken from the earliest received copy.

    Ties in ``received_at`` are broken by the payload values, so the result is deterministic.
    ``extra_key`` adds columns to the key, for frames that hold one line several times on
    purpose (once per report run, say).

    The rows are dealt by key over as many tasks as their number asks for and sorted only there, so the
    memory of a task depends neither on the size of the table nor on that of its files. The sort starts
    with the line number, which tells rows apart sooner than paths that begin alike.
    """
    key = [*LINE_KEY, *extra_key]
    payload = [c for c in payload if c not in (*key, "received_at")]
    first = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in payload])).alias("_first")
    by_number = ["line_no", "source", *extra_key]
    dealt = df.repartition(df.count() // ROWS_PER_TASK + 1, *by_number)
    return dealt.groupBy(*by_number).agg(first).select(
        *key, F.col("_first.received_at").alias("received_at"), *[F.col(f"_first.{c}").alias(c) for c in payload]
    )


def delivered_lines(log_lines: DataFrame, extra: Sequence[str] = ("host",)) -> DataFrame:
    """The collected table reduced to one row per line, with one trailing CR removed.

    Columns: source, line_no, received_at, line and ``extra``. Null lines stay null.
    """
    df = first_delivery(log_lines, [*extra, "line"])
    return df.withColumn("line", strip_one_cr(F.col("line")))
