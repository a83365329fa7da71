"""Saved stage-one count files: lines of ``BUCKET LEVEL,COUNT``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import strip_one_cr

# A valid count line: ASCII-digit bucket, one space, a non-empty level without spaces or
# commas, a comma, and an ASCII-digit count with an optional minus sign.
COUNT_LINE = "^([0-9]+) ([^ ,]+),(-?[0-9]+)\\z"


def parse_count_line(line: Column) -> Column:
    """Struct (bucket, level, n), or null when the line is not a valid count line.

    Buckets and counts outside the 64-bit range make the line invalid; counts are kept as
    written, negative values included.
    """
    text = strip_one_cr(line)
    bucket = F.regexp_extract(text, COUNT_LINE, 1).try_cast("bigint")
    level = F.regexp_extract(text, COUNT_LINE, 2)
    n = F.regexp_extract(text, COUNT_LINE, 3).try_cast("bigint")
    ok = text.rlike(COUNT_LINE) & bucket.isNotNull() & n.isNotNull()
    return F.when(ok, F.struct(bucket.alias("bucket"), level.alias("level"), n.alias("n")))


def with_parsed_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``parsed`` (the struct above, null for unreadable lines)."""
    return df.withColumn("parsed", parse_count_line(F.col(line_col)))


def read_bucket_counts(saved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the valid lines, and the unreadable lines for quarantine.

    Returns ``(counts, rejected)``: counts has the input columns other than ``line`` plus
    bucket, level, n (repeated lines give repeated rows); rejected has the input rows whose
    line is not valid.
    """
    parsed = with_parsed_counts(saved)
    keep = [c for c in saved.columns if c != "line"]
    counts = parsed.where(F.col("parsed").isNotNull()).select(*keep, "parsed.bucket", "parsed.level", "parsed.n")
    rejected = parsed.where(F.col("parsed").isNull()).select(*saved.columns)
    return counts, rejected
