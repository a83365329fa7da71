"""Collector bookkeeping: re-deliveries, late lines, line-number holes and file coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.times import date_from_source, micros_between, start_of_day
from logtally.sources.lines import LINE_KEY


def file_name(source: Column) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(source, "/", -1)


def is_marker(source: Column) -> Column:
    """Marker entries such as ``_SUCCESS`` or ``_temporary``: the file name starts with ``_``."""
    return file_name(source).startswith("_")


def duplicate_deliveries(log_lines: DataFrame) -> DataFrame:
    """Per source: n_rows, n_lines, n_extra and n_conflicts (line numbers whose copies differ).

    Two nulls are the same line; a null and a text differ.
    """
    line = F.col("line")
    conflict = (F.coalesce(F.min(line) != F.max(line), F.lit(False))
                | ((F.count(line) > 0) & (F.count(line) < F.count(F.lit(1)))))
    per_line = log_lines.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("rows"), conflict.alias("conflict"))
    return per_line.groupBy("source").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("conflict").cast("bigint")).alias("n_conflicts"),
    ).select("source", "n_rows", "n_lines", (F.col("n_rows") - F.col("n_lines")).alias("n_extra"), "n_conflicts")


def line_number_gaps(log_lines: DataFrame) -> DataFrame:
    """Per source: max_line_no, n_lines, n_missing (absent numbers in 1..max), first_missing.

    The first hole is found without ordering a whole file: a number is a hole candidate when
    the number before it is present and it is not (an anti join on the line key), plus 1
    itself when absent.
    """
    present = log_lines.select(*LINE_KEY).distinct()
    stats = present.groupBy("source").agg(
        F.max("line_no").alias("max_line_no"), F.min("line_no").alias("_min"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("line_no") >= 1, 1).otherwise(0)).alias("_in_range"),
    )
    after = present.select("source", (F.col("line_no") + 1).alias("line_no"))
    holes = after.join(present, list(LINE_KEY), "left_anti").groupBy("source").agg(F.min("line_no").alias("_hole"))
    out = stats.join(holes, "source", "left")
    first = (F.when(F.col("_min") > 1, F.lit(1).cast("bigint"))
             .when(F.col("_hole") <= F.col("max_line_no"), F.col("_hole")))
    return out.select("source", "max_line_no", "n_lines",
                      (F.greatest(F.col("max_line_no"), F.lit(0)) - F.col("_in_range")).cast("bigint").alias("n_missing"),
                      first.alias("first_missing"))


def late_arrivals(log_lines: DataFrame, grace_hours: int = 1) -> DataFrame:
    """Per host and log_date: n_lines, n_late and max_delay_s.

    A line counts once, received at its earliest copy. It is late when received more than
    ``grace_hours`` after the end of the day its source path names.
    """
    first = log_lines.groupBy(*LINE_KEY).agg(F.first("host").alias("host"), F.min("received_at").alias("received_at"))
    day = date_from_source(F.col("source"))
    after_end = micros_between(start_of_day(day), F.col("received_at")) - F.lit(24 * 3_600_000_000)
    late = after_end > F.lit(grace_hours * 3_600_000_000)
    delay = F.floor(after_end / F.lit(1_000_000)).cast("bigint")
    return (first.select("host", day.alias("log_date"), late.alias("late"), delay.alias("delay"))
            .groupBy("host", "log_date").agg(
                F.count(F.lit(1)).alias("n_lines"),
                F.sum(F.col("late").cast("bigint")).alias("n_late"),
                F.max(F.when(F.col("late"), F.col("delay"))).alias("max_delay_s")))


def file_coverage(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Per source in the manifest or the lines: n_lines and status.

    status is the first that applies: marker, unlisted, not_arrived, empty, ok.
    """
    counted = log_lines.select(*LINE_KEY).distinct().groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    listed = log_files.groupBy("source").agg(F.max("arrived_at").alias("arrived_at"), F.lit(True).alias("listed"))
    both = listed.join(counted, "source", "full_outer")
    n_lines = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    status = (F.when(is_marker(F.col("source")), "marker")
              .when(F.col("listed").isNull(), "unlisted")
              .when(F.col("arrived_at").isNull(), "not_arrived")
              .when(n_lines == 0, "empty")
              .otherwise("ok"))
    return both.select("source", n_lines.alias("n_lines"), status.alias("status"))
