"""Lines around errors, without holding a file in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def error_blocks(errors: DataFrame, gap: int, block_lines: int = 1 << 16) -> DataFrame:
    """Adds ``block`` to errors (source, line_no): the first error of the run that each belongs to.

    A run ends where the next error of the file is more than ``gap`` line numbers away. Runs are
    found in slices of ``block_lines`` line numbers; what reaches into a slice from those before
    comes from a table with one row for each slice.
    """
    sliced = errors.select("source", "line_no", F.floor(F.col("line_no") / block_lines).alias("slice"))
    order, files = Window.partitionBy("source", "slice").orderBy("line_no"), Window.partitionBy("source").orderBy("slice")
    ends = sliced.groupBy("source", "slice").agg(F.max("line_no").alias("last"))
    ends = ends.select("source", "slice", F.lag("last").over(files).alias("before"))
    before = F.coalesce(F.lag("line_no").over(order), F.col("before"))
    first = F.when(before.isNull() | (F.col("line_no") - before > gap), F.col("line_no"))
    sliced = sliced.join(ends, ["source", "slice"]).withColumn("first", first)
    begun = sliced.groupBy("source", "slice").agg(F.max("first").alias("last"))
    begun = begun.select("source", "slice", F.max("last").over(files.rowsBetween(Window.unboundedPreceding, -1)).alias("begun"))
    here = F.max("first").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return sliced.withColumn("here", here).join(begun, ["source", "slice"]).select("source", "line_no", F.coalesce("here", "begun").alias("block"))


def error_context(lines: DataFrame, around: int = 5, block_lines: int = 1 << 16) -> DataFrame:
    """The lines at most ``around`` line numbers away from an error line of the same file.

    ``lines`` has source, line_no, line and ``is_error``, one row per line. Contexts that overlap
    or touch form one block, named by its first error line. Returns source, line_no, block,
    is_error, line.
    """
    errors = error_blocks(lines.where("is_error"), 2 * around + 1, block_lines)
    away = F.explode(F.sequence(F.lit(-around), F.lit(around))).alias("away")
    near = errors.select("source", "line_no", "block", away).select("source", (F.col("line_no") + F.col("away")).alias("line_no"), "block")
    near = near.groupBy("source", "line_no").agg(F.min("block").alias("block"))
    return lines.join(near, ["source", "line_no"]).select("source", "line_no", "block", "is_error", "line")
