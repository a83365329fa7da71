"""Loading collected lines into a clean line table, one row per (source, line_no)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import strip_one_cr
from logtally.operators.deliveries import is_marker
from logtally.sources.lines import first_delivery

CLEAN_COLUMNS = ("source", "line_no", "host", "log_date", "layout", "line", "received_at")


def accepted_files(log_files: DataFrame) -> DataFrame:
    """Sources whose file arrived and is not a marker: source, host, log_date, layout."""
    ok = log_files.where(F.col("arrived_at").isNotNull() & ~is_marker(F.col("source")))
    # one whole row of the manifest, the same one on every run
    row = F.min(F.struct("host", "log_date", "layout")).alias("row")
    return ok.groupBy("source").agg(row).select("source", "row.*")


def clean_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Accepted lines with re-delivered copies removed and the file's attributes attached."""
    kept = lines.join(accepted.select("source"), "source", "left_semi")
    first = first_delivery(kept, ["line"])
    return first.join(accepted, "source").select(
        "source", "line_no", "host", "log_date", "layout", strip_one_cr(F.col("line")).alias("line"), "received_at")


def sorted_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """All lines once, with ``accepted`` telling clean ones from those of sources that are not accepted.

    Copies are removed in one pass over the lines, before they meet their files. Lines that are not
    accepted keep the host they came with, and have neither date nor layout.
    """
    first = first_delivery(lines, ["host", "line"]).withColumnRenamed("host", "sender")
    found = first.join(accepted.withColumn("known", F.lit(True)), "source", "left")
    known = F.col("known").isNotNull()
    columns = {"host": F.when(known, F.col("host")).otherwise(F.col("sender")), "line": F.when(known, strip_one_cr(F.col("line"))).otherwise(F.col("line"))}
    return found.select(*[columns.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS], known.alias("accepted"))


def write_line_table(clean: DataFrame, path: str) -> None:
    """Writes the clean table partitioned by log_date, replacing the dates it holds."""
    (clean.sortWithinPartitions("log_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(path))
