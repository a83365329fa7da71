"""Batch load of collected lines into the clean, partitioned line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.operators import ingest as I
from logtally.session import work_path
from logtally.sources.tables import read_table


def ingest_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted files only, re-deliveries removed, file attributes attached, the rest quarantined.

    One pass writes both: ``accepted=true`` holds the line table and ``accepted=false`` the
    quarantine, each partitioned by log_date. Returns the written line table.
    """
    lines = read_table(spark, tables_dir, "log_lines")
    accepted = I.accepted_files(read_table(spark, tables_dir, "log_files"))
    path = work_path(spark, "ingested_lines")
    found = I.sorted_lines(lines, accepted)
    found.sortWithinPartitions("accepted", "log_date").write.partitionBy("accepted", "log_date").parquet(path)
    return spark.read.schema(found.schema).parquet(path).where("accepted").select(*I.CLEAN_COLUMNS)
