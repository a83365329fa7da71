"""Jobs over the structured ``log_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.operators import approx as A
from logtally.operators import forecast as F_
from logtally.operators import record_stats as S
from logtally.operators import sequences as Q
from logtally.operators.components import linked_by_overlap
from logtally.operators.records import render_line, render_log_lines as render
from logtally.functions.times import truncate_ts
from logtally.session import output_folder, stored
from logtally.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_records")


def record_level_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per calendar date, five-minute interval and level."""
    return S.level_distribution_by_date(_records(spark, tables_dir), 300)


def threads_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct threads and records per host."""
    return S.threads_per_host(_records(spark, tables_dir))


def message_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact message length statistics per level, in code points."""
    return S.message_length_profile(_records(spark, tables_dir))


def longest_messages_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five longest messages of each level."""
    return S.longest_messages(_records(spark, tables_dir), 5)


def record_pattern_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records per host and level whose message carries a pattern instance."""
    return S.pattern_share(_records(spark, tables_dir), keys=("host", "level"))


def simulator_stalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses of more than 60 seconds in each host's record stream."""
    return Q.stalls(_records(spark, tables_dir), 60)


def out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records earlier than a record with a smaller id from the same host."""
    return Q.out_of_order(_records(spark, tables_dir))


def error_hour_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host-hours whose ERROR count stands far above the host's preceding day."""
    return Q.hour_anomalies(_records(spark, tables_dir), "ERROR")


def render_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record rendered as a layout B text line."""
    return render(_records(spark, tables_dir), "B")


def write_daily_log_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes records as layout A text files under ``out_dir``, one folder per calendar day of ts.

    Earlier folders of the same dates are replaced; other dates are left alone. Returns
    record_id, log_date and the rendered text.
    """
    records = _records(spark, tables_dir)
    daily = records.select(
        "record_id", F.to_date("ts").alias("log_date"),
        render_line(F.col("ts"), F.col("thread"), F.col("level"), F.col("logger"), F.col("message"), "A").alias("text"))
    write_daily_logs(daily, out_dir or output_folder(spark, "write_daily_log_files"))
    return daily


def write_daily_logs(daily: DataFrame, path: str) -> None:
    """Writes ``text`` under ``path/log_date=YYYY-MM-DD/``, replacing only those dates."""
    (daily.select("log_date", "text").sortWithinPartitions("log_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").text(path))


def layout_agreement_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level totals over both rendered layouts, and whether they agree."""
    return S.layout_agreement(_records(spark, tables_dir))


def approx_distinct_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct thread names per host."""
    return A.approx_distinct(_records(spark, tables_dir), "host", "thread").withColumnRenamed("n", "n_threads")


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile message lengths per level, one pass."""
    return A.length_quantiles(_records(spark, tables_dir), "level", "message")


def approx_heavy_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that make up more than one in a thousand records, with their counts."""
    return A.heavy_hitters(_records(spark, tables_dir).select("message"), "message", 0.001)


def approx_distinct_lines_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct (source, line_no) and estimated distinct line texts per host."""
    lines = read_table(spark, tables_dir, "log_lines")
    keys = lines.select("host", "source", "line_no").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("n_lines"))
    texts = A.approx_distinct(lines, "host", "line").withColumnRenamed("n", "n_texts")
    return keys.join(texts, "host", "full_outer").select(
        "host", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_texts", F.lit(0)).alias("n_texts"))


def error_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's hourly ERROR counts learnt as a daily profile; forecasts for the next day."""
    counts = F_.hourly_counts(_records(spark, tables_dir), "ERROR")
    return F_.forecast_next_day(F_.fit_profile(counts))


def host_error_components(spark: SparkSession, tables_dir: str, shared_minutes: int = 3) -> DataFrame:
    """Hosts that fail together: linked where both log an ERROR in at least three minutes, directly or over others."""
    errors = _records(spark, tables_dir).where("level = 'ERROR'")
    found = stored(linked_by_overlap(errors.select(F.col("host").alias("item"), truncate_ts(F.col("ts"), 60).alias("mark")), shared_minutes), "host-components")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(F.col("item").alias("host"), "component", "size")
