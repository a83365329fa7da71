"""Forecasting each host's hourly ERROR counts from its daily profile.

The model is a seasonal profile: the forecast for an hour of day is a weighted mean of the
counts at that hour on earlier days, recent days weighing more (weight ``decay**age`` for a
day ``age`` days before the last one). Hours without errors count 0 from the host's first to
its last record. Everything is aggregated per (host, hour of day), so the work is one pass
over the records and a table bounded by hosts x 24 x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.times import plus_micros, truncate_ts, ts_range


def hourly_counts(records: DataFrame, level: str = "ERROR") -> DataFrame:
    """host, hour, e for every hour from each host's first to last record (0 when none)."""
    per_hour = records.groupBy("host", truncate_ts(F.col("ts"), 3600).alias("hour")).agg(
        F.sum((F.col("level") == level).cast("bigint")).alias("e"))
    span = per_hour.groupBy("host").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select("host", F.explode(ts_range(F.col("lo"), F.col("hi"), 3600)).alias("hour"))
    return hours.join(per_hour, ["host", "hour"], "left").select(
        "host", "hour", F.coalesce("e", F.lit(0)).cast("bigint").alias("e"))


def fit_profile(counts: DataFrame, decay: float = 0.7) -> DataFrame:
    """host, hour_of_day, rate: the weighted seasonal mean, and the host's last day."""
    day = F.to_date("hour")
    last = counts.groupBy("host").agg(F.max(F.to_date("hour")).alias("last_day"))
    aged = counts.join(last, "host").select(
        "host", F.hour("hour").alias("hour_of_day"), "e", "last_day",
        F.pow(F.lit(decay), F.datediff("last_day", day).cast("double")).alias("w"))
    return aged.groupBy("host", "hour_of_day").agg(
        (F.sum(F.col("e") * F.col("w")) / F.sum("w")).alias("rate"), F.max("last_day").alias("last_day"))


def forecast_next_day(profile: DataFrame) -> DataFrame:
    """host, hour (each hour of the day after the host's last day), forecast."""
    start = F.date_add("last_day", 1).cast("timestamp_ntz")
    return profile.select("host", plus_micros(start, F.col("hour_of_day").cast("bigint") * 3_600_000_000).alias("hour"),
                          F.col("rate").alias("forecast"))
