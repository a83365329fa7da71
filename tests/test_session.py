"""The shared work folder and the time helpers that must not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtally.functions.times import label_of, micros_of, time_of_day_ms, truncate_ts, ts_of_micros
from logtally.session import work_path, work_root


def test_work_paths_are_unique_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_wall_clock_helpers_ignore_the_session_zone(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-08 02:30:00.123456' AS ts")
    row = df.select(micros_of(F.col("ts")).alias("us"), ts_of_micros(micros_of(F.col("ts"))).alias("back"),
                    truncate_ts(F.col("ts"), 3600).alias("hour"), time_of_day_ms(F.col("ts")).alias("clock"),
                    label_of(F.lit(32703)).alias("label")).first()
    assert row.us == 1772937000123456
    assert str(row.back) == "2026-03-08 02:30:00.123456"
    assert str(row.hour) == "2026-03-08 02:00:00"
    assert row.clock == "02:30:00.123" and row.label == "9:5:3"
