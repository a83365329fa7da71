"""Ordered scans per host or per file, written so that no host or file is one task.

A busy host may write a third of all records, so a window partitioned by host alone would put
all of them on one task. The jobs here work on small per-(host, minute) or per-(host, hour)
aggregates, whose size is bounded by the time span rather than by the data, or split the
order into fixed-size blocks and carry a running value from block to block through a small
per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.times import micros_between, micros_of, truncate_ts, ts_range

MINUTE_US = 60_000_000


def _seconds_between(a: Column, b: Column) -> Column:
    """Whole seconds from ``a`` to ``b``, rounded down."""
    return F.floor(micros_between(a, b) / F.lit(1_000_000)).cast("bigint")


def _minute_blocks(events: DataFrame, group: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per (group, minute): first and last ts and the row count."""
    extra = extra or {}
    return events.groupBy(group, truncate_ts(F.col("ts"), 60).alias("minute")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"),
        *[c.alias(k) for k, c in extra.items()])


def stalls(records: DataFrame, threshold_s: int = 60, group: str = "host") -> DataFrame:
    """Pauses longer than ``threshold_s`` between consecutive records of each host.

    Two records in one minute are less than a minute apart, so for thresholds of at least a
    minute every pause lies between the last record of one non-empty minute and the first
    record of the next. Returns host, gap_start, gap_end, gap_s.
    """
    if threshold_s < 60:
        raise ValueError("threshold_s must be at least 60 seconds")
    blocks = _minute_blocks(records, group)
    w = Window.partitionBy(group).orderBy("minute")
    with_prev = blocks.select(group, "first_ts", F.lag("last_ts").over(w).alias("prev_ts"))
    gap_us = micros_between(F.col("prev_ts"), F.col("first_ts"))
    return with_prev.where(gap_us > F.lit(threshold_s * 1_000_000)).select(
        group, F.col("prev_ts").alias("gap_start"), F.col("first_ts").alias("gap_end"),
        _seconds_between(F.col("prev_ts"), F.col("first_ts")).alias("gap_s"))


def bursts(events: DataFrame, quiet_s: int = 60, group: str = "host") -> DataFrame:
    """Groups each host's events into bursts separated by quiet gaps of more than ``quiet_s``.

    All events of one minute fall into one burst (a new burst needs a gap of more than a
    minute before it), so bursts are found on the per-(host, minute) table and events are
    mapped to them by (host, minute). Returns host, start_ts, end_ts, n_events, sources
    (distinct sources among the events).
    """
    if quiet_s < 60:
        raise ValueError("quiet_s must be at least 60 seconds")
    blocks = _minute_blocks(events, group)
    w = Window.partitionBy(group).orderBy("minute")
    prev = F.lag("last_ts").over(w)
    starts = blocks.withColumn(
        "_new", prev.isNull() | (micros_between(prev, F.col("first_ts")) > F.lit(quiet_s * 1_000_000)))
    running = Window.partitionBy(group).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    mapped = starts.withColumn("start_ts", F.max(F.when(F.col("_new"), F.col("first_ts"))).over(running))
    summary = mapped.groupBy(group, "start_ts").agg(F.max("last_ts").alias("end_ts"), F.sum("n").alias("n_events"))
    minute_to_burst = mapped.select(group, "minute", "start_ts")
    sources = (events.select(group, truncate_ts(F.col("ts"), 60).alias("minute"), "source").distinct()
               .join(minute_to_burst, [group, "minute"])
               .groupBy(group, "start_ts").agg(F.countDistinct("source").alias("sources")))
    return summary.join(sources, [group, "start_ts"]).select(group, "start_ts", "end_ts", "n_events", "sources")


def out_of_order(records: DataFrame, block_ids: int = 1 << 20, group: str = "host") -> DataFrame:
    """Records whose ts is earlier than that of a record with a smaller id from the same host.

    prior_max is the greatest ts among earlier ids: a running max inside blocks of
    ``block_ids`` consecutive ids, combined with the max of all earlier blocks, which comes
    from a per-(host, block) table. Returns record_id, host, ts, lag_ms.
    """
    base = records.select("record_id", group, "ts", F.floor(F.col("record_id") / F.lit(block_ids)).alias("_block"))
    inside = Window.partitionBy(group, "_block").orderBy("record_id").rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_local", F.max("ts").over(inside))
    per_block = base.groupBy(group, "_block").agg(F.max("ts").alias("_bmax"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(group, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    joined = local.join(carry, [group, "_block"], "left")
    prior = F.greatest(F.col("_local"), F.col("_carry"))
    late = joined.where(F.col("ts") < prior)
    lag_ms = F.floor(micros_between(F.col("ts"), prior) / F.lit(1000)).cast("bigint")
    return late.select("record_id", group, "ts", lag_ms.alias("lag_ms"))


def hourly_share(records: DataFrame, level: str = "ERROR", hours: int = 24, group: str = "host") -> DataFrame:
    """Per host and hour: n_records, n_error, share and the trailing ``hours``-hour share."""
    per_hour = records.groupBy(group, truncate_ts(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum((F.col("level") == level).cast("bigint")).alias("n_error"))
    key = F.floor(micros_of(F.col("hour")) / F.lit(3_600_000_000))
    trailing = Window.partitionBy(group).orderBy(key).rangeBetween(-(hours - 1), 0)
    return per_hour.select(
        group, "hour", "n_records", "n_error",
        (F.col("n_error") / F.col("n_records")).alias("share"),
        (F.sum("n_error").over(trailing) / F.sum("n_records").over(trailing)).alias("share_24h"))


def hour_anomalies(records: DataFrame, level: str = "ERROR", baseline_hours: int = 24, min_hours: int = 12,
                   sigmas: float = 3.0, group: str = "host") -> DataFrame:
    """Host-hours whose count of ``level`` records stands far above the preceding day.

    Every hour from the host's first to its last record is present, hours without such records
    counting 0. Baseline: the ``baseline_hours`` hours before (only those after the first
    record). Flagged when e > mean + sigmas * max(sd, 1) with at least ``min_hours`` baseline
    hours. Returns host, hour, e, mean, sd.
    """
    per_hour = records.groupBy(group, truncate_ts(F.col("ts"), 3600).alias("hour")).agg(
        F.sum((F.col("level") == level).cast("bigint")).alias("e"))
    span = per_hour.groupBy(group).agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(group, F.explode(ts_range(F.col("lo"), F.col("hi"), 3600)).alias("hour"))
    filled = hours.join(per_hour, [group, "hour"], "left").withColumn("e", F.coalesce("e", F.lit(0)).cast("bigint"))
    w = Window.partitionBy(group).orderBy("hour").rowsBetween(-baseline_hours, -1)
    stats = filled.select(group, "hour", "e", F.count("e").over(w).alias("k"),
                          F.avg("e").over(w).alias("mean"), F.stddev_pop("e").over(w).alias("sd"))
    flagged = stats.where((F.col("k") >= min_hours)
                          & (F.col("e") > F.col("mean") + F.lit(sigmas) * F.greatest(F.col("sd"), F.lit(1.0))))
    return flagged.select(group, "hour", "e", "mean", "sd")


def attach_continuations(lines: DataFrame, is_record: Column, is_continuation: Column, level: Column,
                         block_lines: int = 1 << 16) -> DataFrame:
    """Attaches continuation lines to the record line they follow within each source.

    A continuation belongs to the record with the greatest smaller line_no when every line
    between them is a continuation. So for each continuation the job needs the last
    non-continuation line before it: a running max inside blocks of ``block_lines`` line
    numbers, combined with the last one of all earlier blocks from a per-(source, block)
    table. Returns source, line_no (of the record), level, n_lines, trace.
    """
    tagged = lines.select(
        "source", "line_no", "line", is_continuation.alias("_cont"),
        F.when(~is_continuation, F.struct(F.col("line_no").alias("at"), is_record.alias("rec"), level.alias("level")))
        .alias("_anchor"),
        F.floor(F.col("line_no") / F.lit(block_lines)).alias("_block"))
    inside = Window.partitionBy("source", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_prev", F.max("_anchor").over(inside))
    per_block = tagged.groupBy("source", "_block").agg(F.max("_anchor").alias("_last"))
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("source", "_block", F.max("_last").over(earlier).alias("_carry"))
    conts = local.where(F.col("_cont")).join(carry, ["source", "_block"], "left")
    owner = F.coalesce(F.col("_prev"), F.col("_carry"))
    owned = conts.where(owner["rec"]).select(
        "source", owner["at"].alias("owner"), owner["level"].alias("level"), "line_no", "line")
    grouped = owned.groupBy("source", "owner").agg(
        F.first("level").alias("level"), F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    return grouped.select("source", F.col("owner").alias("line_no"), "level", "n_lines",
                          F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("trace"))
