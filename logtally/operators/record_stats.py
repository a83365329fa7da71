"""Statistics over structured log records (``ts, host, thread, level, logger, message``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally import DEFAULT_LEVELS
from logtally.functions.patterns import PATTERN, longest_instance
from logtally.functions.text import whitespace_tokens
from logtally.functions.times import label_of, micros_of
from logtally.operators.records import render_line


def level_distribution_by_date(records: DataFrame, interval: int = 300) -> DataFrame:
    """Records per calendar date, time-of-day interval and level: log_date, bucket, label, level, n."""
    day = F.to_date(F.col("ts"))
    sec_of_day = F.floor((micros_of(F.col("ts")) - micros_of(day.cast("timestamp_ntz"))) / F.lit(1_000_000))
    bucket = F.floor(sec_of_day / F.lit(interval)).cast("bigint")
    counts = records.groupBy(day.alias("log_date"), bucket.alias("bucket"), "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("log_date", "bucket", label_of(F.col("bucket") * F.lit(interval)).alias("label"), "level", "n")


def threads_per_host(records: DataFrame) -> DataFrame:
    """host, n_records, n_threads (exact, byte-wise distinct thread names)."""
    return records.groupBy("host").agg(F.count(F.lit(1)).alias("n_records"),
                                       F.countDistinct("thread").alias("n_threads"))


def message_length_profile(records: DataFrame) -> DataFrame:
    """Per level: n, min_len, max_len, avg_len, p50, p99 of message length in code points.

    Exact percentiles without sorting a level's records on one task: lengths are first
    counted per (level, length), a table bounded by the number of distinct lengths, and the
    cumulative share is taken over that table.
    """
    lengths = records.select("level", F.length("message").cast("bigint").alias("len"))
    hist = lengths.groupBy("level", "len").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("level").orderBy("len").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("level")
    cum = hist.select("level", "len", "k", F.sum("k").over(w).alias("cum"), F.sum("k").over(total).alias("n"))
    return cum.groupBy("level").agg(
        F.first("n").cast("bigint").alias("n"),
        F.min("len").alias("min_len"), F.max("len").alias("max_len"),
        (F.sum(F.col("len") * F.col("k")) / F.first("n")).alias("avg_len"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("len"))).alias("p50"),
        F.min(F.when(F.col("cum") * 100 >= F.col("n") * 99, F.col("len"))).alias("p99"))


def longest_messages(records: DataFrame, k: int = 5, spread: int = 256) -> DataFrame:
    """The k longest messages of each level: level, rank, record_id, host, length.

    Two-phase top-k: first within (level, hash(record_id) mod ``spread``) groups, then over
    the at most k * spread survivors of each level, so a busy level is not one task.
    """
    base = records.select("level", "record_id", "host", F.length("message").cast("bigint").alias("length"))
    order = [F.col("length").desc(), F.col("record_id").asc()]
    part = F.pmod(F.xxhash64("record_id"), F.lit(spread))
    first = base.withColumn("_r", F.row_number().over(Window.partitionBy("level", part).orderBy(*order)))
    survivors = first.where(F.col("_r") <= k).drop("_r")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy("level").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("level", "rank", "record_id", "host", "length")


def pattern_share(records: DataFrame, keys: Sequence[str] = ("host", "level"), pattern: str = PATTERN,
                  with_max: bool = False) -> DataFrame:
    """Per key: n_records, n_with_pattern, share (and max_len of the longest instance)."""
    has = F.col("message").rlike(pattern)
    aggs = [F.count(F.lit(1)).alias("n_records"), F.sum(has.cast("bigint")).alias("n_with_pattern")]
    if with_max:
        aggs.append(F.max(longest_instance(F.col("message"), pattern)).alias("max_len"))
    out = records.groupBy(*keys).agg(*aggs)
    cols = [*keys, "n_records", "n_with_pattern", (F.col("n_with_pattern") / F.col("n_records")).alias("share")]
    return out.select(*cols, *(["max_len"] if with_max else []))


def host_day_level_cube(records: DataFrame) -> DataFrame:
    """Record counts over every subset of host, log_date and level (nulls mean all values)."""
    return records.cube("host", F.to_date(F.col("ts")).alias("log_date"), "level").agg(F.count(F.lit(1)).alias("n"))


def layout_agreement(records: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """level, n_a, n_b, equal: whitespace-token level counts of both rendered layouts."""
    names = list(dict.fromkeys(levels))

    def hits(layout: str):
        line = render_line(F.col("ts"), F.col("thread"), F.col("level"), F.col("logger"), F.col("message"), layout)
        return F.filter(whitespace_tokens(line), lambda t: t.isin(names))

    rows = records.select(F.explode(F.concat(
        F.transform(hits("A"), lambda t: F.struct(t.alias("level"), F.lit(1).alias("a"), F.lit(0).alias("b"))),
        F.transform(hits("B"), lambda t: F.struct(t.alias("level"), F.lit(0).alias("a"), F.lit(1).alias("b"))),
    )).alias("h")).select("h.*")
    out = rows.groupBy("level").agg(F.sum("a").cast("bigint").alias("n_a"), F.sum("b").cast("bigint").alias("n_b"))
    return out.withColumn("equal", F.col("n_a") == F.col("n_b"))
