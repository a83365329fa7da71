"""Approximate aggregates for very large record sets, each with a stated error bound."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def approx_distinct(df: DataFrame, key: str, col: str, rsd: float = 0.005) -> DataFrame:
    """key and an estimate of the distinct non-null values of ``col`` (HyperLogLog++).

    With rsd = 0.005 a 3% bound holds at six standard errors.
    """
    return df.groupBy(key).agg(F.approx_count_distinct(col, rsd).alias("n"))


def length_quantiles(df: DataFrame, key: str, col: str, accuracy: int = 10_000) -> DataFrame:
    """Per key: n and the 50th, 90th and 99th percentiles of ``length(col)`` in one pass.

    ``percentile_approx`` returns values that occur in the data with a rank error of at most
    n / accuracy.
    """
    lengths = F.length(F.col(col)).cast("bigint")
    q = F.percentile_approx(lengths, [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(key, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def _frequent_items(column: str, counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        running = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            running = running.add(counts, fill_value=0)
            if len(running) > 2 * counters:
                cut = running.nlargest(counters + 1).iloc[-1]
                running = running - cut
                running = running[running > 0]
        yield pd.DataFrame({column: running.index.astype(object)})

    return summarize


def heavy_hitters(df: DataFrame, column: str, share: float = 0.001) -> DataFrame:
    """Values held by more than ``share`` of all rows, with their exact counts.

    Step one keeps, in every partition, a bounded summary of frequent values (Misra-Gries
    counters, merged batch by batch). A value above ``share`` of all rows is above ``share``
    of some partition, and such a value survives that partition's summary, so the union of
    summaries holds every answer. Step two counts the candidates exactly with a semi join;
    no value other than a candidate is shuffled. Returns ``column`` and n.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie between 0 and 1")
    total = df.count()
    counters = math.ceil(2 / share)
    schema = StructType([StructField(column, StringType(), True)])
    candidates = df.select(column).mapInPandas(_frequent_items(column, counters), schema).distinct()
    exact = df.select(column).join(candidates, column, "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return exact.where(F.col("n") > F.lit(share * total))
