"""Numbering rows in a total order without putting a whole group on one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.session import work_root


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position",
                slices: int = 64) -> DataFrame:
    """Adds ``name`` = row_number() over (partition by ``group`` order by ``order``).

    Rows are range-partitioned by (group, order) into ``slices`` contiguous slices and numbered
    within each. That table is checkpointed once, because the bounds of the slices are sampled
    anew whenever the partitioning runs again. The sizes read from it give every slice the number
    of rows of its group in the slices before. No task holds more than one slice, however large
    a group is. Rows with equal keys may take either of their numbers; null groups are groups.
    """
    work_root(df.sparkSession)
    keys = [f"_o{i}" for i in range(len(order))]
    local = (df.select("*", *[c.alias(k) for c, k in zip(order, keys)])
             .repartitionByRange(slices, *group, *keys)
             .withColumn("_slice", F.spark_partition_id())
             .withColumn("_local", F.row_number().over(Window.partitionBy("_slice", *group).orderBy(*keys)))
             .drop(*keys).checkpoint(eager=True))
    same = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]
    sizes = local.groupBy(F.col("_slice").alias("_of"), *same).agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(*[f"_g{i}" for i in range(len(group))]).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    match = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)],
                   F.col("_slice") == F.col("_of"))
    return (local.join(offsets, match).withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .select(*df.columns, name))
