"""Repeatable random draws: a hash of (seed, row id, purpose, index) instead of a random state.

``rand(seed)`` depends on how rows are split into partitions, so the same settings would give
different tables on different clusters. A draw here is Spark's 64-bit xxHash of its inputs,
so equal inputs give equal draws on any cluster and in any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_53 = float(1 << 53)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def draw_bits(seed: Column, row_id: Column, purpose: str, *index) -> Column:
    """A non-negative 53-bit integer draw."""
    h = F.xxhash64(seed.cast("bigint"), row_id.cast("bigint"), F.lit(purpose), *[_lit(i).cast("bigint") for i in index])
    return F.pmod(h, F.lit(1 << 53))


def draw_unit(seed: Column, row_id: Column, purpose: str, *index) -> Column:
    """A double uniform on [0, 1)."""
    return draw_bits(seed, row_id, purpose, *index) / F.lit(TWO_POW_53)


def draw_below(seed: Column, row_id: Column, purpose: str, bound: Column, *index) -> Column:
    """An integer uniform on [0, bound) for a positive bound."""
    return F.pmod(draw_bits(seed, row_id, purpose, *index), bound.cast("bigint"))
