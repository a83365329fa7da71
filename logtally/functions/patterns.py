"""The injected message pattern and how its instances are found."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern the log simulator injects into messages: 5 to 15 three-character groups.
PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"


def pattern_instances(text: Column, pattern: str = PATTERN) -> Column:
    """All matches, left to right without overlap, each as long as the pattern allows."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def longest_instance(text: Column, pattern: str = PATTERN) -> Column:
    """Length in characters of the longest match, or null when there is none."""
    return F.when(
        text.rlike(pattern),
        F.array_max(F.transform(pattern_instances(text, pattern), lambda m: F.length(m))).cast("bigint"),
    )


def instance_starts(text: Column, pattern: str = PATTERN) -> Column:
    """Array of (start, instance) for every match; start is 1-based in code points.

    The text between matches comes from splitting at the same pattern, so the start of match
    i is one plus the lengths of the i+1 pieces and i matches before it.
    """
    pieces = F.split(text, pattern)
    found = pattern_instances(text, pattern)

    def start(instance: Column, i: Column) -> Column:
        before = F.aggregate(F.slice(pieces, 1, i + 1), F.lit(0), lambda acc, p: acc + F.length(p))
        earlier = F.aggregate(F.slice(found, 1, i), F.lit(0), lambda acc, p: acc + F.length(p))
        return F.struct((before + earlier + 1).cast("bigint").alias("start"), instance.alias("instance"))

    return F.transform(found, start)
