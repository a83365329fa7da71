"""Line-level operators: token rows, time filters, shapes, patterns and word counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally import DEFAULT_LEVELS
from logtally.functions.patterns import PATTERN, instance_starts
from logtally.functions.text import space_tokens, whitespace_tokens
from logtally.functions.times import STRICT_TIME
from logtally.operators.records import with_record


def level_hit_array(line: Column, levels: Sequence[str] = DEFAULT_LEVELS) -> Column:
    """Array of (token_index, level) for the space tokens of a line equal to a level name."""
    names = list(dict.fromkeys(levels))
    indexed = F.transform(space_tokens(line), lambda t, i: F.struct(i.cast("bigint").alias("token_index"), t.alias("level")))
    return F.filter(indexed, lambda x: x["level"].isin(names))


def level_hit_rows(lines: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """One row per space token equal to a level name: source, line_no, token_index, level.

    ``token_index`` is the 0-based position in the split at single spaces. ``lines`` has
    either ``line`` (one row per line) or a precomputed ``hits`` column (see
    ``level_hit_array``).
    """
    hits = F.col("hits") if "hits" in lines.columns else level_hit_array(F.col("line"), levels)
    return (lines.select("source", "line_no", F.explode(hits).alias("h"))
            .select("source", "line_no", "h.token_index", "h.level"))


def filter_timestamped(lines: DataFrame, pattern: str = STRICT_TIME) -> DataFrame:
    """Lines whose start matches ``pattern`` (by default a well-formed time of day)."""
    return lines.where(F.col("line").isNotNull() & F.col("line").rlike(pattern))


# Shapes of a line, in the order they are tried.
SHAPES = ("null", "record_b", "record_a", "continuation", "blank", "tabbed", "other")
CONTINUATION = "^(\\t|Caused by: )"
TABBED = "^[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}\\t"


def shape_of(record: Column, line: Column) -> Column:
    """The first of SHAPES that fits a line, given its parsed record (null when none)."""
    return (F.when(line.isNull(), "null")
            .when(record.isNotNull() & record["logger"].isNotNull(), "record_b")
            .when(record.isNotNull(), "record_a")
            .when(line.rlike(CONTINUATION), "continuation")
            .when(line.rlike("^ *\\z"), "blank")
            .when(line.rlike(TABBED), "tabbed")
            .otherwise("other"))


def with_line_shape(lines: DataFrame) -> DataFrame:
    """Adds ``shape``: the first of SHAPES that fits the line."""
    return with_record(lines).withColumn("shape", shape_of(F.col("_rec"), F.col("line"))).drop("_rec")


def line_shape_profile(lines: DataFrame) -> DataFrame:
    """host, shape, n: how many lines of each host have each shape."""
    return with_line_shape(lines).groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"))


def pattern_instance_array(line: Column, pattern: str = PATTERN) -> Column:
    """Array of (start, instance) of a line's pattern matches; empty when there is none."""
    return F.when(line.rlike(pattern), instance_starts(line, pattern)).otherwise(
        F.array().cast("array<struct<start:bigint,instance:string>>"))


def pattern_instance_rows(lines: DataFrame, pattern: str = PATTERN) -> DataFrame:
    """One row per pattern match: source, line_no, start (1-based, code points), instance.

    ``lines`` has either ``line`` or a precomputed ``found`` column (see
    ``pattern_instance_array``).
    """
    found = F.col("found") if "found" in lines.columns else pattern_instance_array(F.col("line"), pattern)
    return (lines.select("source", "line_no", F.explode(found).alias("m"))
            .select("source", "line_no", "m.start", "m.instance"))


def token_counts(lines: DataFrame) -> DataFrame:
    """token, n over whitespace tokens of all lines (a word count with map-side combine)."""
    tokens = lines.where(F.col("line").isNotNull()).select(F.explode(whitespace_tokens(F.col("line"))).alias("token"))
    return tokens.where(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_tokens(lines: DataFrame, k: int = 1000) -> DataFrame:
    """rank, token, n for the k most frequent tokens; ties by the token's bytes.

    The limit runs as a per-partition top-k followed by a merge of k rows per partition.
    """
    top = token_counts(lines).orderBy(F.col("n").desc(), F.col("token")).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("token"))
    return top.select(F.row_number().over(order).cast("bigint").alias("rank"), "token", "n")


def mention_counts(message: Column, levels: Sequence[str] = DEFAULT_LEVELS) -> Column:
    """Array of (mentioned, k): each level name among a message's space tokens and its count."""
    names = list(dict.fromkeys(levels))
    hits = F.filter(space_tokens(message), lambda t: t.isin(names))
    return F.transform(F.array_distinct(hits), lambda m: F.struct(
        m.alias("mentioned"), F.size(F.filter(hits, lambda t: t == m)).alias("k")))


def level_mentions(records: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """level, mentioned, n, n_records: level names appearing as space tokens in messages.

    Each record contributes one row per distinct mentioned name with its token count, so no
    shuffle is needed before the final grouped count. ``records`` has either ``message`` or
    a precomputed ``mentions`` column (see ``mention_counts``).
    """
    counts = F.col("mentions") if "mentions" in records.columns else mention_counts(F.col("message"), levels)
    rows = records.select("level", F.explode(counts).alias("m")).select("level", "m.mentioned", "m.k")
    return rows.groupBy("level", "mentioned").agg(
        F.sum("k").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_records"))
