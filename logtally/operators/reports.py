"""The four interval and level reports over log lines.

Counting rules (they count tokens, not a parsed log level):

- A hit is a token byte-equal to a level name. Tasks 1, 2 and 4 split at single spaces;
  Task 3 splits at runs of space, tab, LF, CR and form feed. Every equal token counts, so a
  level word inside a message is a hit too.
- Tasks 1 and 2 read the time from fixed positions of the line (see ``second_of_day``).
  A line with a hit and no readable time is quarantined and not counted.
- Buckets have no date: several days fold onto one clock.

All reports come from one grouped table of *cells*, so one scan of the input serves any
subset of them. A cell is (kind, bucket, level, n, len) and, for quarantined lines, the line
itself. Per input line the job computes only small values (hit arrays, second of day,
lengths), removes re-delivered copies on those, explodes them into cells and aggregates with
a map-side partial aggregate. The grouped result is small: at most one row per bucket and
level (seconds of day are at most 99*3600+99*60+99, so buckets are bounded) plus the
quarantined lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally import DEFAULT_ERROR_LEVEL, DEFAULT_INTERVAL, DEFAULT_LEVELS
from logtally.functions.patterns import PATTERN, longest_instance
from logtally.functions.text import (
    OTHER_WHITESPACE,
    last_space_token,
    space_tokens,
    strip_one_cr,
    utf16_length,
    whitespace_tokens,
)
from logtally.functions.times import label_of, second_of_day
from logtally.sources.lines import first_delivery, is_collected

KINDS = ("bucket", "error", "total", "last_token", "pattern", "quarantine")


def _no_strings() -> Column:
    return F.array().cast("array<string>")


def check_parameters(interval: int, levels: Sequence[str], error_level: str) -> None:
    """Rejects literal parameters no report can run with."""
    if not isinstance(interval, int) or interval < 1:
        raise ValueError(f"interval must be a whole number of seconds >= 1, got {interval!r}")
    if not levels or any(level is None or level == "" for level in levels):
        raise ValueError(f"levels must be a non-empty list of names, got {levels!r}")
    if not error_level:
        raise ValueError("error_level must be a non-empty name")


def _as_names(levels: Sequence[str] | Column) -> Column:
    if isinstance(levels, Column):
        return F.array_distinct(levels)
    return F.array(*[F.lit(v) for v in dict.fromkeys(levels)]).cast("array<string>")


def _as_value(value: object) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def line_facts(
    lines: DataFrame,
    kinds: Iterable[str],
    levels: Sequence[str] | Column = DEFAULT_LEVELS,
    error_level: str | Column | None = DEFAULT_ERROR_LEVEL,
    pattern: str = PATTERN,
    by: Sequence[str] = (),
    copies_of: Sequence[str] = (),
    dedupe: bool | None = None,
) -> DataFrame:
    """Small per-line values the reports need, one row per line (copies removed).

    ``lines`` has a ``line`` column; when it also has ``source``, ``line_no`` and
    ``received_at`` it is a collected table and only the earliest copy of each line counts.
    ``levels`` and ``error_level`` may be columns, so that one pass serves rows with
    different parameters (``by`` then holds the column that tells them apart); ``error_level`` may
    be None if the levels hold it. When one line
    is present once per value of some columns on purpose, ``copies_of`` names them and
    copies are removed within each value. ``dedupe=False`` skips the copy removal for an
    input that already has one row per line (the ingested clean line table), saving a shuffle.
    Columns: the line key, ``by``, hits (space tokens equal to a level or the error level)
    and, as requested, sec, ws_hits, last_len, pat_len, bad_line.
    """
    kinds = set(kinds)
    keys = [c for c in ("source", "line_no", "received_at") if c in lines.columns]
    carried = [c for c in by if c not in keys]
    # Names are only looked up, so repeated ones may stay: removing them would cost every line.
    level_names = levels if isinstance(levels, Column) else _as_names(levels)
    names = level_names if error_level is None else F.concat(level_names, F.array(_as_value(error_level).cast("string")))
    # Each step reads the columns of the one before, so that no line is cut and no list of names made twice.
    staged = lines.select(*keys, *carried, strip_one_cr(F.col("line")).alias("_text"), level_names.alias("_level_names"), names.alias("_hit_names"))
    line, level_names = F.col("_text"), F.col("_level_names")
    hits = F.coalesce(F.filter(space_tokens(line), lambda t: F.array_contains("_hit_names", t)), _no_strings())
    staged = staged.withColumn("hits", hits)
    if kinds & {"bucket", "error", "quarantine"}:
        staged = staged.withColumn("_sec", second_of_day(line))
    hits = F.col("hits")
    cols: dict[str, Column] = {"hits": hits}
    staged = staged.withColumn("_level_hits", hits if error_level is None else F.filter(hits, lambda t: F.array_contains(level_names, t)))
    level_hit = F.size("_level_hits") > 0
    if kinds & {"bucket", "error", "quarantine"}:
        cols["sec"] = F.col("_sec")
    if "total" in kinds:
        # without other whitespace both ways of cutting find the same names, unless one is empty
        cut = line.rlike(OTHER_WHITESPACE) | F.array_contains(level_names, "")
        ws = F.when(cut, F.filter(whitespace_tokens(line), lambda t: F.array_contains(level_names, t))).otherwise(F.col("_level_hits"))
        cols["ws_hits"] = F.coalesce(ws, _no_strings())
    if "last_token" in kinds:
        cols["last_len"] = F.when(level_hit, utf16_length(last_space_token(line)))
    if "pattern" in kinds:
        cols["pat_len"] = F.when(level_hit, longest_instance(line, pattern))
    if "quarantine" in kinds:
        cols["bad_line"] = F.when((F.size(hits) > 0) & F.col("_sec").isNull(), line)
    facts = staged.select(*keys, *carried, *[c.alias(name) for name, c in cols.items()])
    if is_collected(lines) if dedupe is None else dedupe:
        facts = first_delivery(facts, [*carried, *cols], extra_key=copies_of)
    return facts


def _cell(kind: str, level: Column | None = None, bucket: Column | None = None,
          n: Column | None = None, length: Column | None = None,
          source: Column | None = None, line_no: Column | None = None, line: Column | None = None) -> Column:
    def typed(c: Column | None, t: str) -> Column:
        return (F.lit(None) if c is None else c).cast(t)

    return F.struct(
        F.lit(kind).alias("kind"),
        typed(bucket, "bigint").alias("bucket"),
        typed(level, "string").alias("level"),
        typed(n, "bigint").alias("n"),
        typed(length, "bigint").alias("len"),
        typed(source, "string").alias("source"),
        typed(line_no, "bigint").alias("line_no"),
        typed(line, "string").alias("line"),
    )


def report_cells(
    lines: DataFrame,
    kinds: Iterable[str] = KINDS,
    interval: int | Column = DEFAULT_INTERVAL,
    levels: Sequence[str] | Column = DEFAULT_LEVELS,
    error_level: str | Column = DEFAULT_ERROR_LEVEL,
    pattern: str = PATTERN,
    by: Sequence[str] = (),
    copies_of: Sequence[str] = (),
    dedupe: bool | None = None,
) -> DataFrame:
    """The grouped cells of the requested report kinds (see the module docstring).

    Columns: ``by``, kind, bucket, level, source, line_no, line, n, len. Parameters given as
    columns are evaluated per input row and kept as ``_interval``, ``_levels`` and
    ``_error_level``; literal parameters are checked first. ``dedupe`` as in ``line_facts``.
    """
    kinds = set(kinds)
    unknown = kinds - set(KINDS)
    if unknown:
        raise ValueError(f"unknown report kinds {sorted(unknown)}")
    if not any(isinstance(v, Column) for v in (interval, levels, error_level)):
        check_parameters(interval, levels, error_level)
    params = {}
    for name, value in (("_interval", interval), ("_levels", levels), ("_error_level", error_level)):
        if isinstance(value, Column):
            params[name] = value
    source = lines.select("*", *[v.alias(k) for k, v in params.items()]) if params else lines
    lv = F.col("_levels") if "_levels" in params else levels
    el = F.col("_error_level") if "_error_level" in params else error_level
    iv = F.col("_interval") if "_interval" in params else F.lit(interval)
    facts = line_facts(source, kinds, lv, el, pattern, by=[*by, *params], copies_of=copies_of, dedupe=dedupe)
    level_names = _as_names(F.col("_levels") if "_levels" in params else levels)
    error_name = _as_value(F.col("_error_level") if "_error_level" in params else error_level)
    hits = F.col("hits")
    level_hits = F.filter(hits, lambda t: F.array_contains(level_names, t))
    one = F.lit(1)
    parts: list[Column] = []
    if "bucket" in kinds or "error" in kinds:
        sec = F.col("sec")
        bucket = F.floor(sec / iv).cast("bigint")
        if "bucket" in kinds:
            made = F.transform(level_hits, lambda lvl: _cell("bucket", lvl, bucket, one))
            parts.append(F.filter(made, lambda _: sec.isNotNull()))
        if "error" in kinds:
            err = F.filter(hits, lambda t: t == error_name)
            made = F.transform(err, lambda lvl: _cell("error", lvl, bucket, one))
            parts.append(F.filter(made, lambda _: sec.isNotNull()))
    if "total" in kinds:
        parts.append(F.transform(F.col("ws_hits"), lambda lvl: _cell("total", lvl, n=one)))
    if "last_token" in kinds:
        made = F.transform(F.array_distinct(level_hits), lambda lvl: _cell("last_token", lvl, length=F.col("last_len")))
        parts.append(made)
    if "pattern" in kinds:
        made = F.transform(F.array_distinct(level_hits), lambda lvl: _cell("pattern", lvl, length=F.col("pat_len")))
        parts.append(F.filter(made, lambda c: c["len"].isNotNull()))
    if "quarantine" in kinds:
        src = F.col("source") if "source" in facts.columns else None
        num = F.col("line_no") if "line_no" in facts.columns else None
        made = F.array(_cell("quarantine", n=one, source=src, line_no=num, line=F.col("bad_line")))
        parts.append(F.filter(made, lambda c: c["line"].isNotNull()))
    keys = [*by, *params]
    cells = facts.select(*keys, F.explode(F.concat(*parts)).alias("c")).select(*keys, "c.*")
    if "quarantine" in kinds:
        grouped = cells.groupBy(*keys, "kind", "bucket", "level", "source", "line_no", "line")
    else:
        # Without quarantined lines the line fields are always null: keep them out of the key.
        grouped = cells.groupBy(*keys, "kind", "bucket", "level")
    out = grouped.agg(F.sum("n").alias("n"), F.max("len").alias("len"))
    if "quarantine" not in kinds:
        out = out.select(*keys, "kind", "bucket", "level", F.lit(None).cast("string").alias("source"),
                         F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"), "n", "len")
    return out


# -- reading reports out of the cells -------------------------------------------------------

def bucket_counts_of(cells: DataFrame, kind: str = "bucket") -> DataFrame:
    """Stage one of Task 1 (or of Task 2 with ``kind="error"``): bucket, level, n."""
    return cells.where(F.col("kind") == kind).select("bucket", "level", "n")


def with_bucket_label(counts: DataFrame, interval: int) -> DataFrame:
    """Adds ``label``: the bucket's start as unpadded ``H:M:S``."""
    return counts.withColumn("label", label_of(F.col("bucket") * F.lit(interval)))


def distribution_of(cells: DataFrame, interval: int) -> DataFrame:
    """Task 1: label, level, n (plus the numeric bucket for time order)."""
    return with_bucket_label(bucket_counts_of(cells), interval).select("label", "level", "n", "bucket")


def rank_intervals(error_counts: DataFrame, interval: int) -> DataFrame:
    """Task 2 from its stage-one counts: position by n descending, ties by bucket.

    The numbering window has no partition key, so it runs on one task; its input is the
    aggregated bucket table, bounded by the number of buckets in a day's clock.
    """
    ranked = with_bucket_label(error_counts, interval)
    order = Window.orderBy(F.col("n").desc(), F.col("bucket").asc())
    return ranked.select(
        F.row_number().over(order).cast("bigint").alias("position"), "n", "label", "level", "bucket"
    )


def totals_of(cells: DataFrame) -> DataFrame:
    """Task 3: level, n."""
    return cells.where(F.col("kind") == "total").select("level", "n")


def max_len_of(cells: DataFrame, kind: str = "last_token") -> DataFrame:
    """Task 4: level, max_len (the last-token kind or the pattern kind)."""
    return cells.where(F.col("kind") == kind).select("level", F.col("len").alias("max_len"))


def quarantine_of(cells: DataFrame) -> DataFrame:
    """Lines with a hit and no readable time: source, line_no, line."""
    return cells.where(F.col("kind") == "quarantine").select("source", "line_no", "line")


# -- one-report conveniences --------------------------------------------------------------------

def bucket_level_counts(lines: DataFrame, interval: int = DEFAULT_INTERVAL,
                        levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Hits per time-of-day bucket and level: bucket, level, n."""
    return bucket_counts_of(report_cells(lines, {"bucket"}, interval, levels))


def bucket_error_counts(lines: DataFrame, interval: int = DEFAULT_INTERVAL,
                        error_level: str = DEFAULT_ERROR_LEVEL) -> DataFrame:
    """Hits of one level per bucket: bucket, level, n."""
    return bucket_counts_of(report_cells(lines, {"error"}, interval, [error_level], error_level), "error")


def level_distribution(lines: DataFrame, interval: int = DEFAULT_INTERVAL,
                       levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Task 1: label, level, n, bucket."""
    return distribution_of(report_cells(lines, {"bucket"}, interval, levels), interval)


def error_ranking(lines: DataFrame, interval: int = DEFAULT_INTERVAL,
                  error_level: str = DEFAULT_ERROR_LEVEL) -> DataFrame:
    """Task 2: position, n, label, level, bucket; every bucket with a hit, no limit."""
    return rank_intervals(bucket_error_counts(lines, interval, error_level), interval)


def level_totals(lines: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Task 3: level, n over whitespace tokens; the time is never read."""
    return totals_of(report_cells(lines, {"total"}, levels=levels))


def max_last_token_length(lines: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Task 4, last-token form: longest last space token (UTF-16 units) per level."""
    return max_len_of(report_cells(lines, {"last_token"}, levels=levels))


def max_pattern_length(lines: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS,
                       pattern: str = PATTERN) -> DataFrame:
    """Task 4, pattern form: longest pattern instance per level; levels without one are absent."""
    return max_len_of(report_cells(lines, {"pattern"}, levels=levels, pattern=pattern), "pattern")


def malformed_time_lines(lines: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """Lines that have a hit but no readable time: source, line_no, line."""
    return quarantine_of(report_cells(lines, {"quarantine"}, levels=levels, error_level=levels[0]))
