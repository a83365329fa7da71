"""Report run requests: validation and selection of each run's input lines by glob."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally import DEFAULT_ERROR_LEVEL, DEFAULT_LEVELS
from logtally.operators.reports import line_facts
from logtally.session import stored


def glob_prefix(glob: Column) -> Column:
    """The fixed part of a glob: the text before its first ``*``."""
    return F.substring_index(glob, "*", 1)


def glob_regex(glob: Column) -> Column:
    """A regular expression for a glob.

    ``*`` matches any run of characters except ``/``; every other character matches itself;
    a glob ending in ``/`` names a folder and matches every path below it.
    """
    quoted = F.concat(F.lit("\\Q"), F.regexp_replace(glob, "\\*", "\\\\E[^/]*\\\\Q"), F.lit("\\E"))
    tail = F.when(glob.endswith("/"), F.lit(".*")).otherwise(F.lit(""))
    return F.concat(F.lit("^"), quoted, tail, F.lit("\\z"))


def validate_requests(runs: DataFrame) -> DataFrame:
    """run_id, valid, reason (the first rule that fails, null when valid), plus the run."""
    levels = F.col("levels")
    prefix = glob_prefix(F.col("input_glob"))
    out = F.col("out_dir")
    reason = (
        F.when(F.col("interval_s").isNull() | (F.col("interval_s") < 1), "interval_s must be at least 1")
        .when(levels.isNotNull() & (F.size(levels) == 0), "levels is an empty list")
        .when(levels.isNotNull() & F.exists(levels, lambda v: v.isNull()), "levels holds a null name")
        .when(F.col("error_level").isNotNull() & (F.col("error_level") == ""), "error_level is empty")
        .when(out.startswith(prefix) | prefix.startswith(out), "output folder overlaps the input")
    )
    return runs.select("*", reason.isNull().alias("valid"), reason.alias("reason"))


def effective_runs(runs: DataFrame) -> DataFrame:
    """Valid runs with defaults applied: run_id, input_glob, out_dir, interval_s, levels, error_level, requested_at."""
    valid = validate_requests(runs).where(F.col("valid"))
    default_levels = F.array(*[F.lit(v) for v in DEFAULT_LEVELS])
    return valid.select(
        "run_id", "input_glob", "out_dir", F.col("interval_s").cast("int").alias("interval_s"),
        F.array_distinct(F.coalesce(F.col("levels"), default_levels)).alias("levels"),
        F.coalesce(F.col("error_level"), F.lit(DEFAULT_ERROR_LEVEL)).alias("error_level"), "requested_at")


def glob_shape(glob: Column) -> Column:
    """A glob's path with ``*`` for each ``*`` segment and ``=`` for each fixed one; a closing
    ``/`` is kept. Null for globs with a wildcard inside a segment."""
    mixed = F.exists(F.split(glob, "/"), lambda seg: seg.contains("*") & (seg != "*"))
    shape = F.regexp_replace(glob, "[^/*]+", "=")
    return F.when(~mixed, shape)


def _shape_key(source: Column, shape: str) -> Column:
    """The glob of a shape that would match a source, or null."""
    folder, parts = shape.endswith("/"), F.split(source, "/")
    mask = shape.rstrip("/").split("/")
    segs = [F.lit("*") if m == "*" else F.try_element_at(parts, F.lit(i + 1)) for i, m in enumerate(mask)]
    key = F.concat(F.concat_ws("/", *segs), F.lit("/" if folder else ""))
    return F.when(F.size(parts) > len(mask) if folder else F.size(parts) == len(mask), key)


def sources_of_runs(sources: DataFrame, runs: DataFrame) -> DataFrame:
    """Every (source, run) pair whose source matches the run's glob, with the run's columns.

    Globs made of fixed and ``*`` segments are matched by key: each source gets one key per
    distinct glob shape in use, the source with ``*`` in the shape's places. The shapes are all
    that reaches the driver. Globs with wildcards inside a segment are tried against every source
    that shares their fixed first folder.
    """
    shaped = runs.withColumn("_shape", glob_shape(F.col("input_glob")))
    shapes = [r[0] for r in shaped.where("_shape is not null").select("_shape").distinct().collect()]
    keys = F.filter(F.array(*[_shape_key(F.col("source"), s) for s in sorted(shapes)]).cast("array<string>"), lambda k: k.isNotNull())
    keyed = sources.select("source", F.explode(F.array_distinct(keys)).alias("input_glob"))
    plain = keyed.join(shaped.where("_shape is not null").drop("_shape"), "input_glob")
    odd = shaped.where("_shape is null").drop("_shape").withColumn("_regex", glob_regex(F.col("input_glob")))
    first = F.substring_index("input_glob", "/", 1)
    folders = sources.select("source", F.explode(F.array(F.substring_index("source", "/", 1), F.lit("*"))).alias("_folder"))
    odd = odd.withColumn("_folder", F.when(first.contains("*"), "*").otherwise(first))
    tried = folders.join(odd, "_folder").where("source rlike _regex").drop("_folder", "_regex")
    return plain.unionByName(tried)


def selected_lines(lines: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The small values of every line that a run selects, read once for all runs, and the globs of each file.

    Returns ``(facts, files)``: the columns of ``line_facts`` for all names that a run of the file asks
    for, and source, input_glob, _times for each glob that selects a file. Runs may share a glob, so
    what follows grows with the distinct globs of a file and not with its runs.
    """
    globs = runs.groupBy("input_glob").agg(
        F.array_distinct(F.flatten(F.collect_set(F.array_union("levels", F.array("error_level"))))).alias("_names"),
        F.collect_set("requested_at").alias("_times"))
    files = stored(sources_of_runs(lines.select("source").distinct(), globs), "globs-of-sources")
    asked = files.groupBy("source").agg(F.array_distinct(F.flatten(F.collect_set("_names"))).alias("_names"))
    facts = line_facts(lines.join(asked, "source"), {"bucket", "total", "last_token", "quarantine"}, F.col("_names"), None)
    return facts, files.select("source", "input_glob", "_times")


def glob_counts(facts: DataFrame, files: DataFrame, by_request: bool = False, by_second: bool = True) -> DataFrame:
    """Tokens by glob, second and name: input_glob, _missed, sec, name, n, n_split, len.

    ``n`` counts tokens between single spaces, ``n_split`` those between runs of whitespace; ``len`` is
    the longest last token. With ``by_request``, ``_missed`` is the latest request for the glob that
    the lines came too late for; else it is null. Without ``by_second``, all lines of a glob are counted together and ``sec`` is null.
    """
    def tokens(found: str, n: int, n_split: int) -> Column:
        return F.transform(found, lambda t: F.struct(t.alias("name"), F.lit(n).alias("n"), F.lit(n_split).alias("n_split")))

    found = F.when(F.col("hits") == F.col("ws_hits"), tokens("hits", 1, 1)).otherwise(F.concat(tokens("hits", 1, 0), tokens("ws_hits", 0, 1)))
    missed = F.array_max(F.filter("_times", lambda t: t < F.col("received_at"))) if by_request else F.lit(None).cast("timestamp_ntz")
    second = F.col("sec") if by_second else F.lit(None).cast("bigint")
    rows = facts.select("source", "received_at", "sec", "last_len", F.explode(found).alias("t")).join(files, "source")
    rows = rows.select("input_glob", missed.alias("_missed"), second.alias("sec"), "t.*", F.when(F.col("t.n") > 0, F.col("last_len")).alias("len"))
    return rows.groupBy("input_glob", "_missed", "sec", "name").agg(F.sum("n").alias("n"), F.sum("n_split").alias("n_split"), F.max("len").alias("len"))


def run_cells(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """The report cells of every run, from the ``glob_counts`` of all globs.

    Runs with one glob and interval share their buckets. Returns run_id, out_dir, _interval, kind,
    bucket, level, n, len, and the same two values of the lines that were there when the run was
    requested: n_before, len_before (null if there were none).
    """
    counts = stored(counts, "glob-counts")
    widths = runs.select("input_glob", "interval_s").distinct()
    shared = ["input_glob", "interval_s", "kind", "name", "bucket"]
    bucket = F.floor(F.col("sec") / F.col("interval_s")).cast("bigint").alias("bucket")
    timed = counts.where("n > 0 and sec is not null").join(widths, "input_glob").select("input_glob", "interval_s", F.lit("bucket").alias("kind"), "name", bucket, "_missed", "n")
    timed = timed.groupBy(*shared, "_missed").agg(F.sum("n").alias("n")).withColumn("len", F.lit(None).cast("bigint"))
    whole = counts.groupBy("input_glob", "name", "_missed").agg(F.sum("n_split").alias("n"), F.max("len").alias("len")).join(widths, "input_glob")
    whole = whole.withColumn("bucket", F.lit(None).cast("bigint"))
    totals = whole.where("n > 0").withColumn("kind", F.lit("total")).withColumn("len", F.lit(None).cast("bigint"))
    lengths = whole.where("len is not null").withColumn("kind", F.lit("last_token")).withColumn("n", F.lit(None).cast("bigint"))
    parts = timed.unionByName(totals).unionByName(lengths)
    cells = parts.groupBy(*shared).agg(F.sum("n").alias("n"), F.max("len").alias("len"), F.collect_list(F.struct("_missed", "n", "len")).alias("_parts"))

    before = F.filter("_parts", lambda p: ~F.coalesce(p["_missed"] >= F.col("requested_at"), F.lit(False)))
    wanted, is_error = F.array_contains("levels", F.col("name")), F.col("name") == F.col("error_level")
    kinds = F.array(F.when(wanted, F.col("kind")), F.when((F.col("kind") == "bucket") & is_error, "error"))
    found = cells.join(runs, ["input_glob", "interval_s"]).withColumn("_before", before)
    n_before = F.aggregate("_before", F.lit(None).cast("bigint"), lambda s, p: F.coalesce(s + p["n"], s, p["n"]))
    return found.select(
        "run_id", "out_dir", F.col("interval_s").alias("_interval"), F.explode(F.array_compact(kinds)).alias("kind"), "bucket", F.col("name").alias("level"),
        "n", "len", n_before.alias("n_before"), F.array_max(F.transform("_before", lambda p: p["len"])).alias("len_before"))


def asks_for(names: Column) -> Column:
    """Whether a run counts one of some names."""
    return F.arrays_overlap(names, F.array_union("levels", F.array("error_level")))


def quarantined_lines(facts: DataFrame, files: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's lines with a hit and no readable time: run_id, out_dir, source, line_no, line, n."""
    bad = facts.where("bad_line is not null").join(files, "source").join(runs, "input_glob").where(asks_for(F.col("hits")))
    return bad.select("run_id", "out_dir", "source", "line_no", F.col("bad_line").alias("line"), F.lit(1).cast("bigint").alias("n"))
