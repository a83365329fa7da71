"""The log simulator's data rules as table operators.

Settings are validated and given their defaults as column expressions; the generator then
expands each valid setting into ``n`` rows without a loop on the Spark driver: a small table of
(setting, block of 100,000 ids) rows is spread over the cluster and each block is expanded
into its ids, so the work grows with ``n`` and runs in parallel.

Every random choice is a hash of (seed, id, purpose, index) (see ``functions.draws``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.draws import draw_below, draw_bits, draw_unit
from logtally.functions.patterns import PATTERN
from logtally.functions.times import plus_micros

# The level names the simulator looks up in its ranges, and the defaults of absent settings.
RANGE_NAMES = ("error", "warn", "debug", "info")
DEFAULTS = {"min_len": 10, "len_span": 50, "frequency": 0.05, "max_count": 0, "period_ms": 1000,
            "duration_minutes": 0, "pattern": PATTERN}
MIN_LEN_FLOOR = 10
START = "2026-03-02 00:00:00"
BLOCK = 100_000
MAX_PARTITIONS = 20_000

# A pattern the generator can draw from: alternatives of bracketed ranges under one repeat.
GENERABLE = "^\\((\\[.-.\\])+(\\|(\\[.-.\\])+)*\\)\\{[0-9]+,[0-9]+\\}\\z"


def effective_ranges(ranges: Column) -> Column:
    """The ranges with the four known names, each with its ends in ascending order.

    A range with a null end keeps both ends null, so validation can reject it.
    """
    named = F.filter(ranges, lambda r: r["name"].isin(list(RANGE_NAMES)))
    def ends(r: Column) -> Column:
        both = r["lo"].isNotNull() & r["hi"].isNotNull()
        return F.struct(r["name"].alias("name"), F.when(both, F.least(r["lo"], r["hi"])).alias("lo"),
                        F.when(both, F.greatest(r["lo"], r["hi"])).alias("hi"))

    return F.transform(named, ends)


def _range_problem(ranges: Column) -> Column:
    eff = effective_ranges(ranges)
    def named(name: str) -> Column:
        return F.size(F.filter(eff, lambda r: r["name"] == F.lit(name)))

    counts = [named(n) for n in RANGE_NAMES]
    bad_names = F.lit(False)
    for c in counts:
        bad_names = bad_names | (c != 1)
    null_end = F.exists(eff, lambda r: r["lo"].isNull() | r["hi"].isNull())
    nested = F.exists(eff, lambda a: F.exists(eff, lambda b: (a["name"] != b["name"])
                                              & (b["lo"] <= a["lo"]) & (a["hi"] <= b["hi"])))
    return (F.when(ranges.isNull() | bad_names, "a level range is missing or repeated")
            .when(null_end, "a level range has a null end")
            .when(nested, "a level range lies within another or two ranges are identical"))


def validate_settings(settings: DataFrame) -> DataFrame:
    """Settings with defaults applied, ``valid``, ``reason`` and the row count ``n``."""
    def eff(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(DEFAULTS[name]))

    period = eff("period_ms").cast("bigint")
    max_count = eff("max_count").cast("bigint")
    span = eff("len_span").cast("int")
    reason = (F.when(period < 0, "period_ms is negative")
              .when(span < 1, "len_span is below 1")
              .when((max_count == 0) & (period == 0), "neither a count nor a period")
              .otherwise(_range_problem(F.col("ranges"))))
    valid = reason.isNull()
    n = F.when(max_count > 0, max_count).otherwise(
        F.floor(eff("duration_minutes").cast("bigint") * 60000 / period).cast("bigint"))
    return settings.select(
        "setting_id", valid.alias("valid"), reason.alias("reason"),
        F.greatest(eff("min_len").cast("int"), F.lit(MIN_LEN_FLOOR)).alias("min_len"),
        span.alias("len_span"), eff("frequency").cast("double").alias("frequency"),
        F.col("seed").cast("bigint").alias("seed"), period.alias("period_ms"),
        eff("pattern").alias("pattern"), F.when(valid, n).alias("n"),
        effective_ranges(F.col("ranges")).alias("ranges"))


def level_mix(valid: DataFrame) -> DataFrame:
    """setting_id, level, p: the probability of each level under a setting's ranges.

    The unit interval is cut at every range end; each piece takes the level of the first
    range (by lower, then upper end) that contains its midpoint, or INFO.
    """
    ordered = F.array_sort(F.col("ranges"), lambda a, b: F.when(a["lo"] < b["lo"], -1).when(a["lo"] > b["lo"], 1)
                           .when(a["hi"] < b["hi"], -1).when(a["hi"] > b["hi"], 1).otherwise(0))
    def clip(x: Column) -> Column:
        return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))

    ends = F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.transform("ranges", lambda r: clip(r["lo"])),
                    F.transform("ranges", lambda r: clip(r["hi"])))
    points = F.array_sort(F.array_distinct(ends))
    base = valid.select("setting_id", ordered.alias("ordered"), points.alias("points"))
    pieces = F.transform(F.sequence(F.lit(2), F.size("points")), lambda i: F.struct(
        F.element_at("points", i - 1).alias("a"), F.element_at("points", i).alias("b")))
    cut = base.select("setting_id", "ordered", F.explode(pieces).alias("p"))
    mid = (F.col("p.a") + F.col("p.b")) / 2
    owner = F.try_element_at(F.filter("ordered", lambda r: (r["lo"] <= mid) & (mid <= r["hi"])), F.lit(1))["name"]
    shares = cut.select("setting_id", F.upper(F.coalesce(owner, F.lit("info"))).alias("level"),
                        (F.col("p.b") - F.col("p.a")).alias("w")).groupBy("setting_id", "level").agg(F.sum("w").alias("p"))
    levels = valid.select("setting_id", F.explode(F.array(*[F.lit(n.upper()) for n in RANGE_NAMES])).alias("level"))
    return levels.join(shares, ["setting_id", "level"], "left").select(
        "setting_id", "level", F.round(F.coalesce("p", F.lit(0.0)), 12).alias("p"))


def _pattern_parts(pattern: Column) -> dict[str, Column]:
    body = F.regexp_extract(pattern, "^\\((.*)\\)\\{", 1)
    alts = F.split(body, "\\|")
    ranges = F.transform(alts, lambda a: F.transform(F.regexp_extract_all(a, F.lit("\\[(.-.)\\]"), 1),
                                                      lambda r: F.struct(F.ascii(F.substring(r, 1, 1)).alias("lo"),
                                                                         F.ascii(F.substring(r, 3, 1)).alias("hi"))))

    def with_divisors(alt: Column) -> Column:
        # Character j of a group is digit j of the group's draw in the mixed radix of the range
        # widths: (draw div product of earlier widths) mod width.
        return F.transform(alt, lambda r, j: F.struct(
            r["lo"].alias("lo"), (r["hi"] - r["lo"] + 1).cast("bigint").alias("width"),
            F.aggregate(F.slice(alt, 1, j), F.lit(1).cast("bigint"),
                        lambda acc, q: acc * (q["hi"] - q["lo"] + 1)).alias("div")))

    return {
        "alts": F.transform(ranges, with_divisors),
        "rep_lo": F.regexp_extract(pattern, "\\{([0-9]+),([0-9]+)\\}\\z", 1).cast("int"),
        "rep_hi": F.regexp_extract(pattern, "\\{([0-9]+),([0-9]+)\\}\\z", 2).cast("int"),
    }


# Characters drawn from one 64-bit hash: seven base-94 digits (94**7 < 2**47, so reducing a
# 64-bit hash modulo 94**7 leaves a bias below 1e-5).
CHARS_PER_DRAW = 7
_RADIX = 94


def random_text(seed: Column, row_id: Column, purpose: str, length: Column) -> Column:
    """``length`` characters uniform over printable ASCII 33-126 (no spaces).

    Each hash of (seed, id, purpose, block) yields a block of seven characters.
    """
    blocks = F.floor((length + F.lit(CHARS_PER_DRAW - 1)) / F.lit(CHARS_PER_DRAW)).cast("int")
    draws = F.transform(F.sequence(F.lit(1), F.greatest(blocks, F.lit(1))), lambda b: F.pmod(
        F.xxhash64(seed.cast("bigint"), row_id.cast("bigint"), F.lit(purpose), b.cast("bigint")),
        F.lit(_RADIX ** CHARS_PER_DRAW)))

    def block(v: Column) -> Column:
        return F.concat(*[F.chr(F.lit(33) + F.pmod(F.floor(v / F.lit(_RADIX ** k)), F.lit(_RADIX)))
                          for k in range(CHARS_PER_DRAW)])

    text = F.array_join(F.transform(draws, block), "")
    return F.when(length > 0, text.substr(F.lit(1), length.cast("int"))).otherwise(F.lit(""))


def pattern_text(seed: Column, row_id: Column, alts: Column, rep_lo: Column, rep_hi: Column) -> Column:
    """One pattern instance: a uniform repeat count, then per group a uniform alternative and
    uniform characters from its ranges, all from one hash per group (mixed-radix digits).

    ``alts`` holds, per alternative, its ranges as (lo, width, div) structs (see
    ``_pattern_parts``)."""
    reps = rep_lo + draw_below(seed, row_id, "repeats", rep_hi - rep_lo + 1)
    draws = F.transform(F.sequence(F.lit(1), F.greatest(reps, F.lit(1))), lambda g: draw_bits(seed, row_id, "group", g))

    def group(v: Column) -> Column:
        alt = F.element_at(alts, (F.pmod(v, F.size(alts).cast("bigint")) + 1).cast("int"))
        rest = F.floor(v / F.size(alts)).cast("bigint")
        return F.array_join(F.transform(alt, lambda r: F.chr(
            r["lo"] + F.pmod(F.floor(rest / r["div"]).cast("bigint"), r["width"]))), "")

    return F.when(reps > 0, F.array_join(F.transform(draws, group), "")).otherwise("")


def generate(valid: DataFrame, partitions: int | None = None, start: str = START) -> DataFrame:
    """Rows of every given setting: setting_id, id, ts, level, message, injected.

    ``valid`` has the columns of ``validate_settings`` for settings to generate (valid, with
    a seed and a generable pattern). By default every block of ids gets its own partition,
    up to MAX_PARTITIONS. The first record of every setting is written at ``start``.
    """
    parts = _pattern_parts(F.col("pattern"))
    ordered = F.array_sort(F.col("ranges"), lambda a, b: F.when(a["lo"] < b["lo"], -1).when(a["lo"] > b["lo"], 1)
                           .when(a["hi"] < b["hi"], -1).when(a["hi"] > b["hi"], 1).otherwise(0))
    # The four sorted ranges become plain columns, so each generated row carries scalars.
    bounds = []
    for k in range(1, len(RANGE_NAMES) + 1):
        r = F.try_element_at(ordered, F.lit(k))
        bounds += [r["lo"].alias(f"_lo{k}"), r["hi"].alias(f"_hi{k}"), F.upper(r["name"]).alias(f"_name{k}")]
    per_setting = valid.where(F.col("n") > 0).select(
        "setting_id", "seed", "n", "min_len", "len_span", "frequency", "period_ms", *bounds,
        parts["alts"].alias("alts"), parts["rep_lo"].alias("rep_lo"), parts["rep_hi"].alias("rep_hi"))
    blocks = per_setting.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / F.lit(BLOCK)).cast("bigint")))
                                .alias("_block"))
    if partitions is None:
        n_blocks = blocks.count()
        partitions = max(1, min(n_blocks, MAX_PARTITIONS))
    spread = blocks.repartition(partitions)
    ids = spread.select("*", F.explode(F.sequence(F.col("_block") * BLOCK,
                                                  F.least((F.col("_block") + 1) * BLOCK, F.col("n")) - 1)).alias("id"))
    seed, rid = F.col("seed"), F.col("id")
    u = draw_unit(seed, rid, "level")
    # A valid setting has exactly one range per level name, so the first containing range is
    # found with a plain CASE over the four sorted ranges.
    chosen = F.lit(None).cast("string")
    for k in range(len(RANGE_NAMES), 0, -1):
        chosen = F.when((F.col(f"_lo{k}") <= u) & (u <= F.col(f"_hi{k}")), F.col(f"_name{k}")).otherwise(chosen)
    length = F.col("min_len") + draw_below(seed, rid, "length", F.col("len_span"))
    half = F.floor(length / 2).cast("int") + 1
    injected = (F.col("frequency") > 1) | (draw_unit(seed, rid, "inject") < F.col("frequency"))
    left, right = random_text(seed, rid, "left", half), random_text(seed, rid, "right", half)
    middle = F.when(injected, pattern_text(seed, rid, F.col("alts"), F.col("rep_lo"), F.col("rep_hi"))).otherwise(F.lit(""))
    ts = plus_micros(F.lit(start).cast("timestamp_ntz"), rid * F.col("period_ms") * 1000)
    return ids.select("setting_id", "id", ts.alias("ts"), F.coalesce(chosen, F.lit("INFO")).alias("level"),
                      F.concat(left, middle, right).alias("message"), injected.alias("injected"))


# -- the simulator's rules as column operators on any table with a row id -------------------------

def with_random_message(df: DataFrame, id_col: str, seed: int, min_len: int = 10, len_span: int = 50) -> DataFrame:
    """Adds ``message``: two halves of ``L div 2 + 1`` random printable characters each,
    with ``L = min_len + uniform[0, len_span)``."""
    if len_span < 1:
        raise ValueError("len_span must be at least 1")
    sd, rid = F.lit(seed), F.col(id_col)
    length = F.lit(min_len) + draw_below(sd, rid, "length", F.lit(len_span))
    half = F.floor(length / 2).cast("int") + 1
    return df.withColumn("message", F.concat(random_text(sd, rid, "left", half), random_text(sd, rid, "right", half)))


def with_injected_pattern(df: DataFrame, id_col: str, seed: int, frequency: float = 0.05,
                          pattern: str = PATTERN) -> DataFrame:
    """Inserts one pattern instance at the middle of a ``frequency`` share of messages and adds
    ``injected``. The pattern must be alternatives of bracketed ranges under one repeat."""
    if not re.fullmatch(r"\((\[.-.\])+(\|(\[.-.\])+)*\)\{[0-9]+,[0-9]+\}", pattern):
        raise ValueError(f"pattern {pattern!r} is not alternatives of character ranges under one repeat")
    parts = _pattern_parts(F.lit(pattern))
    sd, rid = F.lit(seed), F.col(id_col)
    injected = F.lit(frequency > 1) | (draw_unit(sd, rid, "inject") < F.lit(frequency))
    mid = F.floor(F.length("message") / 2).cast("int")
    instance = pattern_text(sd, rid, parts["alts"], parts["rep_lo"], parts["rep_hi"])
    changed = F.concat(F.col("message").substr(F.lit(1), mid), instance,
                       F.expr("substring(message, cast(floor(length(message) / 2) as int) + 1)"))
    return df.withColumn("injected", injected).withColumn("message", F.when(injected, changed).otherwise(F.col("message")))


def with_weighted_level(df: DataFrame, id_col: str, seed: int, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Adds ``level``: the first range (by lower, then upper end) containing a uniform draw,
    upper-cased; INFO when the draw falls in no range."""
    ordered = sorted(((min(lo, hi), max(lo, hi)), name) for name, (lo, hi) in ranges.items())
    u = draw_unit(F.lit(seed), F.col(id_col), "level")
    level = F.lit("INFO")
    for (lo, hi), name in reversed(ordered):
        level = F.when((u >= lo) & (u <= hi), F.lit(name.upper())).otherwise(level)
    return df.withColumn("level", level)


def generate_logs(spark, n: int, seed: int, period_ms: int = 10, min_len: int = 10, len_span: int = 50,
                  frequency: float = 0.07, ranges: dict[str, tuple[float, float]] | None = None,
                  pattern: str = PATTERN, thread: str = "main", logger: str | None = None,
                  start: str = START) -> DataFrame:
    """``n`` synthetic records (id, ts, thread, level, logger, message, injected) from one
    parameter set, validated like a row of the settings table.

    They can be rendered as log lines; without a ``logger`` those have layout A. The first
    record is written at ``start``.
    """
    ranges = ranges or {"error": (0.0, 0.01), "warn": (0.01, 0.2), "debug": (0.2, 0.3), "info": (0.3, 1.0)}
    row = [(0, min_len, len_span, None, None, frequency, seed, n, period_ms, None, pattern,
            [(k, float(lo), float(hi)) for k, (lo, hi) in ranges.items()])]
    schema = ("setting_id bigint, min_len int, len_span int, min_symbol int, max_symbol int, frequency double, "
              "seed bigint, max_count bigint, period_ms bigint, duration_minutes int, pattern string, "
              "ranges array<struct<name:string,lo:double,hi:double>>")
    settings = validate_settings(spark.createDataFrame(row, schema))
    bad = settings.where(~F.col("valid")).select("reason").first()
    if bad is not None:
        raise ValueError(f"invalid generator settings: {bad['reason']}")
    records = generate(settings, start=start)
    return records.select("id", "ts", F.lit(thread).alias("thread"), "level", F.lit(logger).cast("string").alias("logger"),
                          "message", "injected")
