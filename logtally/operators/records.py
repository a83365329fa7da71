"""Log records: parsing lines of both layouts, and rendering records back to lines.

Layout A is ``HH:mm:ss.SSS [thread] LEVEL - message``; layout B adds a logger name after the
level: ``HH:mm:ss.SSS [thread] LEVEL logger - message``. The level is padded with spaces to
five characters when rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.text import strip_one_cr
from logtally.functions.times import date_from_source, time_of_day_ms
from logtally.sources.lines import first_delivery

# Time, thread and level of a record line, and the rest after the level's spaces.
RECORD_HEAD = "(?s)^(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}) \\[([^\\]]*)\\] ([^ ]*) +(.*)\\z"

def _after(text: Column, part: Column, gap: int) -> Column:
    """What follows ``part``, which begins the text, and ``gap`` more characters."""
    return text.substr(F.length(part) + gap + 1, F.length(text))


def with_record(lines: DataFrame, name: str = "_rec") -> DataFrame:
    """Adds ``name``: struct (ts, thread, level, logger, message) of a record line, else null.

    Takes ``source`` and ``line`` (without its trailing CR). ``ts`` is the date in the source path
    plus the time of day; the logger is null in layout A. One pattern checks the head of the line;
    the fields are cut out from left to right, each step by the names of the step before, so
    no expression holds another one twice.
    """
    line, kept = F.col("line"), lines.columns
    steps = [
        {"_date": date_from_source(F.col("source")), "_head": line.rlike(RECORD_HEAD), "_time": F.substring(line, 1, 12), "_bracket": line.substr(F.lit(15), F.length(line))},
        {"_thread": F.substring_index("_bracket", "]", 1)},
        {"_tail": _after(F.col("_bracket"), F.col("_thread"), 2)},
        {"_level": F.substring_index("_tail", " ", 1)},
        {"_rest": F.ltrim(_after(F.col("_tail"), F.col("_level"), 0))},
        {"_named": F.substring_index("_rest", " ", 1), "_plain": F.col("_rest").startswith("- ")},
    ]
    for step in steps:
        lines = lines.select("*", *[c.alias(k) for k, c in step.items()])
    date, time, rest, named, plain = (F.col(c) for c in ("_date", "_time", "_rest", "_named", "_plain"))
    secs = F.substring(time, 7, 2).cast("int") + F.substring(time, 10, 3).cast("decimal(10,3)") / 1000
    ts = F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), F.substring(time, 1, 2).cast("int"),
                              F.substring(time, 4, 2).cast("int"), secs.cast("decimal(16,6)"))
    message = F.when(plain, rest.substr(F.lit(3), F.length(rest))).otherwise(_after(rest, named, 3))
    record = F.struct(ts.alias("ts"), F.col("_thread").alias("thread"), F.col("_level").alias("level"),
                      F.when(~plain, named).alias("logger"), message.alias("message"))
    with_logger = _after(rest, named, 0).startswith(" - ")
    return lines.select(*kept, F.when(F.col("_head") & (plain | with_logger), record).alias(name))


def parse_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits delivered lines into records and quarantined lines.

    ``lines`` has source, line_no and line (one row per line, trailing CR removed) and may
    carry more columns (host, received_at), which are kept. Returns ``(records, rejected)``:
    records add ts, thread, level, logger, message; rejected are the other non-null lines.
    """
    parsed = with_record(lines.where(F.col("line").isNotNull()))
    keep = [c for c in lines.columns if c != "line"]
    records = parsed.where(F.col("_rec").isNotNull()).select(*keep, "_rec.*")
    rejected = parsed.where(F.col("_rec").isNull()).drop("_rec")
    return records, rejected


def render_line(ts: Column, thread: Column, level: Column, logger: Column, message: Column, layout: str = "B") -> Column:
    """A record as a text line in layout A or B (see the module docstring)."""
    if layout not in ("A", "B"):
        raise ValueError("layout must be 'A' or 'B'")
    head = F.concat(time_of_day_ms(ts), F.lit(" ["), thread, F.lit("] "),
                    F.when(F.length(level) >= 5, level).otherwise(F.rpad(level, 5, " ")), F.lit(" "))
    if layout == "B":
        head = F.concat(head, F.when(logger.isNotNull(), F.concat(logger, F.lit(" "))).otherwise(F.lit("")))
    return F.concat(head, F.lit("- "), message)


def render_log_lines(records: DataFrame, layout: str = "B") -> DataFrame:
    """record_id and the rendered line of every record."""
    line = render_line(F.col("ts"), F.col("thread"), F.col("level"), F.col("logger"), F.col("message"), layout)
    return records.select("record_id", line.alias("line"))


def record_values(log_lines: DataFrame, values, records_only: bool = True) -> DataFrame:
    """Small per-line values of a collected table, one row per line (earliest copy).

    ``values(record, line)`` maps the parsed record struct (null for lines that are not
    records) and the line (one trailing CR removed) to a dict of named columns. They are
    computed on every delivered copy before copies are removed, so the copy-removal shuffle
    carries these values instead of the text. With ``records_only`` the result keeps record
    lines only. Columns: source, line_no, received_at, host and the named values.
    """
    lines = log_lines.select("source", "line_no", "received_at", "host", strip_one_cr(F.col("line")).alias("line"))
    # The record is parsed once into its own column; the values below only read its fields.
    parsed = with_record(lines)
    named = values(F.col("_rec"), F.col("line"))
    df = parsed.select("source", "line_no", "received_at", "host", F.col("_rec").isNotNull().alias("_is_record"),
                       *[c.alias(k) for k, c in named.items()])
    first = first_delivery(df, ["host", "_is_record", *named])
    if records_only:
        first = first.where(F.col("_is_record"))
    return first.drop("_is_record")
