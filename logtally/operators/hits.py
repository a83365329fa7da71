"""Row-level building blocks of the reports, for users composing their own jobs.

The report jobs in ``operators.reports`` fuse these steps into one pass; the operators here
expose each step on its own and keep their input columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtally import DEFAULT_ERROR_LEVEL, DEFAULT_LEVELS
from logtally.functions.text import (
    hits_in,
    last_space_token,
    space_tokens,
    strip_one_cr,
    utf16_length,
    whitespace_tokens,
)
from logtally.functions.times import bucket_of, label_of, second_of_day


def level_hits(lines: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """One row per space token equal to a level name (input columns + ``level``)."""
    return lines.withColumn("level", F.explode(hits_in(space_tokens(strip_one_cr(F.col("line"))), levels)))


def level_hits_whitespace(lines: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """As ``level_hits``, splitting at runs of space, tab, LF, CR and form feed."""
    return lines.withColumn("level", F.explode(hits_in(whitespace_tokens(F.col("line")), levels)))


def error_hits(lines: DataFrame, error_level: str = DEFAULT_ERROR_LEVEL) -> DataFrame:
    """Hits of one level only; lines without the word are filtered before splitting."""
    return level_hits(lines.where(F.col("line").contains(error_level)), [error_level])


def with_second_of_day(hits: DataFrame, on_malformed: str = "error") -> DataFrame:
    """Adds ``second_of_day`` read from fixed positions of the line.

    ``on_malformed``: ``"error"`` fails the job when the column is computed for a row without
    a readable time, ``"drop"`` removes such rows, ``"null"`` keeps them with a null.
    """
    line = strip_one_cr(F.col("line"))
    sec = second_of_day(line)
    if on_malformed == "error":
        guarded = F.when(sec.isNull(), F.raise_error(F.concat(F.lit("unreadable time: "), F.coalesce(line, F.lit("")))))
        return hits.withColumn("second_of_day", F.coalesce(sec, guarded.cast("bigint")))
    if on_malformed == "drop":
        return hits.withColumn("second_of_day", sec).where(F.col("second_of_day").isNotNull())
    if on_malformed == "null":
        return hits.withColumn("second_of_day", sec)
    raise ValueError("on_malformed must be 'error', 'drop' or 'null'")


def with_bucket(df: DataFrame, interval: int) -> DataFrame:
    """Adds ``bucket = second_of_day div interval`` (days fold onto one clock)."""
    if interval < 1:
        raise ValueError("interval must be at least 1 second")
    return df.withColumn("bucket", bucket_of(F.col("second_of_day"), interval))


def with_bucket_label(df: DataFrame, interval: int) -> DataFrame:
    """Adds ``label``: the bucket's start as unpadded ``H:M:S``."""
    return df.withColumn("label", label_of(F.col("bucket") * F.lit(interval)))


def with_last_token_length(df: DataFrame) -> DataFrame:
    """Adds ``token_len``: UTF-16 length of the line's last non-empty space token."""
    return df.withColumn("token_len", utf16_length(last_space_token(strip_one_cr(F.col("line")))))


def sort_by_text_key(df: DataFrame, key: str) -> DataFrame:
    """Adds ``position``: the rank of each row by the bytes of ``key``.

    Numbering needs one ordered pass, so apply it to aggregated reports, not to raw lines.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(F.col(key))).cast("bigint"))
