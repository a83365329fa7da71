"""Tokens and lengths of log lines, with the exact rules the reports depend on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, tab, LF, CR and form feed
# (the default delimiter set of Java's StringTokenizer). Vertical tab is not one of them.
WHITESPACE_RUN = "[ \\t\\n\\r\\f]+"
OTHER_WHITESPACE = "[\\t\\n\\r\\f]"


def strip_one_cr(line: Column) -> Column:
    """Removes one carriage return at the very end of the text, if there is one."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def space_tokens(line: Column) -> Column:
    """Splits at every single space. Empty tokens between spaces keep their place."""
    return F.split(line, " ")


def whitespace_tokens(line: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed.

    A leading separator gives one empty first token, which matches no level name.
    """
    return F.split(line, WHITESPACE_RUN)


def hits_in(tokens: Column, names: Sequence[str]) -> Column:
    """The tokens byte-equal to one of ``names``, each occurrence kept, in line order."""
    names = list(dict.fromkeys(names))
    return F.filter(tokens, lambda t: t.isin(names))


def last_space_token(line: Column) -> Column:
    """The last non-empty token after splitting at single spaces."""
    return F.substring_index(F.rtrim(line), " ", -1)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the Basic Multilingual Plane counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")
