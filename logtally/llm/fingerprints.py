"""Fingerprints of documents from closed syncmers.

A run of ``RUN`` words is chosen if the smallest hash among its inner runs of ``INNER`` words stands
at its first or last place. Whether a run is chosen depends on its own words alone, so a passage has
the same anchors in every document. All anchors, each with its distance from the one before, are the
fingerprint; so it grows with the text, and a shared passage shows however long the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN, INNER = 8, 3
_SPACE = r"[\x20\x09-\x0D]+"


def with_anchors(docs: DataFrame, text: str = "text", name: str = "anchors") -> DataFrame:
    """Adds the anchors of each text: an array of their first word's position and their hash.

    Texts with fewer than ``RUN`` words have one anchor over all of them; texts without words,
    null ones included, have none. A column called ``name`` is replaced.
    """
    words, inner, at = f"{name}_words", f"{name}_inner", lambda array, i: F.get(F.col(array), i)
    split = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), _SPACE), lambda x: x != "")
    docs = docs.withColumn(words, F.transform(split, lambda x: F.xxhash64(x)))
    count = F.size(words)
    starts = lambda n: F.when(count >= n, F.sequence(F.lit(0), count - n)).otherwise(F.array().cast("array<int>"))
    docs = docs.withColumn(inner, F.transform(starts(INNER), lambda i: F.xxhash64(*[at(words, i + j) for j in range(INNER)])))
    ends = (0, RUN - INNER)
    chosen = F.filter(starts(RUN), lambda i: F.least(*[at(inner, i + j) for j in ends]) <= F.least(*[at(inner, i + j) for j in range(1, RUN - INNER)]))
    anchor = lambda i, run: F.struct(i.alias("start"), run.alias("hash"))
    found = F.transform(chosen, lambda i: anchor(i, F.xxhash64(*[at(words, i + j) for j in range(RUN)])))
    short = F.when(count > 0, F.array(anchor(F.lit(0), F.xxhash64(words)))).otherwise(F.array().cast("array<struct<start:int,hash:bigint>>"))
    return docs.withColumn(name, F.when(count >= RUN, found).otherwise(short)).drop(words, inner)


def fingerprint(anchors: str = "anchors") -> Column:
    """All anchors of a text in order, as one string; empty without anchors.

    Each has eight hexadecimal digits of its hash and one for the words since the anchor before, or
    since the beginning. That is never more than ``RUN - INNER``, and the sum up to an anchor is its position.
    """
    before = lambda i: F.coalesce(F.get(F.col(anchors), i - 1)["start"], F.lit(0))
    digits = lambda x, i: F.concat(F.substring(F.lpad(F.hex(x["hash"]), 16, "0"), 1, 8), F.hex(x["start"] - before(i)))
    return F.array_join(F.transform(F.col(anchors), digits), "")


def likeness(left: str, right: str) -> Column:
    """Which part of their distinct anchors two texts share at the same distance from the one before, from 0 to 1.

    Two empty fingerprints are alike.
    """
    parts = lambda c: F.regexp_extract_all(F.col(c), F.lit("[0-9A-F]{9}"), F.lit(0))
    shared, every = F.size(F.array_intersect(parts(left), parts(right))), F.size(F.array_union(parts(left), parts(right)))
    return F.when(F.col(left) == F.col(right), F.lit(1.0)).otherwise(shared / F.greatest(every, F.lit(1)))
