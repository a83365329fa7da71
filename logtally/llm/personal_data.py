"""Finds personal data in texts: by fixed forms, and by the company that such data keeps.

Addresses and numbers of a fixed form are certain. They are the seeds of a bootstrap: the words
around them are patterns, and patterns and values form a graph. Round by round, a pattern is as
reliable as the values seen in it, and a value that has no fixed form is as reliable as the best
pattern it stands in. Where a reliable pattern holds such a value, it is personal data as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.session import stored

KINDS = ("email", "ip", "card", "phone")
#: A pattern counts from this part of known values on, and with so many different seeds.
RELIABLE, SEEDS = 0.7, 5
ROUNDS = 3
#: Letters and digits in a value without a fixed form.
LEAST, MOST = 6, 80

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a match begins with the first digit of a run, so that long runs are read once
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)(?=[^\s0-9@]*[0-9@])\S+")
_WORD = re.compile(r"[^\W\d_]+")
_EDGE = "\"'()[]{}<>.,;:!?|*#$%&=`~"

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _is_card(digits: str) -> bool:
    """Whether so many digits may be a card number, and their check digit (Luhn) is right."""
    if not 14 <= len(digits) <= 19:
        return False
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def fixed_forms(text: str) -> list[Span]:
    """Start, kind (its place in ``KINDS``) and end of all data of a fixed form, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _SIGN.search(text):
        small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(small, m[0].split(".")))]
        found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(digits(m))]
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def _others(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Values with a digit or an ``@`` that overlap no known span. Neighbours with one space between them are one value."""
    runs: list[list[int]] = []
    for token in _TOKEN.finditer(text):
        if runs and token.start() == runs[-1][1] + 1 and text[runs[-1][1]] == " ":
            runs[-1][1] = token.end()
        else:
            runs.append([token.start(), token.end()])
    out, k = [], 0
    for start, end in runs:
        while k < len(known) and known[k][2] <= start:
            k += 1
        value = text[start:end]
        start, end = start + len(value) - len(value.lstrip(_EDGE)), end - len(value) + len(value.rstrip(_EDGE))
        if end - start <= 2 * MOST and LEAST <= sum(map(str.isalnum, text[start:end])) <= MOST and not (k < len(known) and known[k][0] < end):
            out.append((start, end))
    return out


def _hash(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _patterns(text: str, start: int, end: int) -> list[int]:
    """The two words before a value, and the words on either side of it."""
    before = [x.lower() for x in _WORD.findall(text, max(0, start - 48), start)][-2:]
    after = [x.lower() for x in _WORD.findall(text, end, end + 32)][:1]
    return ([_hash("before", *before)] if len(before) == 2 else []) + ([_hash("around", before[-1], after[0])] if before and after else [])


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]
    spans, places = pa.list_(pa.struct(span)), pa.list_(pa.struct([*span, ("value", pa.int64()), ("patterns", pa.list_(pa.int64()))]))
    for batch in batches:
        found, seen = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            known = fixed_forms(text) if _SIGN.search(text) else []
            found.append([{"start": a, "kind": k, "end": b} for a, k, b in known])
            every = [*known, *((a, None, b) for a, b in _others(text, known))] if _SIGN.search(text) else []
            seen.append([{"start": a, "kind": k, "end": b, "value": _hash(text[a:b]), "patterns": _patterns(text, a, b)} for a, k, b in every])
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("rest"), pa.array(found, spans), pa.array(seen, places)], ["row", "rest", "known", "places"])


def reliable_patterns(places: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``pattern``, ``kind`` and ``trust`` of the patterns that mostly hold one kind of personal data.

    ``places`` has one row for each ``pattern`` that a ``value`` stands in, with the value's
    ``kind`` if it has a fixed form.
    """
    edges = stored(places.groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "pattern-values")
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"))
    seeds = stored(edges.where("kind is not null").groupBy("value").agg(F.min("kind").alias("kind")).withColumn("trust", F.lit(1.0)), "seeds")
    known, patterns = seeds, None
    for _ in range(rounds):
        met = edges.select("pattern", "value").join(known, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("mass"), F.count(F.when(F.col("trust") == 1, 1)).alias("seeds"))
        trust = F.col("mass") / (F.col("values") + 1)
        patterns = stored(met.where(F.col("seeds") >= SEEDS).join(sizes, "pattern").select("pattern", "kind", trust.alias("trust")).where(F.col("trust") >= RELIABLE), "reliable-patterns")
        new = edges.select("pattern", "value").join(patterns, "pattern").join(seeds.select("value"), "value", "left_anti")
        best = new.groupBy("value").agg(F.max(F.struct("trust", (-F.col("kind")).alias("order"))).alias("best"))
        known = stored(seeds.union(best.select("value", (-F.col("best.order")).alias("kind"), "best.trust")), "known-values")
    return patterns


def with_personal_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Where personal data stands in documents: their columns without ``text``, and ``known`` and ``learned``.

    Both are arrays of ``start``, ``kind`` (its place in ``KINDS``) and ``end`` (exclusive), in
    characters and in order. ``known`` has the data of a fixed form; data of one kind never
    overlaps. ``learned`` has other values with a digit or an ``@`` in a reliable pattern, none of
    which overlaps known data. A null text has no data. Columns named like the new ones are
    replaced.
    """
    rest = docs.drop("known", "learned", "text")
    packed = F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"_{c}") for c in rest.columns])
    texts = docs.select(F.monotonically_increasing_id().alias("row"), packed.alias("rest"), "text")
    span = "start: long, kind: int, end: long"
    kinds = f"row long, rest {texts.schema['rest'].dataType.simpleString()}, known array<struct<{span}>>"
    found = stored(texts.mapInArrow(_scanned, f"{kinds}, places array<struct<{span}, value: long, patterns: array<long>>>"), "personal-data")
    places = found.select("row", F.explode("places").alias("place")).select("row", "place.*").withColumn("pattern", F.explode("patterns")).drop("patterns")
    patterns = reliable_patterns(places.select("pattern", "value", "kind"), rounds)
    new = places.where("kind is null").drop("kind").join(patterns, "pattern").groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))
    new = new.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("learned"))
    none = F.array().cast(f"array<struct<{span}>>")
    return found.join(new, "row", "left").select(*[F.col("rest")[f"_{c}"].alias(c) for c in rest.columns], "known", F.coalesce("learned", none).alias("learned"))
