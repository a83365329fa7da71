"""Mixes sources to target weights, with a limit on how often a source may repeat.

Every source gets a share of the mix by weight. A source whose share exceeds ``most_epochs`` times
its size is held there, and what it can't take goes to the others by weight, until no source is
above its limit. Sizes are summed once; the rounds of that water-filling run on one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are dealt to so many groups by a hash.
GROUPS = 4096
_NEW = ("size", "source_size", "target", "taken")


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _level(sources: DataFrame, total: float) -> float:
    """Words for each unit of weight, once the sources above their limit are held there."""
    level = 0.0
    while True:
        held = F.col("most") <= F.col("weight") * level
        words, weight = sources.agg(F.sum(F.when(held, F.col("most"))), F.sum(F.when(~held, F.col("weight")))).first()
        if not weight:
            return float("inf") if level else 0.0
        higher = (total - (words or 0)) / weight
        if higher <= level:
            return level
        level = higher


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.5, most_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Decides how many words of each document a mix takes.

    ``weights`` has one row for each ``source`` with its ``weight`` above 0; documents of other
    sources are left out of the mix. The mix holds ``share`` times all words. Returns the columns
    of ``docs`` and ``size`` (words of the document), ``source_size``, ``target`` (words wanted
    from its source) and ``taken`` (words taken from it, repeats counted).

    Each document is taken whole as often as its source's target allows. For the fraction left, a
    seeded hash orders the documents of a source: the first ones are taken once more, up to the
    group of documents in which the target is reached, and of those a part is taken. So a source
    meets its target to within a word for each document of that group.

    A null text has no words. A null ``source`` is a source. The hash covers ``doc_id`` and text,
    so repeated rows get the same decision. Columns named like the new ones are replaced.
    """
    docs = docs.drop(*_NEW)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(GROUPS))
    sized = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), word_count().alias("size"), draw.alias("draw"))
    groups = stored(sized.groupBy("of", "draw").agg(F.sum("size").alias("words")), "mix-groups")
    sources = groups.groupBy("of").agg(F.sum("words").alias("source_size"))
    named = weights.select(F.col("source").alias("weighed"), "weight")
    sources = sources.join(named, F.col("of").eqNullSafe(F.col("weighed"))).drop("weighed")
    sources = stored(sources.withColumn("most", most_epochs * F.col("source_size")), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = _level(sources, share * total)
    target = F.least(F.col("most"), F.col("weight") * F.lit(level)) if level else F.lit(0.0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = sources.withColumn("target", target.cast("double")).withColumn("whole", epochs)
    plan = plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy("of").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = groups.select(F.col("of").alias("cut_of"), "draw", "words", before.alias("before"))
    reached = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    # stored, so that Spark knows how few rows it has and leaves the texts where they are
    plan = plan.join(sums, F.col("of").eqNullSafe(F.col("cut_of")) & reached, "left").select(
        F.col("of").alias("planned"), "source_size", "target", "whole", F.col("draw").alias("cut"),
        ((F.col("rest") - F.col("before")) / F.col("words")).alias("part"))
    plan = stored(plan, "mix-plan")
    once_more = F.when(F.col("draw") < F.col("cut"), F.col("size")).when(F.col("draw") == F.col("cut"), F.round(F.col("part") * F.col("size"))).otherwise(0)
    taken = (F.col("whole") * F.col("size") + once_more).cast("long")
    return sized.join(plan, F.col("of").eqNullSafe(F.col("planned"))).select("row.*", "size", "source_size", "target", taken.alias("taken"))


def repeated(mix: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of a mix as training rows: every text whole, as often as the mix takes it.

    Takes the result of ``mixed`` and returns its rows with the new columns gone. Where the mix
    takes part of a text, a seeded hash takes the whole text with that probability, so a source
    still meets its target on average and no text is cut.
    """
    taken = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit("part"), F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 30)) / (1 << 30)
    times = (F.floor(taken) + (draw < taken - F.floor(taken)).cast("long")).cast("int")
    rows = mix.select(F.struct("*").alias("row"), F.explode(F.array_repeat(F.lit(0), times)).alias("turn"))
    return rows.select(*[F.col("row")[c].alias(c) for c in mix.columns if c not in _NEW])
