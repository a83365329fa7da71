"""Log template mining: messages with their variable parts masked, counted per template.

Each space-separated token of a message is kept when it reads as a word (letters, optionally
ending in one punctuation mark) or a level name, and replaced by a placeholder otherwise:
``<PAT>`` for an injected pattern instance, ``<NUM>`` for a number, ``<HEX>`` for a hex id,
``<*>`` for anything else (random payloads, paths, ids).

The masked messages are then sorted into a tree. Its first level is the number of tokens. A group
in which some word stands often at one position, but not in every message, is split there: each such
word gets a branch and the other messages stay together. A template is what all messages of
a leaf have in common, so a word that varies too much to be part of the statement becomes ``<*>`` too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.patterns import PATTERN
from logtally.session import stored

WORD = "^[A-Za-z]+[.,:;!?]?\\z"
NUMBER = "^[-+]?[0-9]+([.][0-9]+)?[a-z%]*\\z"
HEX = "^(0x)?[0-9a-fA-F]{8,}\\z"


def mask_token(t: Column) -> Column:
    """A token kept as a word, or the placeholder for its kind."""
    return (F.when(t == "", t)
            .when(t.rlike(WORD), t)
            .when(t.rlike(NUMBER), F.lit("<NUM>"))
            .when(t.rlike(HEX), F.lit("<HEX>"))
            .when(t.rlike(PATTERN), F.lit("<PAT>"))
            .otherwise(F.lit("<*>")))


def template_of(message: Column) -> Column:
    """The masked form of a message."""
    return F.array_join(F.transform(F.split(message, " "), mask_token), " ")


def _splits(texts: DataFrame, often: float) -> DataFrame:
    """Where to split each node, if anywhere: node, at (token position), branches (its frequent words).

    The position is the one at which frequent words cover most records. The branches of all nodes
    hold different records, so there are at most (records / ``often``) of them.
    """
    totals = texts.groupBy("node").agg(F.sum("n").alias("total"))
    words = texts.select("node", "n", F.posexplode("words").alias("at", "word")).where(F.col("word").rlike(WORD))
    frequent = words.groupBy("node", "at", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= often)
    positions = frequent.join(totals, "node").where("n < total").groupBy("node", "at").agg(
        F.sum("n").alias("covered"), F.collect_list("word").alias("branches"))
    best = F.max_by(F.struct("at", "branches"), F.struct("covered", -F.col("at"))).alias("best")
    return positions.groupBy("node").agg(best).select("node", "best.*")


def mine_templates(records: DataFrame, share: float = 0.001, least: int = 10) -> DataFrame:
    """template, n_records, n_hosts, levels (sorted distinct levels), example (smallest message).

    A word gets a branch of its own when it stands at its place in at least ``least`` records and in the
    part ``share`` of all of them. Every record with a message belongs to one template.
    """
    if share <= 0:
        raise ValueError("share must be above 0")
    words = F.transform(F.split("message", " "), mask_token).alias("words")
    masked = records.where("message is not null").select(words, "host", "level", "message")
    counted = masked.groupBy("words", "host", "level").agg(F.count(F.lit(1)).alias("n"), F.min("message").alias("example"))
    texts = stored(counted.withColumn("node", F.size("words").cast("long")), "masked-messages")
    often = max(least, share * (texts.agg(F.sum("n")).first()[0] or 0))
    leaves = texts.limit(0)
    while not (splits := stored(_splits(texts, often), "template-splits")).isEmpty():
        placed = texts.join(F.broadcast(splits), "node", "left")
        leaves = leaves.unionByName(placed.where("at is null").select(texts.columns))
        word = F.get("words", F.col("at"))
        child = F.xxhash64("node", "at", F.when(F.array_contains("branches", word), word))
        texts = stored(placed.where("at is not null").withColumn("node", child).select(texts.columns), "template-branches")
    leaves = stored(leaves.unionByName(texts), "template-leaves")
    common = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise("<*>").alias("word")
    tokens = leaves.select("node", F.posexplode("words").alias("at", "word")).groupBy("node", "at").agg(common)
    in_order = F.array_sort(F.collect_list(F.struct("at", "word")))
    templates = tokens.groupBy("node").agg(F.array_join(in_order["word"], " ").alias("template"))
    groups = leaves.groupBy("node").agg(
        F.sum("n").alias("n_records"), F.countDistinct("host").alias("n_hosts"),
        F.array_join(F.array_sort(F.collect_set("level")), ",").alias("levels"), F.min("example").alias("example"))
    return templates.join(groups, "node").drop("node")
