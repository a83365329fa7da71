"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, documents, tables folder) and returns the documents it keeps, with the
same columns; the last returns packed pieces. ``run`` applies them in order and stores what each
stage returns as Parquet, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.mixing import mixed, repeated
from logtally.llm.near_copies import grouped
from logtally.llm.packing import packed
from logtally.llm.quality import learned, with_scores
from logtally.llm.queries import GOOD, source_weights, tokenizer_file
from logtally.llm.repeated_text import without_repeats
from logtally.session import stored
from logtally.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier, fitted on the labelled ones, takes for low quality."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return with_scores(docs, learned(docs, labels)).where(F.col("score") >= GOOD).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return grouped(docs).where("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents of which nothing is left go."""
    cut = without_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins the documents of each source so that the sources meet their weights."""
    mix = repeated(mixed(docs, source_weights(docs)))
    return mix.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays the documents into sequences of 2,048 token ids."""
    return packed(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of all documents in a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
