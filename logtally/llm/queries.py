"""Whole-table jobs of the corpus operators: each takes (spark, tables folder) and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.licences import PHRASES, with_licences
from logtally.llm.mixing import mixed
from logtally.llm.near_copies import grouped
from logtally.llm.packing import packed
from logtally.llm.personal_data import KINDS, with_personal_data
from logtally.llm.quality import learned, with_scores
from logtally.llm.ranked_search import ranked
from logtally.llm.repeated_text import without_repeats
from logtally.llm.token_counts import total_tokens, with_prefix_counts
from logtally.llm.url_templates import judged
from logtally.llm.vector_links import linked_vectors
from logtally.operators.numbering import number_rows
from logtally.sources.tables import read_table

#: Documents longer than this do not fit the context of the model trained on them.
TOKEN_LIMIT = 4096
#: Lowest score of a document worth keeping.
GOOD = 0.3
#: Sites and sections that were judged by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row for each piece, with a checksum of its ids."""
    pieces = packed(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, how many others are nearly equal and which group it belongs to."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")).drop("embedding")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the token limit."""
    counted = with_prefix_counts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), total_tokens().alias("n_tokens"), (total_tokens() > TOKEN_LIMIT).alias("over_limit"))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, over the sources in order of their names, a null name last."""
    ranked = number_rows(docs.select("source").distinct(), [], [F.col("source").isNull(), F.col("source")])
    return ranked.select("source", F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))), (F.pmod(F.col("position") - 1, F.lit(3)) + 1).cast("int")).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from every document; no document more than twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixed(docs, source_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and the one document of each group to keep."""
    return grouped(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "group_id", "kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones; the rest is for testing."""
    docs, labels = read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = learned(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    scored = with_scores(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a checksum of the text left."""
    kept = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document: where plain licence phrases stand, and all licences recognised."""
    found = with_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = found.withColumn("plain", F.filter("places", lambda p: p["template"] < len(PHRASES)))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")
    start = F.col("plain")["start"]
    return found.select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"), F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        labels("plain").alias("base_labels"), labels("places").alias("labels"), F.coalesce(F.array_max(F.col("places")["score"]), F.lit(0.0)).alias("score"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block the url of every page, by rule or by what is known of urls like it."""
    return judged(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data every document holds, and where; values without a fixed form are in ``spans`` alone."""
    found = with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("known", "learned"))).alias("spans"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to see what the corpus gives away."""
    return ranked(read_table(spark, tables_dir, "benchmark"), read_table(spark, tables_dir, "documents"))
