"""Token counts of every prefix of a text, kept so that later questions need no tokenizer.

The count up to the end of a word or token is the count up to the one before plus its own tokens, so
one pass fills the whole table of a text, also where a script writes no spaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm import words as w
from logtally.llm.tokens import encoder


def with_prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``prefix_ends`` and ``prefix_tokens`` to documents: exact token counts of their prefixes.

    Entry i says that the first ``prefix_ends[i]`` bytes of ``text`` (UTF-8) have
    ``prefix_tokens[i]`` tokens when encoded alone. There is an entry at the end of the
    text and, for ``sentencepiece`` pair-merging models with bytes for unknown characters, of each
    token that ends a character; for ``tokenizers`` files with word ends, of each word. ``tokenizer`` is the path of a ``tokenizers`` JSON file or a ``sentencepiece``
    model that all executors can read; counts leave out begin and end tokens. A null or empty text
    has empty arrays. Columns of these two names in the input are replaced.
    """
    new = ("prefix_ends", "prefix_tokens")
    packed = docs.select(F.col("text").alias("text"), F.struct(*[docs[c] for c in docs.columns if c not in ("text", *new)], F.lit(0).alias("_")).alias("rest"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.slices(batch.column("text")):
                coder = encoder(tokenizer)
                ends, tokens, first = coder.prefixes(texts, coder.encode(texts))
                lists = [ends.astype(np.int32), tokens.astype(np.int32)]
                rows = batch.slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                yield pa.RecordBatch.from_arrays([*rows.columns, *[pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(x)) for x in lists]], ["text", "rest", *new])

    kind = packed.schema["rest"].dataType.simpleString()
    done = packed.mapInArrow(count, f"text string, rest {kind}, prefix_ends array<int>, prefix_tokens array<int>")
    return done.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns if c not in new], *new)


def total_tokens(prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def tokens_before(byte: Column, prefix_ends: str = "prefix_ends", prefix_tokens: str = "prefix_tokens") -> Column:
    """Tokens of the longest prefix in the table that has at most so many bytes."""
    words = F.size(F.filter(prefix_ends, lambda end: end <= byte))
    return F.when(words > 0, F.try_element_at(prefix_tokens, words)).otherwise(0)


def bytes_within(budget: Column, prefix_ends: str = "prefix_ends", prefix_tokens: str = "prefix_tokens") -> Column:
    """Bytes of the longest prefix in the table that has at most ``budget`` tokens."""
    words = F.size(F.filter(prefix_tokens, lambda tokens: tokens <= budget))
    return F.when(words > 0, F.try_element_at(prefix_ends, words)).otherwise(0)
