"""Finds licence statements in documents with a positional index of rare words.

Every template is a short licence text. A part of it that no match can lack, such as its mandatory
phrase, is looked up in a document by that part's rarest word in the corpus. From there the words
before and after are aligned with the template, and the template counts if few enough of them are
changed, missing or inserted and every mandatory phrase stands whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.llm import words as w

#: Words of ASCII letters and digits and anything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[0x30:0x3A] = WORD_BYTES[0x61:0x7B] = WORD_BYTES[0x80:] = True


class Template(NamedTuple):
    """A licence text, the phrases it must hold, and the least part of its words left after all changes."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    least: float = 0.7


#: Phrases that name a licence by themselves.
PHRASES = (
    Template("mit", "under the mit license", least=1.0),
    Template("apache-2", "apache license version 2", least=1.0),
    Template("cc-by-nc", "cc by nc", least=1.0),
)

#: Sentences by which common licences are recognised without their names.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms",)),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", ("except in compliance with the license",)),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("gnu general public license",)),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", ("gnu lesser general public license",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike license", ("creative commons attribution sharealike",)),
    Template("cc-by", "this work is licensed under a creative commons attribution license", ("creative commons attribution license",)),
    Template("cc-by-sa", "licensed under cc by sa", ("cc by sa",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("released into the public domain",)),
    Template("proprietary", "all rights reserved no part of this publication may be reproduced", ("all rights reserved",)),
)


def _words(texts: w.Texts) -> w.Words:
    upper = (texts.data >= 65) & (texts.data <= 90)
    return w.split(texts, WORD_BYTES, texts.data + upper * np.uint8(32))


def _hashed(text: str) -> np.ndarray:
    return _words(next(w.slices(pa.array([text])))).hash


class _Index(NamedTuple):
    """Hashes of each template's words, and its phrases as (position, length)."""

    words: list[np.ndarray]
    phrases: list[list[tuple[int, int]]]
    vocabulary: np.ndarray
    likely: np.ndarray

    def found(self, words: w.Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of licence words in some documents, and which word of the vocabulary stands there."""
        at = np.flatnonzero(self.likely[(words.hash & np.uint64(0xFFFF)).astype(np.int64)])
        code = np.minimum(np.searchsorted(self.vocabulary, words.hash[at]), len(self.vocabulary) - 1)
        same = self.vocabulary[code] == words.hash[at]
        return at[same], code[same]


def _index(templates: Sequence[Template]) -> _Index:
    words = [_hashed(t.text) for t in templates]
    phrases = []
    for template, own in zip(templates, words):
        spans = []
        for phrase in map(_hashed, template.phrases):
            at = [i for i in range(len(own) - len(phrase) + 1) if (own[i : i + len(phrase)] == phrase).all()]
            if not at:
                raise ValueError(f"a phrase is not part of its template: {template.text}")
            spans.append((at[0], len(phrase)))
        phrases.append(spans)
    vocabulary = np.unique(np.concatenate(words))
    likely = np.zeros(1 << 16, bool)
    likely[(vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    return _Index(words, phrases, vocabulary, likely)


def _frequencies(docs: DataFrame, index: _Index) -> np.ndarray:
    """How many documents hold each word of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(index.vocabulary), np.int64)
            for texts in w.slices(batch.column("text")):
                words = _words(texts)
                at, code = index.found(words)
                document = np.searchsorted(words.first, at, side="right") - 1
                total += np.bincount(np.unique(document * len(total) + code) % len(total), minlength=len(total))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(index.vocabulary), np.int64)
    for word, n in rows:
        out[word] = n
    return out


def _changes(own: np.ndarray, words: np.ndarray, begin: np.ndarray, room: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest words changed, missing or inserted to read ``own`` from each place on, and how many words that covers.

    Reads forwards or backwards by ``step``, over at most ``room`` words, and may end after any of them.
    """
    width = np.arange(2 * len(own) + 1)
    cost = np.where(width <= room[:, None], width, 1 << 20)
    seen = words[np.clip(begin[:, None] + step * width[:-1], 0, len(words) - 1)]
    for word in own:
        least = cost + 1
        least[:, 1:] = np.minimum(least[:, 1:], cost[:, :-1] + (seen != word))
        cost = np.minimum.accumulate(least - width, axis=1) + width
        cost[width > room[:, None]] = 1 << 20
    # of equally good ends, the one nearest to the template's own length
    best = np.argmin(cost * (4 * len(own) + 4) + np.abs(width - len(own)), axis=1)
    return cost[np.arange(len(begin)), best], best


def with_licences(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Adds ``n_words`` and ``places`` to documents: every place at which a licence template stands.

    A place has the ``label`` and ``template`` (its number), ``start`` (the word at which the
    template begins, from 0) and ``score`` (1 less the words changed, missing or inserted there, as a
    part of the template's words). Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A template that
    must agree fully is found wherever its words stand one after another.

    A null text is an empty one; without words there are no places. Columns named like the new
    ones are replaced.
    """
    index, new = _index(templates), ("n_words", "places")
    frequency = _frequencies(docs, index)
    cores = []
    for template, own, phrases in zip(templates, index.words, index.phrases):
        rarity = frequency[np.searchsorted(index.vocabulary, own)]
        if phrases or template.least == 1:
            spans = phrases[:1] or [(0, len(own))]
        else:  # one more word than may be changed, so one of them stands in every match
            spans = [(int(i), 1) for i in np.argsort(rarity, kind="stable")[: int((1 - template.least) * len(own) + 1e-9) + 1]]
        cores.append([(a, n, a + int(np.argmin(rarity[a : a + n]))) for a, n in spans])
    packed = docs.select(F.col("text").alias("text"), F.struct(*[docs[c] for c in docs.columns if c not in ("text", *new)], F.lit(0).alias("_")).alias("rest"))

    def places(words: w.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template, first word and score of every place in some documents, in order of the first word."""
        at, code = index.found(words)
        found = []
        for t, (own, phrases) in enumerate(zip(index.words, index.phrases)):
            starts, scores = [np.empty(0, np.int64)], [np.empty(0)]
            for a, n, rare in cores[t]:
                core = at[index.vocabulary[code] == own[rare]] - (rare - a)
                document = np.searchsorted(words.first, core + (rare - a), side="right") - 1
                low, high = words.first[document], words.first[document + 1]
                fits = (core >= low) & (core + n <= high)
                core, low, high = core[fits], low[fits], high[fits]
                whole = (words.hash[core[:, None] + np.arange(n)] == own[a : a + n]).all(axis=1)
                core, low, high = core[whole], low[whole], high[whole]
                if not len(core):
                    continue
                before, back = _changes(own[:a][::-1], words.hash, core - 1, core - low, -1)
                after, ahead = _changes(own[a + n :], words.hash, core + n, high - core - n, 1)
                score = (len(own) - before - after) / len(own)
                held = score >= templates[t].least
                for i in np.flatnonzero(held):
                    span = words.hash[core[i] - back[i] : core[i] + n + ahead[i]]
                    held[i] = all(any((span[j : j + m] == own[b : b + m]).all() for j in range(len(span) - m + 1)) for b, m in phrases[1:])
                starts.append((core - back)[held])
                scores.append(score[held])
            start, score = np.concatenate(starts), np.concatenate(scores)
            order = np.lexsort((-score, start))
            start, first = np.unique(start[order], return_index=True)
            found.append((np.full(len(start), t), start, score[order][first]))
        template, start, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((template, start))
        return template[order], start[order], score[order]

    labels = np.array([t.label for t in templates], object)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in w.slices(batch.column("text")):
                words = _words(texts)
                template, start, score = places(words)
                first = np.searchsorted(start, words.first).astype(np.int32)
                begins = words.first[np.searchsorted(words.first, start, side="right") - 1]
                fields = [pa.array(labels[template].tolist(), pa.string()), pa.array(template.astype(np.int32)), pa.array(start - begins), pa.array(score)]
                lists = pa.ListArray.from_arrays(pa.array(first), pa.StructArray.from_arrays(fields, ["label", "template", "start", "score"]))
                rows = batch.slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.diff(words.first)), lists], ["text", "rest", *new])

    kind = packed.schema["rest"].dataType.simpleString()
    done = packed.mapInArrow(look, f"text string, rest {kind}, n_words long, places array<struct<label string, template int, start long, score double>>")
    return done.select(*[F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns if c not in new], *new)
