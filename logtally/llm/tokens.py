"""Exact token ids of whole texts from public tokenizer files, at the cost of their distinct words.

Both kinds of file encode some spans of a text independently of what surrounds them. A text is
cut into such spans, each distinct span is encoded once by the tokenizer's own library, and a
fixed-size cache keeps recent spans for the next texts. Where a file or a text breaks the rules
that make spans independent, the whole text is one span, so ids always equal the library's.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from logtally.llm import words as w

#: The split pattern of word-level BPE files with word ends.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CACHE_BITS = 20
CACHED_IDS = 8
_SIMPLE = re.compile("[a-zà-öø-ÿ]+")
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True
_OTHER = np.zeros(256, bool)
_OTHER[0x21:0x7F] = True
_OTHER &= ~_LETTER
_OTHER[ord("'")] = False


class Encoded(NamedTuple):
    """Spans of some texts, the number of ids of each span, and all ids in order."""

    spans: w.Words
    count: np.ndarray
    ids: np.ndarray


class WordFile:
    """A ``tokenizers`` JSON file. Special strings inside texts become their own ids, as by default."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        kinds = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        self.by_word = steps[0].get("pattern") == {"Regex": WORD_PATTERN} and kinds == ["NFC", "Replace", "Lowercase"] and spec["post_processor"] is None
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.ends_sentence = np.zeros(len(self.ends_word), bool)
        self.ends_sentence[[i for token, i in vocabulary.items() if re.fullmatch(r"[.!?]+(</w>)?", token)]] = True

    def spans(self, texts: w.Texts) -> w.Words:
        """Words, cut once more where an ASCII letter meets an ASCII digit or mark; lower-cased in ASCII words."""
        data = texts.data
        if not self.by_word or not len(data):
            return _documents(texts, np.ones(len(texts.offsets) - 1, bool))
        after = np.append(data[1:], np.uint8(32))
        data = np.where(_UPPER[data] & (after < 128), data + 32, data).astype(np.uint8)
        before = np.append(np.uint8(32), data[:-1])
        cut = (_LETTER[before] & _OTHER[data]) | (_OTHER[before] & _LETTER[data])
        whole = _holding(texts, self.special)
        return _documents(texts, whole, w.split(texts, data=data, cut=cut))

    def encode(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each span, one after another, and how many each has."""
        lower = [s.lower() if s.isascii() else s for s in spans]
        simple = np.fromiter((self.by_word and _SIMPLE.fullmatch(s) is not None for s in lower), bool, len(spans))
        easy = [s for s, yes in zip(lower, simple) if yes]
        lines = [" ".join(easy[i : i + 32]) for i in range(0, len(easy), 32)]
        flat = np.array([i for e in self.plain.encode_batch_fast(lines, add_special_tokens=False) for i in e.ids], np.int32)
        count = np.zeros(len(spans), np.int64)
        count[simple] = np.diff(np.append(0, np.flatnonzero(self.ends_word[flat]) + 1)) if len(flat) else 0
        rest = [e.ids for e in self.whole.encode_batch_fast([s for s, yes in zip(spans, simple) if not yes], add_special_tokens=False)]
        count[~simple] = [len(x) for x in rest]
        ids = np.empty(count.sum(), np.int32)
        easy_at = np.repeat(simple, count)
        ids[easy_at] = flat
        ids[~easy_at] = [i for x in rest for i in x]
        return ids, count


class PieceFile:
    """A ``sentencepiece`` model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as model

        self.whole = SentencePieceProcessor(model_file=path)
        spec = model.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        rules = spec.normalizer_spec
        plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        self.by_word = plain and spec.trainer_spec.model_type == 2 and not any(re.search("[^▁]▁", p.piece) or p.type == 4 for p in spec.pieces)

        self.by_token = plain and spec.trainer_spec.model_type == 2 and spec.trainer_spec.byte_fallback
        #: Characters that each id stands for; a character written in bytes counts at its first byte.
        self.later_byte = np.array([p.type == 6 and 0x80 <= int(p.piece[1:-1], 16) < 0xC0 for p in spec.pieces])
        self.characters = np.array([1 if p.type == 6 else len(p.piece) for p in spec.pieces]) * ~self.later_byte

    def spans(self, texts: w.Texts) -> w.Words:
        """Runs of spaces with the word after them, without the first space, which the library puts back itself."""
        data = texts.data
        if not self.by_word or not len(data):
            return _documents(texts, np.ones(len(texts.offsets) - 1, bool))
        fresh = np.zeros(len(data) + 1, bool)
        fresh[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        inner = fresh.copy()
        fresh[texts.offsets] = True
        inner[texts.offsets] = False
        start = np.flatnonzero(fresh[:-1])
        end = np.append(start[1:], len(data))
        first = np.searchsorted(start, texts.offsets)
        start = start + inner[start]
        found = w.Words(start, end, first, w.hashes(data, start, end))
        return _documents(texts, _holding(texts, ["▁".encode()]), found)

    def encode(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each span, one after another, and how many each has; an empty span is a closing space."""
        ids = [x if s else [self.whole.piece_to_id("▁")] for s, x in zip(spans, self.whole.encode(spans, num_threads=1))]
        return np.array([i for x in ids for i in x], np.int32), np.array([len(x) for x in ids], np.int64)


def _holding(texts: w.Texts, strings: list[bytes]) -> np.ndarray:
    """Which documents hold one of some strings."""
    whole, found = texts.data.tobytes(), np.zeros(len(texts.offsets) - 1, bool)
    for string in strings:
        at = whole.find(string)
        while at >= 0:
            found[np.searchsorted(texts.offsets, at, side="right") - 1] = True
            at = whole.find(string, at + 1)
    return found


def _documents(texts: w.Texts, whole: np.ndarray, spans: w.Words | None = None) -> w.Words:
    """Replaces the spans of the documents marked in ``whole`` by one span each; empty ones have none."""
    if spans is not None and not whole.any():
        return spans
    of = np.flatnonzero(whole & (np.diff(texts.offsets) > 0))
    start, end = texts.offsets[of], texts.offsets[of + 1]
    # a text on its own is never the same span as a word
    hashed = w.mix(w.hashes(texts.data, start, end)) if len(of) else np.empty(0, np.uint64)
    if spans is not None:
        document = spans.document()
        keep = ~whole[document]
        of = np.append(of, document[keep])
        start, end, hashed = (np.append(a, b[keep]) for a, b in ((start, spans.start), (end, spans.end), (hashed, spans.hash)))
        order = np.argsort(of, kind="stable")
        of, start, end, hashed = of[order], start[order], end[order], hashed[order]
    return w.Words(start, end, np.searchsorted(of, np.arange(len(texts.offsets))), hashed)


class Encoder:
    """Encodes texts with a tokenizer file; keeps the ids of recent short spans in arrays of fixed size."""

    def __init__(self, path: str):
        self.file = PieceFile(path) if path.endswith(".model") else WordFile(path)
        self.known = np.zeros(1 << CACHE_BITS, np.uint64)
        self.count = np.zeros(1 << CACHE_BITS, np.int64)
        self.ids = np.zeros((1 << CACHE_BITS, CACHED_IDS), np.int32)

    def encode(self, texts: w.Texts) -> Encoded:
        spans = self.file.spans(texts)
        distinct, first, inverse = np.unique(spans.hash, return_index=True, return_inverse=True)
        slot = (distinct >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        hit = (self.known[slot] == distinct) & (self.count[slot] > 0)
        at = first[~hit]
        data = texts.data.tobytes()
        fresh, n = self.file.encode([data[a:b].decode() for a, b in zip(spans.start[at].tolist(), spans.end[at].tolist())])
        begins = np.cumsum(n) - n
        short = (n <= CACHED_IDS) & (n > 0)
        kept = slot[~hit][short]
        table = np.concatenate([self.ids[slot[hit]].ravel(), fresh])
        count, begin = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        count[hit], count[~hit] = self.count[slot[hit]], n
        begin[hit], begin[~hit] = np.arange(hit.sum()) * CACHED_IDS, begins + hit.sum() * CACHED_IDS
        self.known[kept], self.count[kept] = distinct[~hit][short], n[short]
        rows = np.minimum(begins[short][:, None] + np.arange(CACHED_IDS), max(len(fresh) - 1, 0))
        if len(rows):
            self.ids[kept] = fresh[rows]
        each = count[inverse]
        shift = np.repeat(begin[inverse] - (np.cumsum(each) - each), each)
        return Encoded(spans, each, table[shift + np.arange(len(shift))])


    def prefixes(self, texts: w.Texts, found: Encoded) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ends in bytes and token counts of all prefixes known from some encoded texts, and where each text's begin.

        Pair merges never reach over the end of a token, so a prefix that ends there has the same tokens alone.
        """
        first = found.spans.first
        total = np.concatenate([[0], np.cumsum(found.count)])
        if not getattr(self.file, "by_token", False):
            document = found.spans.document()
            return found.spans.end - texts.offsets[document], total[1:] - total[first[document]], first
        begins = total[first]
        document = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        read = np.concatenate([[0], np.cumsum(self.file.characters[found.ids])])
        at = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
        # the library puts a space before each text
        character = read[1:] - read[begins[document]] - 1
        end = at[np.searchsorted(at, texts.offsets)[document] + character] - texts.offsets[document]
        whole = (character > 0) & ~np.append(self.file.later_byte[found.ids[1:]], np.zeros(min(1, len(found.ids)), bool))
        tokens = np.arange(1, len(found.ids) + 1) - begins[document]
        return end[whole], tokens[whole], np.concatenate([[0], np.cumsum(whole)])[begins]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file in each Python process."""
    return Encoder(path)
