import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtally.llm.packing import best_cuts, packed
from logtally.llm.token_counts import bytes_within, tokens_before, total_tokens, with_prefix_counts


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(3)
    odd = [None, "", " ", "  ", " a", "a ", "a  b", "\n", "a\nb\r\n c", "don't DON'T we'll 'S", "a1b2 3.14", "J̌ Å ≠ !̸", "ΣΑΣ ΑΣ.", "İI K", "<|endoftext|>x <|startoftext|>",
           "<s>x</s>", "▁a ▁", "a▁ b", "漢字かな。emoji 🙂🙂!", "　x\xa0y", "a\x00b", "€! €a !€", "x" * 5000, "word " * 3000, "Ünïcode ÀÉ É́"]
    alphabet = "abcXYZ '.,!?1 9\n\téÉñß漢🙂́|<>-_ "
    return odd + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 200))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts())], "doc_id long, text string, rest int").repartition(3)


def library_ids(name):
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=path(name)).encode
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path(name))
    return lambda text: whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_of_texts_and_prefixes_equal_the_library(docs, name):
    encode = library_ids(name)
    for r in with_prefix_counts(docs, path(name)).withColumn("n", total_tokens()).collect():
        raw = (r.text or "").encode()
        assert r.n == len(encode(r.text or "")), repr(r.text)
        for end, tokens in list(zip(r.prefix_ends, r.prefix_tokens))[:20]:
            if name.endswith(".model"):
                assert tokens == len(encode(raw[:end].decode()))


def test_questions_without_encoding_again(spark):
    docs = spark.createDataFrame([("one two three four",), (None,)], "text string")
    counted = with_prefix_counts(docs, path("piece_bpe_32k.model"))
    rows = counted.select(tokens_before(F.lit(8)), bytes_within(F.lit(2)), bytes_within(F.lit(99))).collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0), (2, 7, 18)]


def test_budgets_of_texts_without_spaces(spark):
    encode = library_ids("piece_bpe_32k.model")
    rows = ["漢字かな交じり文🙂。" * 900, "some words ▁ and more " * 900]
    counted = with_prefix_counts(spark.createDataFrame([(t,) for t in rows], "text string"), path("piece_bpe_32k.model"))
    for r in counted.select("text", bytes_within(F.lit(4096)).alias("cut"), tokens_before(F.lit(3000)).alias("n")).collect():
        raw = r.text.encode()
        assert 4090 < len(encode(raw[: r.cut].decode())) <= 4096
        assert abs(len(encode(raw[:3000].decode(errors="ignore"))) - r.n) <= 4


def test_packing_loses_nothing(docs):
    encode = library_ids("word_bpe_49k.json")
    for length in (2048, 64, 7):
        rows = packed(docs, path("word_bpe_49k.json"), length).collect()
        pieces, sequences = {}, {}
        for r in rows:
            ids = list(struct.unpack(f"<{r.length}I", r.ids))
            pieces.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        for i, text in enumerate(texts()):
            got = sorted(pieces[i])
            assert [x for _, ids, _ in got for x in ids] == [*encode(text or ""), 1]
            assert all(total == sum(len(ids) for _, ids, _ in got) for _, _, total in got)
            assert [s for s, _, _ in got] == list(np.cumsum([0] + [len(ids) for _, ids, _ in got])[:-1])
        for parts in sequences.values():
            parts.sort()
            assert [o for o, _ in parts] == list(np.cumsum([0] + [n for _, n in parts])[:-1])
            assert sum(n for _, n in parts) <= length
    assert sum(map(len, sequences.values())) == len(rows)


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        place = np.cumsum([0] + [rng.randrange(1, 8) for _ in range(12)])
        penalty = np.array([rng.choice([0, 3]) for _ in place])
        cost = [0.0] + [min(cost_of for cost_of in [np.inf]) for _ in place[1:]]
        for j in range(1, len(place)):
            cost[j] = penalty[j] + min(cost[i] + 10 - (place[j] - place[i]) for i in range(j) if place[j] - place[i] <= 10)
        cuts = best_cuts(place, penalty, 10, last=True)
        assert all(b - a <= 10 for a, b in zip(cuts, cuts[1:])) and (cuts[0], cuts[-1]) == (0, place[-1])
        at = {p: q for p, q in zip(place.tolist(), penalty.tolist())}
        assert sum(10 - (b - a) + at[b] for a, b in zip(cuts, cuts[1:])) == cost[-1]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packed(none, path("word_bpe_49k.json")).count() == 0
    assert with_prefix_counts(none, path("piece_bpe_32k.model")).count() == 0
