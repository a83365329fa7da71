import random
import re

from pyspark.sql import functions as F

from logtally.llm.personal_data import fixed_forms, with_personal_data


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_hand(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (form, fits) in enumerate(forms) for m in re.finditer(form, text) if fits(m))


def test_fixed_forms_equal_plain_patterns():
    rng = random.Random(9)
    # fragments of made-up personal data
    parts = ["a", "b.c", "@", "x@y.de", "me@", "@host", ".com", "1", "22", "255", "256", ".", "-", " ", "+", "+1 (555) 010-9999", "4111 1111 1111 1111", "0000000000000000", "(", ")", "é", "10.0.0.1", "007", "٣"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert fixed_forms(text) == by_hand(text), text
        found += bool(by_hand(text))
    assert found > 5000


def test_long_runs_are_read_once():
    assert fixed_forms("1" * 10**6) == fixed_forms("a" * 10**6 + "@") == fixed_forms("a.1" * 10**6) == []


def test_finds_values_without_fixed_form_by_their_surroundings(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    fill = lambda: " ".join(word() for _ in range(6))
    # all numbers are made up for the test
    known = [f"{fill()} my private line +1 (555) 010-{i:04d} after six {fill()}" for i in range(40)]
    new = [f"{fill()} my private line 0171/555{i:04d}, after six {fill()}" for i in range(5)]
    plain = [f"{fill()} order number {i:07d} was sent {fill()} in 2019-2020" for i in range(40)]
    rows = [(i, t, "x") for i, t in enumerate([*known, *new, *plain, None, ""])]
    got = with_personal_data(spark.createDataFrame(rows, "doc_id long, text string, known string").repartition(4))
    assert got.columns == ["doc_id", "known", "learned"]
    got = {r.doc_id: r for r in got.collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert [tuple(s) for s in got[i].known] == by_hand(text or "")
        assert [(text[s.start : s.end], s.kind) for s in got[i].learned] == ([(f"0171/555{i - 40:04d}", 3)] if 40 <= i < 45 else [])


def test_empty_table(spark):
    assert with_personal_data(spark.createDataFrame([], "doc_id long, text string")).withColumn("x", F.lit(1)).count() == 0
