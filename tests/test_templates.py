"""Log templates, on messages made up from known statements."""

from __future__ import annotations

from collections import Counter

from logtally.operators.templates import mine_templates

# Made-up statements: the message for a number, and the template it comes from.
STATEMENTS = [
    (lambda i: f"connection to 10.0.{i}.7 closed after {i} ms", "connection to <*> closed after <NUM> ms"),
    (lambda i: f"connection to 10.0.{i}.7 opened after {i} ms", "connection to <*> opened after <NUM> ms"),
    (lambda i: f"worker {i} started", "worker <NUM> started"),
    (lambda i: f"user {chr(97 + i % 26)}{chr(97 + i // 26)}x left", "user <*> left"),
    (lambda i: "cache flushed", "cache flushed"),
]


def _mined(spark, rows, **settings):
    found = mine_templates(spark.createDataFrame(rows, "host string, level string, message string"), **settings)
    return {r.template: r for r in found.collect()}


def test_statements_are_recovered(spark):
    rows = [(f"h{i % 3}", "INFO" if i % 2 else "WARN", make(i)) for make, _ in STATEMENTS for i in range(40)]
    found = _mined(spark, rows)
    assert {t: r.n_records for t, r in found.items()} == {template: 40 for _, template in STATEMENTS}
    assert all(r.n_hosts == 3 and r.levels == "INFO,WARN" for r in found.values())
    assert found["worker <NUM> started"].example == "worker 0 started"


def test_rare_messages_share_a_template(spark):
    # made-up one-off messages next to a frequent one
    rows = [("h", "INFO", f"{a} {b}") for a in "abcdefg" for b in "hijklmn"] + [("h", "INFO", "all good")] * 60
    found = _mined(spark, rows, least=20)
    assert {t: r.n_records for t, r in found.items()} == {"all good": 60, "<*> <*>": 49}


def test_every_message_counts_once(spark):
    rows = [("h", "INFO", m) for m in ["", " ", "a  b", "a  b", "x" * 100_000, "7"]] + [(None, None, "a"), ("h", "INFO", None)]
    found = _mined(spark, rows)
    assert sum(r.n_records for r in found.values()) == 7
    tokens = Counter(len(m.split(" ")) for _, _, m in rows if m is not None)
    assert Counter({len(t.split(" ")): r.n_records for t, r in found.items()}) == tokens
    assert _mined(spark, []) == {}
