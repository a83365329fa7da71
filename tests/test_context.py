"""Error context in tiny slices and groups of overlapping sets, against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logtally.operators.components import linked_by_overlap
from logtally.operators.context import error_context
from logtally.plans.line_jobs import error_context_lines


def test_context_with_tiny_slices(spark):
    rng = random.Random(4)
    rows = [(s, n, f"{s}{n}" if n % 7 else None, rng.random() < p) for s, p in (("a", 0.03), ("b", 0.3), ("c", 0.0), ("d", 0.01)) for n in range(1, 400) if rng.random() < 0.8]
    want = []
    for s in "abcd":
        errors, block = {}, None
        for n in sorted(n for x, n, _, e in rows if x == s and e):
            block = block if errors and n - max(errors) <= 11 else n
            errors[n] = block
        want += [(s, n, next(b for e, b in errors.items() if abs(e - n) <= 5), err, line) for x, n, line, err in rows if x == s and any(abs(e - n) <= 5 for e in errors)]
    lines = spark.createDataFrame(rows, "source string, line_no long, line string, is_error boolean")
    for size in (3, 64, 1 << 16):
        assert sorted(map(tuple, error_context(lines, 5, size).collect()), key=repr) == sorted(want, key=repr)


def test_error_context_reads_the_log_lines_once(spark, tmp_path):
    # log lines made up for the test; of number 9 only the later copy is an error
    day = datetime(2026, 3, 2)
    text = lambda n: f"10:00:{n:02}.000 [t] {'ERROR' if n in (20, 31) else 'INFO '} - ERROR {n}"
    rows = [("logs/a/2026-03-02/x.log", n, "a", text(n), day) for n in range(1, 41)]
    rows.append(("logs/a/2026-03-02/x.log", 9, "a", text(20), day + timedelta(hours=1)))
    spark.createDataFrame(rows, "source string, line_no long, host string, line string, received_at timestamp_ntz").write.parquet(f"{tmp_path}/log_lines.parquet")
    found = error_context_lines(spark, str(tmp_path))
    assert sorted((r.line_no, r.block, r.is_error, r.line) for r in found.collect()) == [(n, 20, n in (20, 31), text(n)) for n in range(15, 37)]
    assert found.inputFiles() and not any("log_lines.parquet" in f for f in found.inputFiles())


def by_hand(sets, least):
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            component[a] = min(component[b] for b in sets if a == b or len(sets[a] & sets[b]) >= least)
    return component


def test_overlapping_sets(spark):
    rng = random.Random(8)
    for spread, size in ((60, 8), (400, 12), (25, 5)):
        sets = {f"h{i:03}": {rng.randrange(spread) for _ in range(rng.randrange(1, size))} | {1000, 1001} for i in range(120)}
        rows = [(i, m) for i, s in sets.items() for m in s] * 2
        got = linked_by_overlap(spark.createDataFrame(rows, "item string, mark int"), 3)
        assert {r["item"]: r.component for r in got.collect()} == by_hand(sets, 3)


def test_sets_that_all_fail_together_are_linked_over_one(spark):
    members = spark.range(400).select(F.col("id").alias("item"), F.explode(F.sequence(F.lit(1), F.lit(20))).alias("mark"))
    assert {r.component for r in linked_by_overlap(members, 3).collect()} == {0}
