"""Golden outputs of the six report files for a hand-checked twelve-line log.

The lines are made up for the test; they cover bucket edges, two hits on one line, trailing
spaces, characters outside the Basic Multilingual Plane, near-miss level words, a
tab-separated line, a stack-trace line and an empty line.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from logtally.operators import reports as R

LINES = [
    "09:05:01.120 [main] INFO  - alpha",
    "09:05:02.999 [main] INFO  - be7",
    "09:05:03.000 [main] ERROR - xxae0A5fbf1Z9wcg3yy",
    "09:05:04.500 [main] ERROR - disk ERROR again",
    "09:05:12.000 [main] WARN  - trailing  ",
    "10:00:00.000 [pool-1] DEBUG a.B - saw INFO",
    "10:00:01.000 [main] ERROR - z",
    "23:59:59.999 [main] WARN  - \U0001F600\U0001F600\U0001F600\U0001F600\U0001F600",
    "00:00:00.000 [main] TRACE - error Info ERROR:",
    "11:00:00.000\tERROR\ttabbed",
    "\tat a.B.run(B.java:7)",
    "",
]

EXPECTED = {
    "bucket_counts": ["10900 INFO,2", "10901 ERROR,3", "10904 WARN,1", "12000 DEBUG,1", "12000 ERROR,1",
                      "12000 INFO,1", "28799 WARN,1"],
    "level_distribution": ["10:0:0  DEBUG,1", "10:0:0  ERROR,1", "10:0:0  INFO,1", "23:59:57  WARN,1",
                           "9:5:0  INFO,2", "9:5:12  WARN,1", "9:5:3  ERROR,3"],
    "error_counts": ["10901 ERROR,3", "12000 ERROR,1"],
    "error_ranking": ["3,9:5:3  ERROR", "1,10:0:0  ERROR"],
    "level_totals": ["DEBUG,1", "ERROR,5", "INFO,3", "WARN,2"],
    "max_last_token": ["DEBUG,4", "ERROR,19", "INFO,5", "WARN,10"],
}


def _lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def _read_output(folder: Path) -> bytes:
    parts = sorted(p for p in folder.iterdir() if p.name.startswith("part-"))
    assert len(parts) == 1, parts
    return parts[0].read_bytes()


def test_pattern_report_takes_group_zero(spark):
    rows = R.max_pattern_length(_lines_df(spark, LINES)).collect()
    assert [(r.level, r.max_len) for r in rows] == [("ERROR", 15)]


MALFORMED = {
    "ERROR no timestamp": None,
    " 09:05:01.000 [main] INFO  - x": None,
    "9:05:01.000 [main] INFO  - x": None,
    "09:05:1 [main] INFO  - x": None,
    "99:99:99.000 [main] INFO  - x": "100:40:39",
    "09-05-01 [main] INFO  - x": "9:5:0",
}


@pytest.mark.parametrize("line,label", list(MALFORMED.items()))
def test_malformed_times(spark, line, label):
    df = _lines_df(spark, [line])
    dist = [(r.label, r.level, r.n) for r in R.level_distribution(df).collect()]
    bad = R.malformed_time_lines(df).collect()
    if label is None:
        assert dist == [] and len(bad) == 1
    else:
        assert dist == [(label, "INFO", 1)] and bad == []
    assert R.level_totals(df).count() == 1
    assert R.max_last_token_length(df).count() == 1


def test_empty_and_null_input(spark):
    df = spark.createDataFrame([(None,), ("",)], "line string")
    cells = R.report_cells(df)
    assert cells.count() == 0


def test_copies_count_once_as_the_earliest(spark):
    rows = [("f", 1, "09:00:00.000 [m] INFO  - a", "2026-03-02 10:00:00"),
            ("f", 1, "09:00:00.000 [m] WARN  - a", "2026-03-02 09:00:00"),
            ("f", 2, "09:00:00.000 [m] INFO  - b\r", "2026-03-02 09:00:00")]
    df = spark.createDataFrame(rows, "source string, line_no bigint, line string, received_at string")
    df = df.withColumn("received_at", df.received_at.cast("timestamp_ntz"))
    got = sorted((r.level, r.n) for r in R.bucket_level_counts(df).collect())
    assert got == [("INFO", 1), ("WARN", 1)]
    assert [r.max_len for r in R.max_last_token_length(df).where("level = 'INFO'").collect()] == [1]
