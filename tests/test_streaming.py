"""Exactly-once bookkeeping of the incremental line jobs, on small made-up batches."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from table_rows import rows_of_spark
from logtally.operators import synth as G
from logtally.streaming import line_jobs as LJ
from logtally.streaming.incremental import _write_batch

SCHEMA = "source string, line_no bigint, host string, line string, received_at string"


def _batch(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))


# Made-up log lines for the test: one file, a re-delivered copy with other text, a late line.
SRC = "logs/h1/2026-03-02/app.1.log"
B0 = [(SRC, 1, "h1", "09:00:01.000 [m] ERROR - a", "2026-03-02 09:00:02"),
      (SRC, 2, "h1", "09:00:02.000 [m] INFO  - b ERROR", "2026-03-02 09:00:03"),
      (SRC, 1, "h1", "09:00:01.000 [m] WARN  - a", "2026-03-02 09:00:05")]
B1 = [(SRC, 1, "h1", "09:00:01.000 [m] DEBUG - a", "2026-03-03 10:00:00"),
      (SRC, 3, "h1", "09:00:03.000 [m] ERROR - c", "2026-03-03 10:00:00"),
      ("logs/h1/2026-03-01/app.0.log", 1, "h1", "23:59:59.000 [m] INFO  - late", "2026-03-03 10:00:01")]


def _totals(job):
    return sorted((r.level, r.n) for r in job.result().collect())


def test_batches_count_each_line_once(spark, tmp_path):
    job = LJ.LevelTotals(spark, str(tmp_path / "totals"))
    job.process(_batch(spark, B0), 0)
    job.process(_batch(spark, B1), 1)
    job.process(_batch(spark, B1), 1)
    job.process(_batch(spark, B0 + B1), 2)
    assert _totals(job) == [("ERROR", 3), ("INFO", 2)]


def test_replay_after_a_crash_between_writes(spark, tmp_path):
    root = str(tmp_path / "dist")
    done = LJ.DailyLevelDistribution(spark, root)
    done.process(_batch(spark, B0), 0)
    new = done.ledger.new_lines(_batch(spark, B1), 1, done.payload)
    _write_batch(done.delta(new), f"{root}/ledger/deltas", 1)
    done.publish(1)
    # The run stopped here: batch 1 wrote its counts but was not recorded. A restart replays it.
    assert sum(r.n for r in done.result().collect()) == 3
    again = LJ.DailyLevelDistribution(spark, root)
    again.process(_batch(spark, B1), 1)
    clean = LJ.DailyLevelDistribution(spark, str(tmp_path / "clean"))
    clean.process(_batch(spark, B0 + B1), 0)
    assert rows_of_spark(again.result()) == rows_of_spark(clean.result())


def test_a_batch_rewrites_only_its_dates(spark, tmp_path):
    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "job" / "table" / "slices").rglob("*.parquet")}

    def line(day, n):
        return (f"logs/h1/2026-03-0{day}/app.0.log", n, "h1", "09:00:01.000 [m] ERROR - a", f"2026-03-09 09:00:0{n}")

    job = LJ.DailyLevelDistribution(spark, str(tmp_path / "job"))
    job.process(_batch(spark, [line(1, 1), line(2, 1), ("no/date.log", 1, "h1", "09:00:01.000 [m] ERROR - a", "2026-03-09 09:00:00")]), 0)
    first = files()
    job.process(_batch(spark, [line(2, 2), line(2, 1)]), 1)
    second = files()
    assert first.items() <= second.items()
    assert {p.parent.parent.name for p in second.keys() - first.keys()} == {"slice=of_2026-03-02"}
    job.process(_batch(spark, [(SRC, 1, "h1", None, "2026-03-09 10:00:00")]), 2)
    assert files() == second
    assert {str(r.log_date): r.n for r in job.result().collect()} == {"None": 1, "2026-03-01": 1, "2026-03-02": 2}


def test_alerts_are_emitted_once(spark, tmp_path):
    rows = [(SRC, i, "h1", f"09:00:{i:02d}.000 [m] ERROR - x", f"2026-03-02 09:01:{i:02d}") for i in range(1, 9)]
    job = LJ.ErrorAlerts(spark, str(tmp_path / "alerts"), threshold=5)
    for b, chunk in enumerate([rows[:3], rows[3:6], rows[6:]]):
        job.process(_batch(spark, chunk), b)
    job.process(_batch(spark, rows[3:6]), 1)
    alerts = spark.read.parquet(str(tmp_path / "alerts" / "alerts")).collect()
    assert [(a.batch, a.n) for a in alerts] == [(1, 6)]
    assert [(r.label, r.n) for r in job.result().collect()] == [("9:0:0", 8)]


def test_ingest_appends_new_lines_and_quarantines_the_rest(spark, tmp_path):
    files = spark.createDataFrame(
        [(1, SRC, "h1", "2026-03-02", "A", "none", "2026-03-03 00:00:00")],
        "file_id bigint, source string, host string, log_date string, layout string, codec string, arrived_at string",
    ).withColumn("log_date", F.col("log_date").cast("date")).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))
    job = LJ.LineTableIngest(spark, str(tmp_path / "ingest"), files)
    job.process(_batch(spark, B0), 0)
    job.process(_batch(spark, B1), 1)
    lines = sorted((r.line_no, r.line) for r in job.result().collect())
    assert lines == [(1, "09:00:01.000 [m] ERROR - a"), (2, "09:00:02.000 [m] INFO  - b ERROR"),
                     (3, "09:00:03.000 [m] ERROR - c")]
    quarantined = spark.read.parquet(str(tmp_path / "ingest" / "quarantine")).collect()
    assert [(q.source, q.line_no) for q in quarantined] == [("logs/h1/2026-03-01/app.0.log", 1)]


def test_row_rules_of_the_generator(spark):
    ids = spark.range(200).withColumnRenamed("id", "rid")
    msgs = G.with_random_message(ids, "rid", seed=1, min_len=1, len_span=10).collect()
    assert all(len(r.message) >= 2 for r in msgs) and msgs[0].message != msgs[1].message
    injected = G.with_injected_pattern(G.with_random_message(ids, "rid", 1, 1, 10), "rid", 1, frequency=1.0).collect()
    assert all(r.injected and re.search(G.PATTERN, r.message) for r in injected)
    plain = G.with_injected_pattern(G.with_random_message(ids, "rid", 1, 1, 10), "rid", 1, frequency=0.0)
    assert rows_of_spark(plain.select("rid", "message")) == rows_of_spark(G.with_random_message(ids, "rid", 1, 1, 10))
    levels = G.with_weighted_level(ids, "rid", 3, {"error": (0.0, 0.1), "warn": (0.5, 0.6)}).collect()
    assert {r.level for r in levels} == {"ERROR", "WARN", "INFO"}
    logs = G.generate_logs(spark, 50, seed=9)
    assert logs.count() == 50 and set(logs.columns) == {"id", "ts", "thread", "level", "logger", "message", "injected"}
