"""Requested runs against one plain report run each, and saved counts against a recount."""

from __future__ import annotations

import fnmatch
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logtally.operators.reports import report_cells
from logtally.operators.requests import effective_runs, glob_counts, selected_lines
from logtally.plans import runs

START = datetime(2026, 3, 2)
RUNS = [
    (1, "logs/*/d1/*", "out/1", 3, None, None, START + timedelta(hours=5)),
    (2, "logs/a/*/*", "out/2", 60, ["WARN", "Oops"], "ERROR", START + timedelta(hours=9)),
    (3, "logs/b/*/*", "out/3", 3600, ["INFO"], "INFO", START + timedelta(days=9)),
    (4, "logs/a/d1/*", "out/4", 0, None, None, START),
]


def tables(spark, folder, requests=RUNS):
    """Log lines made up for the test: several runs read a file, some lines come late or twice."""
    words = ["ERROR", "WARN", "INFO", "Oops", "x", "\tERROR", "INFO ERROR", ""]
    rows = []
    for i in range(240):
        source = f"logs/{'ab'[i % 2]}/d{i % 3}/app.log"
        time = f"0{i % 10}:{i % 60:02}:07.000" if i % 11 else "no time"
        line = f"{time} [t] {words[i // 2 % 8]} - {words[i // 3 % 8]} {'y' * (i % 5)}"
        rows.append((source, i, line, START + timedelta(minutes=4 * i)))
        if i % 9 == 0:
            rows.append((source, i, line + " later copy ERROR", START + timedelta(days=1)))
    spark.createDataFrame(rows, "source string, line_no long, line string, received_at timestamp_ntz").write.parquet(f"{folder}/log_lines.parquet")
    spark.createDataFrame(requests, "run_id long, input_glob string, out_dir string, interval_s int, levels array<string>, error_level string, requested_at timestamp_ntz").write.parquet(f"{folder}/report_runs.parquet")
    return spark.read.parquet(f"{folder}/log_lines.parquet")


SHARED = [(i, "logs/a/*/*", f"out/{i}", 60, levels, error, START + timedelta(hours=h)) for i, levels, error, h in (
    (1, None, None, 2), (2, ["WARN", "Oops"], "ERROR", 9), (3, ["INFO"], "Oops", 30))]


def test_lines_are_counted_once_for_all_runs_with_one_glob(spark, tmp_path):
    lines = tables(spark, tmp_path, [(10 * k + i, *rest) for k in range(5) for i, *rest in SHARED])
    runs = effective_runs(spark.read.parquet(f"{tmp_path}/report_runs.parquet"))
    sizes = []
    for some in (runs, runs.where("run_id <= 3")):
        facts, files = selected_lines(lines, some)
        assert files.count() == 3
        sizes.append(glob_counts(facts, files).count())
    assert sizes[0] == sizes[1] > 50


def test_outcomes_of_runs_with_one_glob(spark, tmp_path):
    lines = tables(spark, tmp_path, [*SHARED, RUNS[3]])
    got = {r.run_id: tuple(r)[1:] for r in runs.report_run_outcomes(spark, str(tmp_path)).collect()}
    first = {}
    for r in sorted(lines.where("source like 'logs/a/%'").collect(), key=lambda r: r.received_at):
        first.setdefault((r.source, r.line_no), r.line)
    for run, _, _, _, levels, error, _ in SHARED:
        levels = levels or ["INFO", "ERROR", "DEBUG", "WARN"]
        timed = [x.split(" ") for x in first.values() if not x.startswith("no time")]
        bad = [x.split(" ") for x in first.values() if x.startswith("no time")]
        hits = sum(t in levels for x in timed for t in x)
        assert got[run] == (True, None, 3, len(first), hits, sum(any(t in [*levels, error or "ERROR"] for t in x) for x in bad))
    assert got[4] == (False, "interval_s must be at least 1", 0, 0, 0, 0)


def test_copies_are_removed_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    lines = tables(spark, tmp_path, SHARED)
    monkeypatch.setattr("logtally.sources.lines.ROWS_PER_TASK", 10)
    facts, _ = selected_lines(lines, effective_runs(spark.read.parquet(f"{tmp_path}/report_runs.parquet")))
    sizes = facts.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 120
    assert max(r["count"] for r in sizes) < 40


def test_outcomes_count_a_glob_as_a_whole(spark, tmp_path):
    lines = tables(spark, tmp_path, SHARED)
    facts, files = selected_lines(lines, effective_runs(spark.read.parquet(f"{tmp_path}/report_runs.parquet")))
    whole = {r.name: r.n for r in glob_counts(facts, files, by_second=False).collect()}
    by_second = glob_counts(facts, files).groupBy("name").agg(F.sum("n").alias("n")).collect()
    assert whole == {r.name: r.n for r in by_second}
    assert len(whole) == glob_counts(facts, files, by_second=False).count() == 4


def test_refresh_stores_no_lines_but_the_changed_ones(spark, tmp_path, monkeypatch):
    tables(spark, tmp_path, SHARED)
    kept = []
    keep = runs.stored
    monkeypatch.setattr(runs, "stored", lambda df, name: kept.append(name) or keep(df, name))
    runs.refresh_stale_runs(spark, str(tmp_path), str(tmp_path / "reports"))
    assert kept == ["effective_runs", "run_cells", "changed_outputs"]
