"""Laws between reports, generator properties, block-wise scans against brute force, and
plan shape checks."""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_rows import duck, rows_of_spark
from logtally.operators import approx as A
from logtally.operators import reports as R
from logtally.operators import sequences as Q
from logtally.operators import synth as G
from logtally.operators.requests import glob_regex
from logtally.plans import line_jobs, record_jobs, runs, synth_jobs
from logtally.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def _lines(spark, folder):
    return read_table(spark, folder, "log_lines").select("source", "line_no", "line", "received_at")


# -- laws between the reports --------------------------------------------------------------------

def test_task2_equals_error_rows_of_task1(spark, odd):
    lines = _lines(spark, odd)
    t1 = {(r.label, r.n) for r in R.level_distribution(lines).where("level = 'ERROR'").collect()}
    t2 = {(r.label, r.n) for r in R.error_ranking(lines).collect()}
    assert t1 == t2


def test_totals_bound_the_distribution(spark, odd):
    rows = {r.level: r for r in line_jobs.task_consistency_check(spark, odd).collect()}
    assert set(rows) == {"ERROR", "WARN", "INFO", "DEBUG"}
    assert all(r.extra >= 0 for r in rows.values())
    assert rows["ERROR"].task2 == rows["ERROR"].task1


def test_results_do_not_depend_on_partitioning(spark, odd):
    lines = _lines(spark, odd)
    one = rows_of_spark(R.report_cells(lines.repartition(1)))
    many = rows_of_spark(R.report_cells(lines.repartition(13, "line_no")))
    assert one == many


def test_rollup_widths_agree(spark, odd):
    sums = {}
    for r in line_jobs.multi_interval_rollup(spark, odd).collect():
        sums.setdefault(r.interval_s, {}).setdefault(r.level, 0)
        sums[r.interval_s][r.level] += r.n
    assert len({tuple(sorted(v.items())) for v in sums.values()}) == 1


def test_layouts_differ_only_by_logger_names(spark, odd):
    for r in record_jobs.layout_agreement_check(spark, odd).collect():
        assert r.n_b >= r.n_a


# -- requested runs ----------------------------------------------------------------------------------

def _glob_to_python(glob: str) -> re.Pattern:
    body = "".join("[^/]*" if c == "*" else re.escape(c) for c in glob)
    return re.compile("^" + body + (".*" if glob.endswith("/") else "") + "$", re.S)


def test_glob_regex(spark):
    df = spark.createDataFrame([("logs/*/2026-03-07/",), ("logs/node-0000/a.log",)], "g string")
    pats = [r.p for r in df.select(glob_regex(F.col("g")).alias("p")).collect()]
    probe = spark.createDataFrame([("logs/h/2026-03-07/x/y.log",), ("logs/h/i/2026-03-07/y",), ("logs/node-0000/a.log",)],
                                  "s string")
    hits = [[r.s for r in probe.where(F.col("s").rlike(p)).collect()] for p in pats]
    assert hits == [["logs/h/2026-03-07/x/y.log"], ["logs/node-0000/a.log"]]


# -- block-wise ordered scans against brute force ------------------------------------------------------

def test_out_of_order_blocks_match_brute_force(spark, odd):
    records = read_table(spark, odd, "log_records")
    got = rows_of_spark(Q.out_of_order(records, block_ids=7))
    pdf = records.select("record_id", "host", "ts").toPandas().sort_values("record_id")
    pdf["prior"] = pdf.groupby("host")["ts"].transform(lambda s: s.cummax().shift())
    late = pdf[pdf["ts"] < pdf["prior"]]
    want = sorted(((int(r.record_id), r.host, r.ts.to_pydatetime(), int((r.prior - r.ts) // pd.Timedelta(milliseconds=1)))
                   for r in late.itertuples()), key=repr)
    assert got == want


def test_stack_traces_with_tiny_blocks(spark, odd):
    from logtally.operators import lines as L
    from logtally.operators.records import with_record
    from logtally.sources.lines import delivered_lines

    lines = delivered_lines(read_table(spark, odd, "log_lines")).where(F.col("line").isNotNull())
    shaped = with_record(L.with_line_shape(lines))
    rec = F.col("shape").isin("record_a", "record_b")
    level = F.when(rec, F.col("_rec.level"))
    cont = F.col("line").rlike(L.CONTINUATION)
    small_blocks = rows_of_spark(Q.attach_continuations(shaped, rec, cont, level, block_lines=2))
    large_blocks = rows_of_spark(Q.attach_continuations(shaped, rec, cont, level, block_lines=1 << 20))
    assert small_blocks == large_blocks and small_blocks


def test_longest_messages_spread_does_not_change_result(spark, odd):
    records = read_table(spark, odd, "log_records")
    assert rows_of_spark(record_jobs.S.longest_messages(records, 5, spread=1)) == \
        rows_of_spark(record_jobs.S.longest_messages(records, 5, spread=64))


# -- approximate answers within their bounds ------------------------------------------------------------

def test_heavy_hitters_are_exact_and_complete(spark, odd):
    df = spark.createDataFrame([("a",)] * 30 + [("b",)] * 3 + [(f"u{i}",) for i in range(967)], "message string")
    got = {r.message: r.n for r in A.heavy_hitters(df.repartition(7), "message", 0.01).collect()}
    assert got == {"a": 30}


def test_distinct_estimates(spark, odd):
    con = duck(odd)
    want = dict(con.execute("select host, count(distinct thread) from log_records group by 1").fetchall())
    got = {r.host: r.n_threads for r in record_jobs.approx_distinct_threads(spark, odd).collect()}
    assert all(abs(got[h] - want[h]) <= 0.05 * want[h] for h in want)


# -- generator properties ---------------------------------------------------------------------------------

def _settings(spark, rows):
    schema = ("setting_id bigint, min_len int, len_span int, min_symbol int, max_symbol int, frequency double, "
              "seed bigint, max_count bigint, period_ms bigint, duration_minutes int, pattern string, "
              "ranges array<struct<name:string,lo:double,hi:double>>")
    return spark.createDataFrame(rows, schema)


SHIPPED = [("error", 0.0, 0.01), ("warn", 0.01, 0.2), ("debug", 0.2, 0.3), ("info", 0.3, 1.0)]


def test_shipped_settings_follow_the_simulator_rules(spark):
    s = _settings(spark, [(1, 10, 50, 32, 126, 0.07, 192837465, 10000, 10, 1, G.PATTERN, SHIPPED)])
    rows = G.generate(G.validate_settings(s)).toPandas()
    assert len(rows) == 10000 and rows["id"].tolist() == sorted(rows["id"].tolist())
    base = rows[~rows["injected"]]["message"].str.len()
    assert base.min() >= 12 and base.max() <= 60 and (base % 2 == 0).all()
    assert all(33 <= ord(c) <= 126 for m in rows["message"] for c in m)
    n = len(rows)
    for level, p in {"ERROR": 0.01, "WARN": 0.19, "DEBUG": 0.1, "INFO": 0.7}.items():
        share = (rows["level"] == level).mean()
        assert abs(share - p) <= 5 * math.sqrt(p * (1 - p) / n), level
    inj = rows["injected"].mean()
    assert abs(inj - 0.07) <= 5 * math.sqrt(0.07 * 0.93 / n)
    pat = re.compile(G.PATTERN)
    for m, injected in zip(rows["message"], rows["injected"]):
        if injected:
            assert pat.search(m)
    assert (rows["ts"].diff().dropna() == pd.Timedelta(milliseconds=10)).all()


def test_generation_is_repeatable_across_partitionings(spark):
    s = _settings(spark, [(1, 1, 10, 32, 126, 0.5, 1, 3000, 1, 1, G.PATTERN, SHIPPED)])
    v = G.validate_settings(s)
    assert rows_of_spark(G.generate(v, partitions=1)) == rows_of_spark(G.generate(v, partitions=9))


def test_no_injection_and_full_injection(spark):
    s = _settings(spark, [(1, 10, 50, 32, 126, 0.0, 5, 500, 1, 1, G.PATTERN, SHIPPED),
                          (2, 10, 50, 32, 126, 1.0, 5, 500, 1, 1, G.PATTERN, SHIPPED)])
    rows = G.generate(G.validate_settings(s)).toPandas()
    same = rows.pivot(index="id", columns="setting_id", values="message")
    pat = re.compile(G.PATTERN)
    for plain, injected in zip(same[1], same[2]):
        assert not rows.empty and pat.search(injected)
        half = len(plain) // 2
        middle = injected[half:len(injected) - half]
        assert injected[:half] == plain[:half] and injected[len(injected) - half:] == plain[half:]
        assert re.fullmatch(G.PATTERN, middle)


def test_gap_in_ranges_gives_info(spark):
    gapped = [("error", 0.0, 0.1), ("warn", 0.2, 0.3), ("debug", 0.4, 0.5), ("info", 0.6, 0.7)]
    s = _settings(spark, [(1, 10, 50, 32, 126, 0.0, 1, 100, 1, 1, G.PATTERN, gapped)])
    mix = {r.level: r.p for r in G.level_mix(G.validate_settings(s)).collect()}
    assert mix == pytest.approx({"ERROR": 0.1, "WARN": 0.1, "DEBUG": 0.1, "INFO": 0.7})


@pytest.mark.parametrize("ranges,period", [
    ([("error", 0.0, 0.5), ("warn", 0.1, 0.2), ("debug", 0.5, 0.6), ("info", 0.6, 1.0)], 10),
    ([("error", 0.0, None), ("warn", 0.1, 0.2), ("debug", 0.2, 0.3), ("info", 0.3, 1.0)], 10),
    ([("error", 0.0, 0.1), ("warn", 0.0, 0.1), ("debug", 0.1, 0.3), ("info", 0.3, 1.0)], 10),
    (SHIPPED, -10),
])
def test_invalid_settings_are_rejected(spark, ranges, period):
    s = _settings(spark, [(1, 10, 50, 32, 126, 0.1, 1, 100, period, 1, G.PATTERN, ranges)])
    row = G.validate_settings(s).collect()[0]
    assert row.valid is False and row.n is None


def test_settings_table_level_mix_sums_to_one(spark, small):
    sums = {}
    for r in synth_jobs.settings_level_mix(spark, small).collect():
        sums[r.setting_id] = sums.get(r.setting_id, 0) + r.p
    assert sums and all(abs(v - 1) < 1e-9 for v in sums.values())


# -- plan shape ---------------------------------------------------------------------------------------------

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_stays_in_the_jvm_and_combines_map_side(spark, small):
    plan = _plan(R.report_cells(_lines(spark, small)))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert "partial_min" in plan and "partial_sum" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(line_jobs.level_distribution_by_host(spark, small))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans and all("received_at" in l and "host" in l for l in scans)
    assert all(":string,line_no" in l or "line_no" in l for l in scans)


def test_glob_key_join_equals_pattern_join(spark, small):
    from logtally.operators.requests import glob_regex, sources_of_runs

    globs = ["logs/*/2026-03-07/", "logs/node-0001/*/", "logs/node-000*/2026-03-04/", "logs/*/*/app.00003.log.gz",
             "logs/nowhere/"]
    runs_df = spark.createDataFrame([(i, g) for i, g in enumerate(globs)], "run_id bigint, input_glob string")
    lines = read_table(spark, small, "log_lines").select("source", "line_no")
    by_key = rows_of_spark(lines.join(sources_of_runs(lines.select("source").distinct(), runs_df), "source").select("run_id", "source", "line_no"))
    by_pattern = rows_of_spark(lines.join(runs_df.withColumn("pattern", glob_regex(F.col("input_glob"))), F.expr("source rlike pattern"))
                               .select("run_id", "source", "line_no"))
    assert by_key == by_pattern and len({r[0] for r in by_key}) >= 3


def test_run_outcomes_agree_with_the_reports(spark, small, tmp_path):
    outcomes = {r.run_id: r for r in runs.report_run_outcomes(spark, small).collect()}
    checked = {r.run_id: r for r in runs.validate_report_requests(spark, small).collect()}
    assert set(outcomes) == set(checked)
    report = runs.run_requested_reports(spark, small)
    for run_id, r in outcomes.items():
        assert r.valid == checked[run_id].valid
        if not r.valid:
            assert (r.n_sources, r.n_lines, r.n_hits) == (0, 0, 0)
            continue
        counts = report.where((F.col("run_id") == run_id) & (F.col("report") == "bucket_counts")).collect()
        assert r.n_hits == sum(int(c.line.rsplit(",", 1)[1]) for c in counts)
        table = read_table(spark, small, "report_runs").where(F.col("run_id") == run_id).collect()[0]
        pattern = _glob_to_python(table.input_glob)
        keys = {(x.source, x.line_no) for x in read_table(spark, small, "log_lines").select("source", "line_no").collect()
                if pattern.match(x.source)}
        assert r.n_lines == len(keys) and r.n_sources == len({k[0] for k in keys})


def test_forecast_recovers_a_daily_pattern_on_a_held_out_day(spark):
    from datetime import datetime, timedelta

    from logtally.operators import forecast as FC

    # Made-up records for the test: every day host "a" logs 6 errors at 03:xx and one INFO
    # record at every other hour; the last day is held out and must be forecast.
    rows, start = [], datetime(2026, 3, 1)
    for day in range(7):
        for hour in range(24):
            ts = start + timedelta(days=day, hours=hour, minutes=5)
            rows += [("a", ts, "ERROR")] * (6 if hour == 3 else 0) + [("a", ts, "INFO")]
    records = spark.createDataFrame(rows, "host string, ts timestamp_ntz, level string")
    cut = F.lit("2026-03-07 00:00:00").cast("timestamp_ntz")
    train = records.where(F.col("ts") < cut)
    forecast = {r.hour: r.forecast for r in FC.forecast_next_day(FC.fit_profile(FC.hourly_counts(train))).collect()}
    actual = {r.hour: r.e for r in FC.hourly_counts(records).where(F.col("hour") >= cut).collect()}
    assert set(forecast) == set(actual)
    mae = sum(abs(forecast[h] - actual[h]) for h in actual) / len(actual)
    mean_rate = sum(actual.values()) / len(actual)
    baseline = sum(abs(mean_rate - actual[h]) for h in actual) / len(actual)
    assert mae < 1e-9 < baseline


def test_distributed_numbering_equals_row_number(spark):
    from pyspark.sql import Window

    from logtally.operators.numbering import number_rows

    rows = [(g, (i * 7919) % 101, i) for g in ("a", "b", "c") for i in range(300 if g == "a" else 40)]
    df = spark.createDataFrame(rows, "g string, k bigint, i bigint")
    order = [F.col("k"), F.col("i")]
    got = rows_of_spark(number_rows(df, ["g"], order, slices=7))
    want = rows_of_spark(df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy("k", "i")).cast("bigint")))
    assert got == want
