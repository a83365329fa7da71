"""Small inputs with known answers for numbering, generated text, path overlap and requested runs."""

import pytest
from pyspark.sql import functions as F

from logtally.functions.times import label_of
from logtally.operators.numbering import number_rows
from logtally.operators.records import render_log_lines
from logtally.operators.reports import level_totals
from logtally.operators.requests import sources_of_runs
from logtally.operators.synth import generate_logs, with_injected_pattern


def test_numbering_is_complete_at_volume(spark):
    rows = spark.range(400_000).select((F.col("id") % 2).alias("g"), F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 20).alias("more"), "id")
    got = number_rows(rows, ["g"], [F.col("v")])
    assert got.columns == ["g", "v", "more", "id", "position"]
    per = got.groupBy("g").agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"))
    assert sorted(map(tuple, per.collect())) == [(g, 200_000, 200_000, 1, 200_000) for g in (0, 1)]
    pairs = got.where("g = 1").orderBy("position").select("v").toPandas().v
    assert pairs.is_monotonic_increasing


def test_numbering_with_null_groups_or_none(spark):
    rows = spark.createDataFrame([(None, 2), (None, 1), ("a", 1)], "g string, v int")
    assert sorted((r.g or "", r.v, r.position) for r in number_rows(rows, ["g"], [F.col("v")]).collect()) == [("", 1, 1), ("", 2, 2), ("a", 1, 1)]
    assert sorted(r.position for r in number_rows(rows, [], [F.col("v")]).collect()) == [1, 2, 3]


def test_long_messages_keep_their_text(spark):
    row = spark.range(1).select("id", F.repeat(F.lit("y"), 3_000_000).alias("message"))
    got = with_injected_pattern(row, "id", seed=1, frequency=2.0, pattern="([a-c][0-3]){2,2}").select(F.length("message")).first()
    assert got[0] == 3_000_004


def test_repeat_counts_are_even_from_zero(spark):
    rows = spark.range(4000).withColumn("message", F.lit(""))
    got = with_injected_pattern(rows, "id", seed=1, frequency=2.0, pattern="([a-c]){0,3}").groupBy(F.length("message").alias("n")).count().collect()
    assert {r.n for r in got} == {0, 1, 2, 3} and all(850 < r["count"] < 1150 for r in got)


def test_generated_logs_render_and_report(spark):
    logs = generate_logs(spark, 20_000, seed=5, thread="worker 1", logger="app.Main", start="2026-03-02 10:00:00")
    first = logs.orderBy("id").first()
    assert str(first.ts) == "2026-03-02 10:00:00" and (first.thread, first.logger) == ("worker 1", "app.Main")
    assert logs.where("level = 'ERROR'").count() == pytest.approx(200, abs=75)
    lines = render_log_lines(logs.withColumn("record_id", F.col("id")), "B").select("line")
    hits = {r.level: r.n for r in level_totals(lines).collect()}
    assert hits == {r.level: r["count"] for r in logs.where("level <> 'TRACE'").groupBy("level").count().collect()}


def test_runs_find_their_sources(spark):
    sources = ["logs/a/d1/app.1.log", "logs/a/d2/app.1.log", "logs/b/d1/x.log", "other/b/d1/x.log"]
    globs = ["logs/*/d1/*", "logs/a/", "logs/*/d1/app.*", "*/b/*/x.log", "logs/c/*", "lo*/b/*/*"]
    want = {0: {0, 2}, 1: {0, 1}, 2: {0}, 3: {2, 3}, 5: {2}}
    lines = spark.createDataFrame([(s, i) for i, s in enumerate(sources)], "source string, i int")
    runs = spark.createDataFrame(list(enumerate(globs)), "run_id int, input_glob string")
    got = {}
    for r in sources_of_runs(lines, runs).join(lines, "source").collect():
        got.setdefault(r.run_id, set()).add(r.i)
    assert got == want


def test_labels_of_the_largest_buckets(spark):
    row = spark.range(1).select(label_of(F.lit(9223372036854775807).cast("decimal(20,0)") * 3)).first()
    hours, rest = divmod(9223372036854775807 * 3, 3600)
    assert row[0] == f"{hours}:{rest // 60}:{rest % 60}"
