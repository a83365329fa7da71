"""Text log sources and the report building blocks."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_rows import rows_of_spark
from logtally.operators import hits as H
from logtally.operators import ingest as I
from logtally.operators import reports as R
from logtally.sources.counts import read_bucket_counts
from logtally.sources.lines import delivered_lines, read_log_text
from logtally.sources.tables import read_table


def test_text_files_give_the_same_reports_as_the_table(spark, data_root, tmp_path):
    table = read_table(spark, str(data_root / "odd"), "log_lines")
    once = table.groupBy("source", "line_no").agg(F.min_by("line", "received_at").alias("line")).where(
        F.col("line").isNotNull() & ~F.col("line").contains("\n"))
    plain, packed = str(tmp_path / "plain"), str(tmp_path / "packed")
    once.select("line").repartition(3).write.text(plain)
    once.select("line").repartition(2).write.option("compression", "gzip").text(packed)
    want = rows_of_spark(R.report_cells(once.select("line"), {"bucket", "total", "last_token"}).drop("source", "line_no"))
    for folder in (plain, packed):
        lines = read_log_text(spark, folder)
        assert lines.where(F.col("source").contains("_SUCCESS")).count() == 0
        got = rows_of_spark(R.report_cells(lines, {"bucket", "total", "last_token"}).drop("source", "line_no"))
        assert got == want


def test_building_blocks_compose_to_task1(spark, data_root):
    lines = read_table(spark, str(data_root / "odd"), "log_lines").select("source", "line_no", "line", "received_at")
    once = delivered_lines(lines, extra=())
    steps = H.with_bucket_label(H.with_bucket(H.with_second_of_day(H.level_hits(once), "drop"), 3), 3)
    got = rows_of_spark(steps.groupBy("label", "level").count())
    want = rows_of_spark(R.level_distribution(lines).select("label", "level", "n"))
    assert got == want


def test_last_token_length_counts_utf16_units(spark):
    df = spark.createDataFrame([("x \U0001F600e\u0301  ",), ("a b",)], "line string")
    assert [r.token_len for r in H.with_last_token_length(df).collect()] == [4, 1]


def test_saved_count_lines(spark):
    # Made-up saved count lines for the test, with deliberately broken ones.
    rows = [(1, "f", "10901 ERROR,3"), (1, "f", "10901 ERROR,3\r"), (1, "f", "5 WARN,-2"),
            (1, "f", "99999999999999999999 INFO,1"), (1, "f", "7 IN FO,1"), (1, "f", ""), (1, "f", "8 INFO,1\n")]
    df = spark.createDataFrame(rows, "run_id bigint, file string, line string")
    counts, rejected = read_bucket_counts(df)
    assert sorted((r.bucket, r.level, r.n) for r in counts.collect()) == [(5, "WARN", -2), (10901, "ERROR", 3), (10901, "ERROR", 3)]
    assert rejected.count() == 4


def test_reports_over_the_clean_table_skip_copy_removal(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    lines = read_table(spark, folder, "log_lines")
    accepted = I.accepted_files(read_table(spark, folder, "log_files"))
    I.write_line_table(I.clean_lines(lines, accepted), str(tmp_path / "clean"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    raw = lines.join(accepted.select("source"), "source", "left_semi").select("source", "line_no", "line", "received_at")
    kinds = {"bucket", "total", "last_token", "quarantine"}
    fast = R.report_cells(clean, kinds, dedupe=False)
    assert "SortAggregate" not in fast._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(fast) == rows_of_spark(R.report_cells(raw, kinds))


def test_daily_log_files_read_back_as_their_lines(spark, data_root, tmp_path):
    import re

    from logtally.operators.records import render_line
    from logtally.plans.record_jobs import write_daily_logs

    records = read_table(spark, str(data_root / "odd"), "log_records")
    daily = records.select("record_id", F.to_date("ts").alias("log_date"), render_line(
        F.col("ts"), F.col("thread"), F.col("level"), F.col("logger"), F.col("message"), "A").alias("text"))
    path = str(tmp_path / "daily")
    write_daily_logs(daily, path)
    back = spark.read.text(path).groupBy("log_date", "value").count()
    got = sorted((str(r.log_date), r.value, r["count"]) for r in back.collect())
    want = {}
    for r in daily.collect():
        for piece in re.split(r"\r\n|\r|\n", r.text):
            key = (str(r.log_date), piece)
            want[key] = want.get(key, 0) + 1
    assert got == sorted((d, v, n) for (d, v), n in want.items())


def test_command_line_reports_over_text_files(spark, tmp_path):
    from logtally.__main__ import main

    # Made-up log lines for the test.
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "app.log").write_text("09:05:03.000 [main] ERROR - a\n09:05:04.000 [main] INFO  - b ERROR\n")
    main(["reports", "--input", str(logs), "--out", str(tmp_path / "out"), "--interval", "3"])
    part = next(p for p in (tmp_path / "out" / "level_distribution").iterdir() if p.name.startswith("part-"))
    assert part.read_text() == "9:5:3  ERROR,2\n9:5:3  INFO,1\n"
