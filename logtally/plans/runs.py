"""Requested report runs and restarts from saved stage-one count files.

Outputs of many runs are written in one job: under a root folder, each run's files sit in
``out_dir=<run's out_dir>/report=<output>/`` (Spark's partition folders), and a rerun of a run
replaces only that run's folders (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.functions.times import label_of
from logtally.operators.numbering import number_rows
from logtally.operators.requests import asks_for, effective_runs, glob_counts, quarantined_lines, run_cells, selected_lines, validate_requests
from logtally.plans.report_files import FILE_ORDER, OUTPUTS, output_lines, unnumbered_lines
from logtally.session import output_folder, stored, work_path
from logtally.sources.counts import read_bucket_counts as parse_saved, with_parsed_counts
from logtally.sources.tables import read_table


def write_partitioned_reports(lines: DataFrame, root: str, order: Sequence[str] = ("position",)) -> None:
    """Writes out_dir, report, line as text files per (out_dir, report), each in the given order.

    A long report is cut into several part files whose names sort like its lines.
    """
    (lines.repartitionByRange("out_dir", "report", *order).sortWithinPartitions("out_dir", "report", *order)
     .select("out_dir", "report", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("out_dir", "report").text(root))


def validate_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run checked for usable parameters and non-overlapping paths."""
    return validate_requests(read_table(spark, tables_dir, "report_runs")).select("run_id", "valid", "reason")


def _selected(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The valid runs, the small values of the lines that they select, and the globs of each file."""
    runs = stored(effective_runs(read_table(spark, tables_dir, "report_runs")), "effective_runs")
    return runs, *selected_lines(read_table(spark, tables_dir, "log_lines").select("source", "line_no", "line", "received_at"), runs)


def _outputs(cells: DataFrame) -> DataFrame:
    return output_lines(cells, F.col("_interval"), OUTPUTS, by=["run_id", "out_dir", "_interval"])


def requested_reports_root(spark: SparkSession) -> str:
    """Where the outputs of requested runs are kept: the same folder for every call in a work folder."""
    return output_folder(spark, "requested_reports")


def run_requested_reports(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Runs every valid request over the lines its glob selects, counting the lines once for all runs.

    Under ``root``, rejected runs are written to ``rejected/``, the six outputs of each run under
    its out_dir in ``reports/``, and its quarantined lines in ``quarantine/``; earlier outputs of
    the same runs are replaced. Returns run_id, report, position, line.
    """
    root = root or requested_reports_root(spark)
    rejected = validate_requests(read_table(spark, tables_dir, "report_runs")).where(~F.col("valid"))
    rejected.select("run_id", "reason").write.mode("overwrite").parquet(f"{root}/rejected")
    runs, facts, files = _selected(spark, tables_dir)
    facts = stored(facts, "line-facts")
    cells = stored(run_cells(glob_counts(facts, files), runs), "run_cells")
    out = stored(_outputs(cells), "requested_outputs")
    write_partitioned_reports(out, f"{root}/reports")
    (quarantined_lines(facts, files, runs)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("out_dir").parquet(f"{root}/quarantine"))
    return out.select("run_id", "report", "position", "line")


def refresh_stale_runs(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Output lines that change because lines arrived after a run was requested: run_id, report, line, change.

    ``change`` is ``added`` or ``removed``. Old and new version come from one count of the lines, and
    only counts that differ are turned into lines: no two counts of an output share a line. The
    outputs of runs with a change are rewritten under their out_dir in ``root``; those of the
    others keep their files.
    """
    runs, facts, files = _selected(spark, tables_dir)
    cells = stored(run_cells(glob_counts(facts, files, by_request=True), runs), "run_cells")
    differs = cells.where("n is distinct from n_before or len is distinct from len_before")
    sides = F.array(F.struct(F.lit("added").alias("change"), "n", "len"), F.struct(F.lit("removed").alias("change"), F.col("n_before").alias("n"), F.col("len_before").alias("len")))
    sides = differs.select("run_id", "_interval", "kind", "bucket", "level", F.explode(sides).alias("_side"))
    sides = sides.select("*", "_side.*").where("n is not null or len is not null")
    changes = unnumbered_lines(sides, F.col("_interval"), OUTPUTS, by=["run_id", "change"])
    changes = stored(changes.select("run_id", "report", "line", "change"), "changed_outputs")
    stale = cells.join(differs.select("run_id").distinct(), "run_id", "left_semi")
    lines = unnumbered_lines(stale, F.col("_interval"), OUTPUTS, by=["out_dir"])
    write_partitioned_reports(lines, f"{root or requested_reports_root(spark)}/reports", FILE_ORDER)
    return changes


def saved_runs_parity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved stage-one count that a recount of the log lines doesn't confirm, and every count not saved.

    Returns run_id, output, bucket, level, saved, recounted (null where a side has none) and
    ``wrapped``: whether the two differ as a count kept in 32 bits does.
    """
    runs, facts, files = _selected(spark, tables_dir)
    counts = run_cells(glob_counts(facts, files), runs).where(F.col("kind").isin("bucket", "error"))
    recounted = counts.select("run_id", F.concat("kind", F.lit("_counts")).alias("output"), "bucket", "level", F.col("n").alias("recounted"))
    valid = validate_requests(read_table(spark, tables_dir, "report_runs")).where("valid").select("run_id")
    saved, _ = parse_saved(read_table(spark, tables_dir, "saved_counts"))
    folder = F.try_element_at(F.split("file", "/"), F.lit(-2))
    saved = saved.join(valid, "run_id", "left_semi").withColumn("output", folder).where(folder.isin("bucket_counts", "error_counts"))
    saved = saved.groupBy("run_id", "output", "bucket", "level").agg(F.sum(F.col("n").cast("decimal(28,0)")).alias("saved"))
    both = saved.join(recounted, ["run_id", "output", "bucket", "level"], "full")
    apart = F.col("saved") - F.col("recounted")
    wrapped = F.coalesce(apart % F.lit(1 << 32) == 0, F.lit(False))
    return both.where(~F.coalesce(apart == 0, F.lit(False))).select("run_id", "output", "bucket", "level", "saved", "recounted", wrapped.alias("wrapped"))


def read_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid saved count lines as typed rows; unreadable lines are written to quarantine."""
    counts, rejected = parse_saved(read_table(spark, tables_dir, "saved_counts"))
    rejected.write.mode("overwrite").parquet(work_path(spark, "saved_counts_quarantine"))
    return counts.select("run_id", "file", "bucket", "level", "n")


def saved_counts_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and file: lines, unreadable lines, negative counts and repeated keys."""
    parsed = with_parsed_counts(read_table(spark, tables_dir, "saved_counts"))
    valid = F.col("parsed").isNotNull()
    base = parsed.groupBy("run_id", "file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((~valid).cast("bigint")).alias("n_invalid"),
        F.sum((valid & (F.col("parsed.n") < 0)).cast("bigint")).alias("n_negative"))
    keys = (parsed.where(valid).groupBy("run_id", "file", "parsed.bucket", "parsed.level").agg(F.count(F.lit(1)).alias("k"))
            .where(F.col("k") > 1).groupBy("run_id", "file").agg(F.count(F.lit(1)).alias("n_repeated_keys")))
    return base.join(keys, ["run_id", "file"], "left").select(
        "run_id", "file", "n_lines", "n_invalid", "n_negative",
        F.coalesce("n_repeated_keys", F.lit(0)).cast("bigint").alias("n_repeated_keys"))


def resume_reports_from_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishes stage two of Tasks 1 and 2 from saved stage-one files of earlier runs.

    Files in a ``bucket_counts`` folder give the level distribution, files in an
    ``error_counts`` folder the error ranking, with the run's interval. Every valid line
    gives a row, repeated and negative counts included; unreadable lines are quarantined.
    Both reports are written under each run's out_dir. Returns run_id, report, position,
    label, level, n.
    """
    root = work_path(spark, "resumed_reports")
    counts, rejected = parse_saved(read_table(spark, tables_dir, "saved_counts"))
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    runs = read_table(spark, tables_dir, "report_runs").where(F.col("interval_s") >= 1).select(
        "run_id", "out_dir", "interval_s")
    folder = F.try_element_at(F.split(F.col("file"), "/"), F.lit(-2))
    report = F.when(folder == "bucket_counts", "level_distribution").when(folder == "error_counts", "error_ranking")
    rows = counts.join(runs, "run_id").select(
        "run_id", "out_dir", report.alias("report"), "bucket", "level", "n",
        label_of(F.col("bucket").cast("decimal(20,0)") * F.col("interval_s")).alias("label")).where(F.col("report").isNotNull())
    text_key = F.concat(F.col("label"), F.lit("  "), F.col("level"))
    is_dist = F.col("report") == "level_distribution"
    order = [F.when(is_dist, text_key), F.when(is_dist, F.col("n")),
             F.when(~is_dist, -F.col("n").cast("decimal(20,0)")), F.when(~is_dist, F.col("bucket")), F.col("level"), F.col("label")]
    ranked = number_rows(rows, ["run_id", "report"], order)
    line = F.when(is_dist, F.concat(text_key, F.lit(","), F.col("n").cast("string"))).otherwise(
        F.concat(F.col("n").cast("string"), F.lit(","), F.col("label"), F.lit("  "), F.col("level")))
    ranked = ranked.checkpoint(eager=True)
    write_partitioned_reports(ranked.select("out_dir", "report", "position", line.alias("line")), f"{root}/reports")
    return ranked.select("run_id", "report", "position", "label", "level", "n")


def report_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each requested run would do: valid or why not, and for valid runs the sources and
    lines its glob selects, the level hits it counts and the lines it quarantines.

    One pass over the lines for all runs, as in ``run_requested_reports``. Returns run_id,
    valid, reason, n_sources, n_lines, n_hits, n_quarantined (counts 0 for rejected runs).
    """
    runs_table = read_table(spark, tables_dir, "report_runs")
    checked = validate_requests(runs_table).select("run_id", "valid", "reason")
    runs, facts, files = _selected(spark, tables_dir)
    facts = stored(facts, "line-facts")
    named = glob_counts(facts.where("sec is not null"), files, by_second=False)
    hits = named.join(runs, "input_glob").where(F.array_contains("levels", F.col("name"))).groupBy("run_id").agg(F.sum("n").alias("n_hits"))
    bad = facts.where("bad_line is not null").groupBy("source", F.array_sort(F.array_distinct("hits")).alias("names")).agg(F.count(F.lit(1)).alias("n"))
    bad = bad.join(files, "source").groupBy("input_glob", "names").agg(F.sum("n").alias("n"))
    bad = bad.join(runs, "input_glob").where(asks_for(F.col("names"))).groupBy("run_id").agg(F.sum("n").alias("n_quarantined"))
    sizes = facts.groupBy("source").agg(F.count(F.lit(1)).alias("n")).join(files, "source")
    chosen = sizes.groupBy("input_glob").agg(F.count(F.lit(1)).alias("n_sources"), F.sum("n").alias("n_lines"))
    chosen = chosen.join(runs, "input_glob").select("run_id", "n_sources", "n_lines")
    out = checked.join(chosen, "run_id", "left").join(hits, "run_id", "left").join(bad, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("run_id", "valid", "reason",
                      *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("n_sources", "n_lines", "n_hits", "n_quarantined")])
