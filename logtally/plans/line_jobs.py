"""Jobs over the collected ``log_lines`` table (and the ``log_files`` manifest)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally import DEFAULT_LEVELS
from logtally.functions.times import SHIPPED_TIME, STRICT_TIME, date_from_source, label_of
from logtally.operators import deliveries as D
from logtally.operators import lines as L
from logtally.operators import record_stats as S
from logtally.operators import reports as R
from logtally.operators import sequences as Q
from logtally.functions.patterns import PATTERN, longest_instance
from logtally.operators.context import error_context
from logtally.operators.records import parse_records, record_values, with_record
from logtally.operators.templates import mine_templates
from logtally.sources.lines import delivered_lines, first_delivery
from logtally.session import stored, work_path, work_root
from logtally.sources.tables import read_table


def _log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def _delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_lines(_log_lines(spark, tables_dir))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_records(_delivered(spark, tables_dir))[0]


def _dated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _log_lines(spark, tables_dir).select("source", "line_no", "host", "line", "received_at")
    return lines.withColumn("log_date", date_from_source(F.col("source")))


def level_hit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space token equal to a level name, with its 0-based position.

    The hits are found on every copy, so copy removal carries them instead of the text.
    """
    hits = record_values(_log_lines(spark, tables_dir), lambda rec, line: {"hits": L.level_hit_array(line)},
                         records_only=False)
    return L.level_hit_rows(hits)


def filter_timestamped_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that begin with a well-formed HH:MM:SS.mmm time of day."""
    lines = first_copy_as_stored(_log_lines(spark, tables_dir))
    return L.filter_timestamped(lines, STRICT_TIME).select("source", "line_no", "line")


def filter_timestamped_shipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that begin with a match of the simulator's shipped (faulty) timestamp pattern."""
    lines = first_copy_as_stored(_log_lines(spark, tables_dir))
    return L.filter_timestamped(lines, SHIPPED_TIME).select("source", "line_no", "line")


def first_copy_as_stored(log_lines: DataFrame) -> DataFrame:
    """The earliest copy of each line, byte for byte (no CR removal)."""
    return first_delivery(log_lines, ["line"])


def parse_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records (source, line_no, ts, thread, level, logger, message) of both layouts.

    Lines that are no records go to quarantine.
    """
    records, rejected = parse_records(_delivered(spark, tables_dir))
    rejected.select("source", "line_no", "line").write.mode("overwrite").parquet(work_path(spark, "unparsed_lines"))
    return records.select("source", "line_no", "ts", "thread", "level", "logger", "message")


def line_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each host are records of each layout, continuations, blanks, ...

    The shape is found on every copy before copies are removed, so only it is shuffled.
    """
    shapes = record_values(_log_lines(spark, tables_dir), lambda rec, line: {"shape": L.shape_of(rec, line)},
                           records_only=False)
    return shapes.groupBy("host", "shape").agg(F.count(F.lit(1)).alias("n"))


def _traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """source, line_no, record (level and ts), n_lines and trace of every record with a trace.

    Copy removal carries flags, the record's level and time, and the text of continuation lines only.
    """
    def values(rec, line):
        cont = F.coalesce(line.rlike(L.CONTINUATION), F.lit(False))
        return {"present": line.isNotNull(), "is_record": rec.isNotNull(), "is_cont": cont,
                "record": F.struct(rec["level"].alias("level"), rec["ts"].alias("ts")), "line": F.when(cont, line)}

    facts = record_values(_log_lines(spark, tables_dir), values, records_only=False).where(F.col("present"))
    # The block scan and its per-block carry both read the facts: compute them once.
    facts = stored(facts, "line_facts")
    return Q.attach_continuations(facts, F.col("is_record"), F.col("is_cont"), F.col("record")).withColumnRenamed("level", "record")


def stack_trace_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record line followed by continuation lines, with the joined trace."""
    return _traces(spark, tables_dir).select("source", "line_no", "record.level", "n_lines", "trace")


def crash_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack traces that differ only in numbers, with how often, where and since when they occur."""
    signature = F.regexp_replace("trace", "[0-9]+", "#").alias("signature")
    traces = _traces(spark, tables_dir).select(signature, "source", "record.ts")
    # per file first, so that a crash of the whole fleet is no single group of rows
    files = traces.groupBy("signature", "source").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return files.groupBy("signature").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_sources"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def error_context_lines(spark: SparkSession, tables_dir: str, around: int = 5) -> DataFrame:
    """Every ERROR record together with the lines up to five line numbers before and after it."""
    lines = _delivered(spark, tables_dir).withColumnRenamed("line", "text")
    # only a line that holds the word can be an error, so no other is parsed
    lines = with_record(lines.withColumn("line", F.when(F.col("text").contains("ERROR"), F.col("text"))))
    is_error = F.coalesce(F.col("_rec.level") == "ERROR", F.lit(False)).alias("is_error")
    # the steps of error_context read the lines several times
    lines = stored(lines.select("source", "line_no", F.col("text").alias("line"), is_error), "error_lines")
    return error_context(lines, around)


def pattern_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every injected pattern instance with its 1-based start in code points.

    Instances are found on every copy, so copy removal carries them instead of the text.
    """
    found = record_values(_log_lines(spark, tables_dir), lambda rec, line: {"found": L.pattern_instance_array(line)},
                          records_only=False)
    return L.pattern_instance_rows(found)


def pattern_share_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed record level: records, records with a pattern instance, share, longest."""
    facts = record_values(_log_lines(spark, tables_dir), lambda rec, line: {
        "level": rec["level"], "has": rec["message"].rlike(PATTERN), "max_len": longest_instance(rec["message"])})
    out = facts.groupBy("level").agg(F.count(F.lit(1)).alias("n_records"),
                                     F.sum(F.col("has").cast("bigint")).alias("n_with_pattern"),
                                     F.max("max_len").alias("max_len"))
    return out.select("level", "n_records", "n_with_pattern",
                      (F.col("n_with_pattern") / F.col("n_records")).alias("share"), "max_len")


def token_frequency_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 most frequent whitespace tokens over all lines."""
    return L.top_tokens(_delivered(spark, tables_dir), 1000)


def level_mentions_in_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often level names appear as tokens inside messages, per record level."""
    facts = record_values(_log_lines(spark, tables_dir), lambda rec, line: {
        "level": rec["level"], "mentions": L.mention_counts(rec["message"])})
    return L.level_mentions(facts)


def level_distribution_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 with the date of the source path kept, five-minute intervals."""
    cells = R.report_cells(_dated_lines(spark, tables_dir), {"bucket"}, 300, by=["log_date"])
    counts = cells.where(F.col("kind") == "bucket")
    return counts.select("log_date", "bucket", label_of(F.col("bucket") * 300).alias("label"), "level", "n")


def level_distribution_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task 1 per host at hourly intervals (days fold together)."""
    cells = R.report_cells(_dated_lines(spark, tables_dir), {"bucket"}, 3600, by=["host"])
    return cells.where(F.col("kind") == "bucket").select("host", "bucket", "level", "n")


def error_intervals_top_k_per_host(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each host's ten (date, minute) intervals with the most ERROR tokens."""
    cells = R.report_cells(_dated_lines(spark, tables_dir), {"error"}, 60, by=["host", "log_date"])
    counts = cells.where(F.col("kind") == "error").select("host", "log_date", "bucket", "n")
    w = Window.partitionBy("host").orderBy(F.col("n").desc(), F.col("log_date"), F.col("bucket"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
    return ranked.select("host", "rank", "log_date", label_of(F.col("bucket") * 60).alias("label"), "n")


def multi_interval_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level hit counts at 60, 300, 3600 and 86400-second intervals in one result.

    The minute counts are computed once; the wider intervals are multiples of a minute and
    are summed from them.
    """
    minutes = R.bucket_level_counts(_dated_lines(spark, tables_dir), 60)
    widths = F.array(*[F.lit(w) for w in (60, 300, 3600, 86400)])
    rolled = minutes.select(F.explode(widths).alias("interval_s"), "bucket", "level", "n")
    return rolled.groupBy(
        F.col("interval_s").cast("bigint").alias("interval_s"),
        F.floor(F.col("bucket") * 60 / F.col("interval_s")).cast("bigint").alias("bucket"), "level",
    ).agg(F.sum("n").cast("bigint").alias("n"))


def _record_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """source, line_no, host, ts, level of every record line, copies removed on those values."""
    return record_values(_log_lines(spark, tables_dir), lambda rec, line: {"ts": rec["ts"], "level": rec["level"]})


def host_day_level_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed-record counts by host, day and level with every subtotal and the total."""
    return S.host_day_level_cube(_record_times(spark, tables_dir))


def error_burst_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's ERROR records grouped into bursts separated by more than a minute."""
    errors = _record_times(spark, tables_dir).where(F.col("level") == "ERROR")
    # Bursts read the error records twice (minute table and sources): compute them once.
    work_root(spark)
    errors = errors.checkpoint(eager=True)
    return Q.bursts(errors, 60).withColumnRenamed("n_events", "n_errors")


def hourly_error_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour, the share of ERROR records and its trailing 24-hour share."""
    return Q.hourly_share(_record_times(spark, tables_dir), "ERROR", 24)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines reached the collector more than an hour after their day, per host and day."""
    return D.late_arrivals(_log_lines(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, distinct lines, extra copies and lines whose copies disagree."""
    return D.duplicate_deliveries(_log_lines(spark, tables_dir))


def file_coverage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciles the file manifest with the collected lines, per source."""
    return D.file_coverage(read_table(spark, tables_dir, "log_files"), _log_lines(spark, tables_dir))


def line_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose collected lines have holes in their numbering."""
    return D.line_number_gaps(_log_lines(spark, tables_dir))


def task_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The laws tying the four reports together, per level, from one pass over the lines."""
    lines = _log_lines(spark, tables_dir).select("source", "line_no", "line", "received_at")
    cells = R.report_cells(lines, {"bucket", "error", "total", "last_token"}, 3)
    sums = cells.groupBy("level").agg(
        F.sum(F.when(F.col("kind") == "bucket", F.col("n"))).alias("t1"),
        F.sum(F.when(F.col("kind") == "error", F.col("n"))).alias("t2"),
        F.sum(F.when(F.col("kind") == "total", F.col("n"))).alias("t3"),
        F.max(F.col("kind") == "last_token").alias("has_max"))
    levels = spark.createDataFrame([(lv,) for lv in DEFAULT_LEVELS], "level string")
    # sums has one row per level name (at most the four levels), so the broadcast is bounded.
    joined = levels.join(F.broadcast(sums), "level", "left")
    task1 = F.coalesce(F.col("t1"), F.lit(0)).cast("bigint")
    task3 = F.coalesce(F.col("t3"), F.lit(0)).cast("bigint")
    task2 = F.when(F.col("level") == "ERROR", F.coalesce(F.col("t2"), F.lit(0))).cast("bigint")
    return joined.select("level", task1.alias("task1"), task2.alias("task2"), task3.alias("task3"),
                         (task3 - task1).alias("extra"), F.coalesce(F.col("has_max"), F.lit(False)).alias("has_max"))



def log_template_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed record messages clustered into masked templates, with record counts."""
    return mine_templates(_records(spark, tables_dir))
