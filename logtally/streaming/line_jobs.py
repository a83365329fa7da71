"""Incremental line jobs: per-day level distribution, level totals, error alerts, ingest,
and the daily upsert of bucket counts.

Each job is a class with ``process(batch_df, batch_id)``, usable from ``foreachBatch`` or
called directly for batch-at-a-time loads, and ``result()`` for the current output table.
``start`` wires a job to a stream of collected lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from logtally import DEFAULT_LEVELS
from logtally.functions.text import strip_one_cr, whitespace_tokens
from logtally.functions.times import date_from_source, label_of
from logtally.operators import ingest as I
from logtally.operators.reports import report_cells
from logtally.streaming.incremental import LineLedger, SummedTable

LINE_COLUMNS = ("source", "line_no", "host", "line", "received_at")


class _LineJob:
    payload: tuple[str, ...] = ("host", "line")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = LineLedger(spark, f"{self.root}/ledger")

    def delta(self, new: DataFrame) -> DataFrame:
        """The contribution of a batch's new lines: the keys and n."""
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Counts one batch of collected lines (a no-op when it was already processed)."""
        self.ledger.process(batch, batch_id, self.payload, self.delta, self.publish)

    def table(self) -> SummedTable:
        """The stored output."""
        return SummedTable(self.spark, f"{self.root}/table", self.empty())

    def publish(self, batch_id: int) -> None:
        """Adds this batch's delta to the output table."""
        self.table().add(self.ledger.delta(batch_id), batch_id, self.ledger.previous_batch(batch_id))

    def empty(self) -> DataFrame:
        """The output with no rows."""
        raise NotImplementedError

    def totals(self) -> DataFrame:
        """The summed output after the latest batch."""
        return self.table().after(self.ledger.latest_batch())

    def result(self) -> DataFrame:
        """The current output table."""
        return self.totals()


class DailyLevelDistribution(_LineJob):
    """Task 1 per calendar date of the source path, 300-second buckets, kept current."""

    def __init__(self, spark: SparkSession, root: str, interval: int = 300):
        super().__init__(spark, root)
        self.interval = interval

    def delta(self, new: DataFrame) -> DataFrame:
        lines = new.select("source", "line_no", "line", date_from_source(F.col("source")).alias("log_date"))
        cells = report_cells(lines, {"bucket"}, self.interval, by=["log_date"])
        return cells.where(F.col("kind") == "bucket").select("log_date", "bucket", "level", "n")

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], "log_date date, bucket bigint, level string, n bigint")

    def result(self) -> DataFrame:
        t = self.totals()
        return t.select("log_date", "bucket", label_of(F.col("bucket") * F.lit(self.interval)).alias("label"), "level", "n")


class LevelTotals(_LineJob):
    """Task 3 totals (whitespace tokens equal to a level name), kept current."""

    def delta(self, new: DataFrame) -> DataFrame:
        hits = F.filter(whitespace_tokens(strip_one_cr(F.col("line"))), lambda t: t.isin(list(DEFAULT_LEVELS)))
        return (new.where(F.col("line").isNotNull()).select(F.explode(hits).alias("level"))
                .groupBy("level").agg(F.count(F.lit(1)).alias("n")))

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], "level string, n bigint")


class ErrorAlerts(_LineJob):
    """One alert per host, date and minute when its ERROR tokens reach ``threshold``.

    Alerts are written under ``alerts/`` by the batch in which the count crosses the
    threshold, so each is emitted once, also across restarts.
    """

    def __init__(self, spark: SparkSession, root: str, threshold: int = 5, interval: int = 60):
        super().__init__(spark, root)
        self.threshold = threshold
        self.interval = interval

    def delta(self, new: DataFrame) -> DataFrame:
        lines = new.select("source", "line_no", "host", "line", date_from_source(F.col("source")).alias("log_date"))
        cells = report_cells(lines, {"error"}, self.interval, by=["host", "log_date"])
        return cells.where(F.col("kind") == "error").select("host", "log_date", "bucket", "n")

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], "host string, log_date date, bucket bigint, n bigint")

    def publish(self, batch_id: int) -> None:
        """Adds the batch's delta, then writes the alerts of the keys it took over the threshold."""
        before, after = self.table().add(self.ledger.delta(batch_id), batch_id, self.ledger.previous_batch(batch_id))
        keys = ("host", "log_date", "bucket")
        told = before.where(F.col("n") >= self.threshold).select(*[F.col(k).alias(f"told_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"told_{k}")) for k in keys]
        crossed = after.where(F.col("n") >= self.threshold).join(told, same, "left_anti")
        (crossed.select(*keys, "n", F.lit(batch_id).cast("bigint").alias("batch")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.root}/alerts"))

    def result(self) -> DataFrame:
        t = self.totals().where(F.col("n") >= self.threshold)
        return t.select("host", "log_date", label_of(F.col("bucket") * F.lit(self.interval)).alias("label"), "n")


class LineTableIngest(_LineJob):
    """Appends newly seen accepted lines to the partitioned clean line table; lines of
    sources that are not accepted go to the quarantine, once each."""

    def __init__(self, spark: SparkSession, root: str, log_files: DataFrame):
        super().__init__(spark, root)
        self.accepted = I.accepted_files(log_files)

    def delta(self, new: DataFrame) -> DataFrame:
        new_ok = new.join(self.accepted, "source").select(
            "source", "line_no", self.accepted["host"], "log_date", "layout",
            strip_one_cr(F.col("line")).alias("line"), "received_at")
        return new_ok.withColumn("n", F.lit(1))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Appends the batch's new accepted lines and quarantines the others, once each."""
        if self.ledger.is_done(batch_id):
            return
        new = self.ledger.new_lines(batch, batch_id, self.payload).persist()
        try:
            rejected = new.join(self.accepted.select("source"), "source", "left_anti")
            (rejected.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.root}/quarantine"))
            accepted = self.delta(new).drop("n").withColumn("batch", F.lit(batch_id).cast("bigint"))
            (accepted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("log_date", "batch").parquet(f"{self.root}/lines"))
            self.ledger.record(new, batch_id)
        finally:
            new.unpersist()

    def result(self) -> DataFrame:
        """The clean line table written so far."""
        try:
            table = self.spark.read.parquet(f"{self.root}/lines")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], ", ".join(
                ["source string", "line_no bigint", "host string", "log_date date", "layout string",
                 "line string", "received_at timestamp_ntz"]))
        return table.select(*I.CLEAN_COLUMNS)


def start(job: _LineJob, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts ``job`` on a streaming DataFrame of collected lines, checkpointed at ``checkpoint``."""
    writer = (lines.select(*LINE_COLUMNS).writeStream.foreachBatch(job.process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
