"""Exactly-once bookkeeping for batches of collected lines.

Layout under ``root`` (all Parquet, partitioned by ``batch``):

- ``seen/``: the (source, line_no) keys each batch counted first, also partitioned by the
  date in the source path, so a batch reads back only the days its lines belong to;
- ``deltas/``: each batch's contribution to the job's output;
- ``batches/``: one row per finished batch.

Jobs with a summed output keep it in a ``SummedTable``, which rewrites only the dates that a batch
adds to.

A batch counts a line when the line is new: not in ``seen`` from another batch. Within the
batch the earliest received copy wins. All writes replace the batch's own partition, so a
batch that is processed again, or replayed after a crash, changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from logtally.functions.times import date_from_source
from logtally.sources.lines import LINE_KEY, first_delivery


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


#: Columns of the ledger's own tables. Named, they need not be looked up in the files at every batch.
LEDGER_COLUMNS = {"seen": "source string, line_no bigint, log_date date, batch bigint", "batches": "finished_at timestamp, batch bigint"}


def _read(spark: SparkSession, path: str, columns: str | StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None where no row was ever written."""
    try:
        return (spark.read.schema(columns) if columns else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class LineLedger:
    """Remembers processed batches and counted lines of one incremental job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame | None:
        """One of the ledger's tables, or None before anything was written to it."""
        return _read(self.spark, f"{self.root}/{name}", LEDGER_COLUMNS.get(name))

    def is_done(self, batch_id: int) -> bool:
        """Whether the batch was already processed."""
        done = self.table("batches")
        return done is not None and done.where(F.col("batch") == batch_id).limit(1).count() > 0

    def new_lines(self, batch: DataFrame, batch_id: int, payload: Sequence[str]) -> DataFrame:
        """The batch's lines not counted by another batch, earliest copy of each.

        Only the ``seen`` partitions of the dates present in the batch are read (a batch of
        arrivals spans a few days, late lines included), so the cost follows the batch, not
        the whole history.
        """
        first = first_delivery(batch, payload)
        seen = self.table("seen")
        if seen is not None:
            days = [r[0] for r in first.select(date_from_source(F.col("source")).alias("d")).distinct().collect()]
            known = [d for d in days if d is not None]
            in_days = F.col("log_date").isin(known) if known else F.lit(False)
            if len(known) < len(days):
                in_days = in_days | F.col("log_date").isNull()
            previous = seen.where(in_days & (F.col("batch") != batch_id)).select(*LINE_KEY)
            first = first.join(previous, list(LINE_KEY), "left_anti")
        return first

    def delta(self, batch_id: int) -> DataFrame | None:
        """What a batch contributed (None before any batch did)."""
        deltas = self.table("deltas")
        return None if deltas is None else deltas.where(F.col("batch") == batch_id).drop("batch")

    def process(self, batch: DataFrame, batch_id: int, payload: Sequence[str],
                delta_of: Callable[[DataFrame], DataFrame],
                publish: Callable[[int], None] | None = None) -> bool:
        """Runs one batch: counts its new lines with ``delta_of`` and records them.

        ``publish(batch_id)`` runs after the delta is written and before the batch is marked
        finished, so a crash in between replays it. Returns False when the batch was already
        processed (nothing is done then).
        """
        if self.is_done(batch_id):
            return False
        new = self.new_lines(batch, batch_id, payload).persist()
        try:
            _write_batch(delta_of(new), f"{self.root}/deltas", batch_id)
            if publish is not None:
                publish(batch_id)
            self.record(new, batch_id)
        finally:
            new.unpersist()
        return True

    def previous_batch(self, batch_id: int) -> int | None:
        """The latest finished batch before ``batch_id``."""
        done = self.table("batches")
        if done is None:
            return None
        row = done.where(F.col("batch") < batch_id).agg(F.max("batch").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def latest_batch(self) -> int | None:
        """The latest finished batch."""
        done = self.table("batches")
        if done is None:
            return None
        row = done.agg(F.max("batch").alias("b")).first()
        return None if row is None or row["b"] is None else int(row["b"])

    def record(self, new: DataFrame, batch_id: int) -> None:
        """Marks the batch's new lines as seen and the batch as finished."""
        keys = new.select(*LINE_KEY, date_from_source(F.col("source")).alias("log_date"),
                          F.lit(batch_id).cast("bigint").alias("batch"))
        (keys.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("log_date", "batch").parquet(f"{self.root}/seen"))
        _write_batch(self.spark.range(1).select(F.current_timestamp().alias("finished_at")),
                     f"{self.root}/batches", batch_id)


class SummedTable:
    """Counts by key that batches add to, cut in slices by date; a batch rewrites only its dates.

    ``slices/`` holds each version of a slice in a folder of its own, named after the batch that wrote it.
    ``versions/`` names the version of every slice after each batch. Readers ask for the slices of
    a finished batch, so they never see half of an update, and a batch that is replayed starts
    from the same slices as before. Earlier versions stay on disk.
    """

    def __init__(self, spark: SparkSession, root: str, empty: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.empty = empty
        self.keys = [c for c in empty.columns if c != "n"]
        date = F.col("log_date").cast("string") if "log_date" in self.keys else F.lit(None)
        self._slice = F.concat(F.lit("of_"), F.coalesce(date, F.lit("no_date"))).alias("slice")

    def _versions(self, batch_id: int | None) -> dict[str, int]:
        """The version of each slice after a batch: one entry for each date."""
        columns = "slice string, version bigint, batch bigint"
        kept = None if batch_id is None else _read(self.spark, f"{self.root}/versions", columns)
        return {} if kept is None else {r.slice: r.version for r in kept.where(F.col("batch") == batch_id).collect()}

    def _rows(self, versions: dict[str, int]) -> DataFrame:
        """The rows of these versions of slices; no other folder is read."""
        if not versions:
            return self.empty
        columns = StructType([*self.empty.schema.fields]).add("slice", "string").add("version", "long")
        names = [f"{name} {version}" for name, version in versions.items()]
        slices = _read(self.spark, f"{self.root}/slices", columns)
        return slices.where(F.concat_ws(" ", "slice", "version").isin(names)).select(self.empty.columns)

    def after(self, batch_id: int | None) -> DataFrame:
        """The whole table after a batch (empty before the first)."""
        return self._rows(self._versions(batch_id))

    def add(self, delta: DataFrame | None, batch_id: int, previous: int | None) -> tuple[DataFrame, DataFrame]:
        """Adds a batch's counts to the table after ``previous``; returns its slices before and after."""
        delta = self.empty if delta is None else delta.select(self.empty.columns)
        touched = [r.slice for r in delta.select(self._slice).distinct().collect()]
        versions = self._versions(previous)
        before = self._rows({name: versions[name] for name in touched if name in versions})
        now = dict.fromkeys(touched, batch_id)
        if touched:
            current = before.unionByName(delta).groupBy(*self.keys).agg(F.sum("n").cast("bigint").alias("n"))
            (current.select("*", self._slice, F.lit(batch_id).cast("bigint").alias("version")).hint("rebalance", "slice")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice", "version").parquet(f"{self.root}/slices"))
        after = self.spark.createDataFrame(list({**versions, **now}.items()), "slice string, version bigint")
        _write_batch(after.coalesce(1), f"{self.root}/versions", batch_id)
        return before, self._rows(now)
