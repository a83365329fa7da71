"""Level totals kept current over raw text log files that arrive in a folder.

Text lines have no number, so what counts once is the file: the stream's checkpoint remembers the
files it has read, and its state holds one count for each level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtally import DEFAULT_LEVELS
from logtally.functions.text import hits_in, whitespace_tokens

_TABLE = "level string, n bigint, batch bigint"


def start_text_level_totals(spark: SparkSession, folder: str, table: str, checkpoint: str,
                            levels: Sequence[str] = DEFAULT_LEVELS) -> StreamingQuery:
    """Counts the level tokens of all files in ``folder`` (and below) that were not read yet.

    After each batch the totals so far are written to ``table`` under the batch's number, so a batch
    that runs again after a stop replaces its own rows. The query ends when all files are read;
    start it again with the same ``checkpoint`` for those that came since.
    """
    spark.createDataFrame([], _TABLE).write.mode("append").partitionBy("batch").parquet(table)
    lines = spark.readStream.option("recursiveFileLookup", "true").text(folder)
    totals = lines.select(F.explode(hits_in(whitespace_tokens(F.col("value")), levels)).alias("level")).groupBy("level").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))

    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def text_level_totals(spark: SparkSession, table: str) -> DataFrame:
    """The latest totals: level, n."""
    every = spark.read.schema(_TABLE).parquet(table)
    latest = every.agg(F.max("batch")).first()[0]
    return every.where(F.col("batch") == F.lit(latest)).select("level", "n")
