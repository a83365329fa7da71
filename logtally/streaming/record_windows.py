"""Ten-minute event-time windows of record counts over a stream of structured records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def record_windows(records: DataFrame, minutes: int = 10) -> DataFrame:
    """host, window_start, level, n over tumbling windows aligned to midnight.

    No watermark is set, so records arriving out of time order are still counted; the state
    holds one row per host, window and level, which grows with the time covered, not with
    the number of records.
    """
    w = F.window("ts", f"{minutes} minutes")
    counts = records.groupBy("host", w.alias("w"), "level").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("host", F.col("w.start").alias("window_start"), "level", "n")


def start_record_windows(records: DataFrame, table: str, checkpoint: str, minutes: int = 10,
                         available_now: bool = True) -> StreamingQuery:
    """Keeps ``table`` equal to the current window counts (complete output, checkpointed)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    writer = (record_windows(records, minutes).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
