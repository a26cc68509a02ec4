"""Incrementally maintained counts over event-time windows.

A watermark bounds the state: windows older than the watermark are dropped
from state and rows that arrive after it may be left out. The query runs in
update mode, so each trigger emits only the windows it changed; every
micro-batch's updates land in their own folder and the current value of a
window is its update from the newest micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamward.streaming.common import write_batch


def windowed_counts(stream: DataFrame, time_col: str, delay: str, size: str,
                    keys: list[str], aggs: list[Column]) -> DataFrame:
    """Watermarked tumbling-window aggregation of a stream."""
    return (stream.withWatermark(time_col, delay)
                  .groupBy(F.window(time_col, size).alias("w"), *keys)
                  .agg(*aggs))


def start_updates(agg: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Run a windowed aggregation in update mode, one folder of updates per trigger."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch(batch.withColumn("window_start", F.col("w.start")).drop("w"), table, batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_values(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest update of every (window_start, keys) group."""
    updates = spark.read.parquet(table)
    w = Window.partitionBy("window_start", *keys).orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(w)).where("_r = 1")
                   .drop("_r", "batch_id"))
