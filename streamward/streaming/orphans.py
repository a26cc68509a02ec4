"""Predictions whose raw transaction row does not reach the archive in time, found while both streams run.

Both streams carry a ``transaction_id``. Spark keeps their rows only until the watermark, which follows the slower of the
two streams, has passed their time limit. A prediction that has met no raw row by then is reported once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamward.streaming.common import write_batch

ARCHIVED = "transaction_id string, archived_at timestamp"
PREDICTED = "partition int, offset bigint, transaction_id string, processed_at timestamp"


def match_archived(predictions: DataFrame, archived: DataFrame, limit: str = "10 minutes", disorder: str = "1 minute") -> DataFrame:
    """Predictions with their raw rows, and those whose limit has passed with a null ``archived_at``.

    A raw row counts if it comes at most ``limit`` before or after the prediction, the limit included. Rows of either
    stream may come up to ``disorder`` late; rows of equal time count as late when a micro-batch ends between them.
    """
    p = predictions.withWatermark("processed_at", disorder)
    a = archived.select(F.col("transaction_id").alias("archived_id"), "archived_at").withWatermark("archived_at", disorder)
    span = F.expr(f"INTERVAL {limit}")
    in_time = ((F.col("transaction_id") == F.col("archived_id")) & (F.col("archived_at") <= F.col("processed_at") + span)
               & (F.col("archived_at") >= F.col("processed_at") - span))
    return p.join(a, in_time, "left_outer").drop("archived_id")


def start_orphan_stream(matched: DataFrame, table: str, checkpoint: str, available_now: bool = True, writer=write_batch):
    """Append the predictions without a raw row to ``table``; rows without an id only move the time on."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        missing = batch.where("archived_at IS NULL AND transaction_id IS NOT NULL").drop("archived_at")
        writer(missing, table, batch_id)

    query = matched.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def closing_rows(predictions: DataFrame, archived: DataFrame, after: str = "1 day") -> tuple[DataFrame, DataFrame]:
    """One row for each stream, later than all others: once delivered, every earlier limit has passed.

    The raw row's id is empty and not null, as Spark removes null keys before it looks at their times.
    """
    newest = F.greatest(predictions.agg(F.max("processed_at")).scalar(), archived.agg(F.max("archived_at")).scalar())
    end = predictions.sparkSession.range(1).select((newest + F.expr(f"INTERVAL {after}")).alias("at"))
    none = F.lit(None)
    return (end.select(none.cast("int").alias("partition"), none.cast("long").alias("offset"),
                       none.cast("string").alias("transaction_id"), F.col("at").alias("processed_at")),
            end.select(F.lit("").alias("transaction_id"), F.col("at").alias("archived_at")))
