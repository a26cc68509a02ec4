"""The review stream: keyword verdicts for each incoming review, eight aspects each.

Stateless: every micro-batch is labelled with native expressions and appended
to the results table in its own folder, so a replayed micro-batch replaces its
earlier output. Empty micro-batches write nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from streamward.operators.reviews import keyword_results
from streamward.streaming.common import write_batch

RESULTS_EXTRA = ["sent_at"]


def label_batch(batch: DataFrame) -> DataFrame:
    """Result rows of one micro-batch (review_no, review, aspect, verdict, model, times)."""
    cols = ["review_no", "review"] + [c for c in RESULTS_EXTRA if c in batch.columns]
    return keyword_results(batch.select(*cols))


def start_review_stream(stream: DataFrame, table: str, progress: str, checkpoint: str,
                        available_now: bool = True, writer=write_batch,
                        label: Callable[[DataFrame], DataFrame] = label_batch):
    """Label a stream of review lines and append the rows to ``table``.

    ``progress`` receives one row per non-empty micro-batch with its row count,
    taken from an observation of the write itself (no extra pass). ``writer`` stores both tables.
    ``label`` gives the result rows of each micro-batch.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        obs = Observation(f"reviews-{batch_id}")
        rows = label(batch).observe(obs, F.count(F.lit(1)).alias("rows"))
        writer(rows, table, batch_id)
        writer(spark.createDataFrame([(obs.get["rows"],)], "rows bigint"), progress, batch_id)

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def read_results(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)
