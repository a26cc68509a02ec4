"""The vehicle stream: decode frames, detect, count, append one row per frame.

Replays of a message are dropped by its key, however late they or any other
messages arrive. Each micro-batch's rows go to their own
folder (a replayed micro-batch replaces its output) and the rows per batch
come from an observation of the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from streamward.operators import vehicles as V
from streamward.operators.transactions import drop_replays
from streamward.session import discard, stage
from streamward.streaming.common import write_batch
from streamward.streaming.delivered import drop_delivered, remember_delivered


def start_vehicle_stream(messages: DataFrame, root: str,
                         detector_factory=V.comment_detector, available_now: bool = True, writer=write_batch):
    """Count the vehicles of a stream of frames; ``writer`` stores the tables, by default as folders under ``root``."""
    spark = messages.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        fresh = drop_delivered(drop_replays(batch), f"{root}/delivered", batch_id)
        parsed = stage(V.parse_frames(fresh).drop("_j"), "parsed-frames")
        try:
            accepted = parsed.where("_ok").select(
                "partition", "offset", "msg_ts", "camera_id", "timestamp", "video_name", "frame_id",
                "frame_data")
            writer(parsed.where(~F.col("_ok")).select("partition", "offset", "value"),
                   f"{root}/rejects", batch_id)
            obs = Observation(f"frames-{batch_id}")
            counts = V.frame_counts(accepted, detector_factory=detector_factory).observe(
                obs, F.count(F.lit(1)).alias("rows"))
            writer(counts, f"{root}/counts", batch_id)
            writer(spark.createDataFrame([(obs.get["rows"],)], "rows bigint"), f"{root}/progress", batch_id)
            remember_delivered(parsed, f"{root}/delivered", batch_id)
        finally:
            discard(parsed)

    query = messages.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()
