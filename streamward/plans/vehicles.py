"""Ready-made camera-frame jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``frame_messages``. Reports read the counts a batch run
produces; the stream jobs read the frame table as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.operators import vehicles as V
from streamward.session import use_utc, work_folder
from streamward.sources.tables import read_table, table_path
from streamward.streaming import live
from streamward.streaming.common import read_file_stream, run_available
from streamward.streaming.vehicles import start_vehicle_stream


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "frame_messages")


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted frames; rejected messages are written to a quarantine folder."""
    m = messages(spark, data_dir)
    V.frame_rejects(m).write.parquet(work_folder(spark, "frame-rejects"))
    return V.decode_frames(m).drop("msg_ts")


def vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows of every accepted frame, computed in batch (msg_ts kept)."""
    return V.frame_counts(V.decode_frames(messages(spark, data_dir)))


def vehicle_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    m = messages(spark, data_dir)
    root = work_folder(spark, "vehicle-stream")
    stream = read_file_stream(spark, table_path(data_dir, "frame_messages"), m.schema)
    run_available(start_vehicle_stream(stream, root))
    return spark.read.parquet(f"{root}/counts").select(*V.COUNT_COLUMNS)


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vehicle_summary(vehicle_counts(spark, data_dir))


def vehicles_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vehicles_by_camera(vehicle_counts(spark, data_dir))


def vehicles_by_camera_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vehicles_by_camera_class(vehicle_counts(spark, data_dir))


def vehicles_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vehicles_over_time(vehicle_counts(spark, data_dir))


def vehicles_over_time_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vehicles_over_time_class(vehicle_counts(spark, data_dir))


def latest_frames(spark: SparkSession, data_dir: str, n: int = 300) -> DataFrame:
    return V.latest_frames(vehicle_counts(spark, data_dir), n)


def frame_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.frame_errors(V.decode_frames(messages(spark, data_dir)))


def video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.video_counts(vehicle_counts(spark, data_dir))


def live_vehicles_per_second(spark: SparkSession, data_dir: str, delay: str = "1 minute"
                             ) -> DataFrame:
    """Per-second vehicle sums kept current over the frame stream with a watermark."""
    m = messages(spark, data_dir)
    root = work_folder(spark, "live-vehicles")
    stream = read_file_stream(spark, table_path(data_dir, "frame_messages"), m.schema)
    # Replays are dropped on the same watermark that bounds the window state.
    counts = (V.frame_counts(V.decode_frames(stream, dedupe=False))
               .where(F.col("frame_time").isNotNull())
               .withWatermark("frame_time", delay)
               .dropDuplicatesWithinWatermark(["partition", "offset"]))
    agg = (counts.groupBy(F.window("frame_time", "1 second").alias("w"), "vehicle_type")
                 .agg(F.sum("count").cast("long").alias("vehicles")))
    run_available(live.start_updates(agg, f"{root}/updates", f"{root}/checkpoint"))
    cur = live.current_values(spark, f"{root}/updates", ["vehicle_type"])
    return cur.select(F.col("window_start").alias("frame_time"), "vehicle_type", "vehicles")
