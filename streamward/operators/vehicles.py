"""Camera frames: decode messages, detect objects, count vehicles, report.

Decoding, base64 validation and the fault checks are native expressions. Only
the detector runs in Python, as an iterator Pandas UDF: the detector is built
once per task from a factory and applied to Arrow batches of image bytes; the
image bytes are dropped right after it.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from streamward.functions import jsonfields
from streamward.functions.ordering import top_n
from streamward.functions.timecols import floor_to, from_epoch_seconds
from streamward.operators.transactions import drop_replays
from streamward.schemas import FRAME_FIELDS, VEHICLE_CLASSES

Detector = Callable[[bytes], list[str]]

# Strict standard base64: alphabet A-Z a-z 0-9 + /, '=' padding only at the end.
_BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"


def parse_frames(messages: DataFrame) -> DataFrame:
    parsed = messages.withColumn("_j", jsonfields.parse_object(F.col("value"), FRAME_FIELDS))
    typed = parsed.select("*", *jsonfields.typed_columns(F.col("_j"), FRAME_FIELDS))
    return typed.withColumn("_ok", jsonfields.is_object(F.col("_j")) & F.col("camera_id").isNotNull())


def decode_frames(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted frames: partition, offset, msg_ts, camera_id, timestamp, video_name, frame_id, frame_data."""
    m = drop_replays(messages) if dedupe else messages
    return parse_frames(m).where("_ok").select(
        "partition", "offset", "msg_ts", "camera_id", "timestamp", "video_name", "frame_id",
        "frame_data")


def frame_rejects(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    m = drop_replays(messages) if dedupe else messages
    return parse_frames(m).where(~F.col("_ok")).select("partition", "offset", "value")


def strict_base64(text: Column) -> Column:
    """Decoded bytes of strict standard base64 text, else null."""
    ok = text.rlike(_BASE64) & (F.length(text) % 4 == 0)
    return F.when(ok, F.try_to_binary(text, F.lit("base64")))


def frame_fault(frame_data: Column) -> Column:
    """missing, not_base64, not_image or null (readable)."""
    data = strict_base64(frame_data)
    return (F.when(frame_data.isNull(), F.lit("missing"))
             .when(data.isNull(), F.lit("not_base64"))
             .when(F.substring(data, 1, 2) != F.unhex(F.lit("FFD8")), F.lit("not_image")))


def comment_detector() -> Detector:
    """Stand-in detector: the labels listed in the image's first comment segment.

    Walks the JPEG segments after the start marker; the text of the first
    comment (FF FE, 2-byte length counting itself) before the start of scan
    (FF DA) is split on ';'. No comment gives no detections.
    """
    def detect(data: bytes) -> list[str]:
        pos = 2
        n = len(data)
        while pos + 4 <= n and data[pos] == 0xFF:
            marker = data[pos + 1]
            if marker in (0xDA, 0xD9):
                return []
            length = (data[pos + 2] << 8) | data[pos + 3]
            if marker == 0xFE:
                return data[pos + 4: pos + 2 + length].decode("ascii", "replace").split(";")
            pos += 2 + length
        return []
    return detect


@lru_cache(maxsize=1)
def _loaded(detector_factory: Callable[[], Detector]) -> Detector:
    """The detector, kept by a Python worker from one task to the next."""
    return detector_factory()


def detect_objects(df: DataFrame, data_col: str,
                   detector_factory: Callable[[], Detector] = comment_detector,
                   out_col: str = "detections") -> DataFrame:
    """Run a detector over image bytes; adds ``detections`` (array<string>), drops the bytes.

    The factory runs once per Python worker, which keeps a real model for all its
    tasks; a factory defined inside another function runs once per task.
    """
    @pandas_udf("array<string>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _loaded(detector_factory)
        for images in batches:
            yield images.map(lambda b: model(bytes(b)) if b is not None else [])

    return df.withColumn(out_col, run(F.col(data_col))).drop(data_col)


def count_vehicles(detections: Column, classes: list[str] | None = None) -> tuple[Column, Column]:
    """(count, vehicle_type): kept classes in detection order, repeats included."""
    keep = F.array(*[F.lit(c) for c in (classes or VEHICLE_CLASSES)])
    kept = F.filter(F.coalesce(detections, F.array().cast("array<string>")),
                    lambda x: F.array_contains(keep, x))
    return F.size(kept).cast("int"), F.array_join(kept, ",")


def frame_counts(frames: DataFrame, classes: list[str] | None = None,
                 detector_factory: Callable[[], Detector] = comment_detector,
                 processed_at: Column | None = None) -> DataFrame:
    """One count row per decoded frame, with the fault kind as ``error``."""
    prepared = frames.withColumn("error", frame_fault(F.col("frame_data"))).withColumn(
        "_img", F.when(F.col("error").isNull(), strict_base64(F.col("frame_data"))))
    detected = detect_objects(prepared.drop("frame_data"), "_img", detector_factory)
    count, types = count_vehicles(F.col("detections"), classes)
    return detected.select(
        "partition", "offset", "msg_ts", "camera_id", "video_name", "frame_id",
        count.alias("count"), types.alias("vehicle_type"),
        from_epoch_seconds(F.floor(F.col("timestamp"))).alias("frame_time"), "error",
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"))


# Ship this module's detector code with the tasks, so Python workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNT_COLUMNS = ["partition", "offset", "camera_id", "video_name", "frame_id", "count",
                 "vehicle_type", "frame_time", "error", "processed_at"]


def vehicle_summary(counts: DataFrame) -> DataFrame:
    return counts.agg(F.sum("count").cast("long").alias("total_vehicles"),
                      F.count_distinct("camera_id").alias("cameras"),
                      F.count_distinct("vehicle_type").alias("type_lists"),
                      F.max("processed_at").alias("latest_processed_at"))


def vehicles_by_camera(counts: DataFrame) -> DataFrame:
    return counts.groupBy("camera_id", "vehicle_type").agg(
        F.sum("count").cast("long").alias("vehicles"), F.count(F.lit(1)).alias("frames"))


def _classes(counts: DataFrame) -> DataFrame:
    """One row per counted vehicle: the type list split on ','."""
    return counts.where(F.col("vehicle_type") != "").select(
        "*", F.explode(F.split("vehicle_type", ",")).alias("class"))


def vehicles_by_camera_class(counts: DataFrame) -> DataFrame:
    return _classes(counts).groupBy("camera_id", "class").agg(F.count(F.lit(1)).alias("vehicles"))


def vehicles_over_time(counts: DataFrame) -> DataFrame:
    return (counts.where(F.col("frame_time").isNotNull())
                  .groupBy("frame_time", "vehicle_type")
                  .agg(F.sum("count").cast("long").alias("vehicles")))


def vehicles_over_time_class(counts: DataFrame) -> DataFrame:
    return (_classes(counts.where(F.col("frame_time").isNotNull()))
            .groupBy("frame_time", "class").agg(F.count(F.lit(1)).alias("vehicles")))


def latest_frames(counts: DataFrame, n: int = 300) -> DataFrame:
    order = [F.col("msg_ts").desc(), F.col("partition").desc(), F.col("offset").desc()]
    return top_n(counts, n, order).select("rank", "camera_id", "frame_time", "count",
                                          "vehicle_type")


def frame_errors(frames: DataFrame) -> DataFrame:
    return (frames.withColumn("kind", frame_fault(F.col("frame_data")))
                  .where(F.col("kind").isNotNull())
                  .groupBy("camera_id", "kind").agg(F.count(F.lit(1)).alias("frames")))


def video_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("camera_id", "video_name").agg(
        F.count(F.lit(1)).alias("frames"), F.sum("count").cast("long").alias("vehicles"),
        F.max("count").alias("max_count"), F.min("frame_time").alias("first_time"),
        F.max("frame_time").alias("last_time"))


def per_second(counts: DataFrame) -> Column:
    return floor_to(F.col("frame_time"), 1)


def read_frames(folders: DataFrame) -> DataFrame:
    """(path, modificationTime, content) of the .jpg files in each ``folder``, which all executors must reach.

    Tasks list the folders and read the files, so that no list of all files has to exist in one place.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (f for batch in batches for f in batch["folder"].to_pylist()):
            for name in os.listdir(folder):
                if name.endswith(".jpg"):
                    path = os.path.join(folder, name)
                    with open(path, "rb") as file:
                        content = file.read()
                    changed = os.stat(path).st_mtime_ns // 1_000_000 * 1000
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path]), pa.array([changed], pa.timestamp("us", "UTC")), pa.array([content])],
                        names=["path", "modificationTime", "content"])

    # Folder names are short, but what they stand for is not: they are dealt out by number.
    tasks = int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return folders.select("folder").distinct().repartition(tasks).mapInArrow(
        read, "path string, modificationTime timestamp, content binary")


def frames_to_messages(images: DataFrame, fps: float = 5.0) -> DataFrame:
    """Stored frame images to frame messages.

    ``images`` is a ``binaryFile`` read of ``<camera>/<video>/<frame file>``, or what ``read_frames`` gives.
    The camera and video come from the folders; frames are numbered 0, 1, 2... in
    file-name order within their video, and timed from the video's first file's
    modification time at ``fps`` frames per second. The body is base64 without
    line breaks.
    """
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    df = images.select(
        F.element_at(parts, n - 2).alias("camera_id"),
        F.element_at(parts, n - 1).alias("video_name"),
        F.col("path"), F.col("modificationTime"), F.col("content"))
    w = Window.partitionBy("camera_id", "video_name").orderBy("path")
    start = F.min(F.unix_micros("modificationTime")).over(
        Window.partitionBy("camera_id", "video_name"))
    df = df.withColumn("frame_id", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "timestamp", start / F.lit(1e6) + F.col("frame_id") / F.lit(fps))
    body = F.regexp_replace(F.base64("content"), r"\s", "")
    value = F.to_json(F.struct("camera_id", "timestamp", "video_name", "frame_id",
                               body.alias("frame_data")))
    return df.select("camera_id", "video_name", "frame_id", "timestamp", value.alias("value"))
