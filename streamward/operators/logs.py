"""Container logs: keep or drop lines by container, label them, parse nested JSON.

A line that is JSON yields its time, level and message; a line that is not, or
a missing path, leaves the field null and the time falls back to when the
line was read. All parsing is native (``from_json``, regular expressions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamward.functions.jsonfields import parse_strict
from streamward.functions.timecols import floor_to

LOG_SCHEMA = ("record: struct<time: struct<repr: string>, level: struct<name: string>, "
              "message: string>")
# 'YYYY-MM-DD HH:MM:SS', optional fraction, then a +HH:MM or -HH:MM offset.
LOG_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$"


def parse_logs(lines: DataFrame, include: str = ".*", job: str = "txn-logs",
               service: str = "txn", drop: str | None = None) -> DataFrame:
    """Labelled records: container, job, service, ts, level, message, line."""
    keep = lines.where(F.col("container").rlike(f"^(?:{include})$"))
    if drop:
        keep = keep.where(~F.col("container").rlike(f"^(?:{drop})$"))
    rec = keep.withColumn("_r", parse_strict(F.col("line"), LOG_SCHEMA)["record"])
    repr_ = F.col("_r.time.repr")
    ts = F.when(repr_.rlike(LOG_TIME), repr_.try_cast("timestamp"))
    return rec.select(
        F.substring_index("container", "/", -1).alias("container"),
        F.lit(job).alias("job"), F.lit(service).alias("service"),
        F.coalesce(ts, F.col("read_at")).alias("ts"),
        F.col("_r.level.name").alias("level"), F.col("_r.message").alias("message"), "line")


def levels_per_minute(records: DataFrame) -> DataFrame:
    return (records.groupBy("container", floor_to(F.col("ts"), 60).alias("minute"), "level")
                   .agg(F.count(F.lit(1)).alias("n")))
