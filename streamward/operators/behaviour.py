"""Behaviour features counted from the messages themselves.

How many of a user's transactions fall in a time span is the difference of two
running counts: those up to its end and those up to its start. Running counts are
taken within an hour of one user or device and shifted by the hours before, so a
busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
#: Time spans of the velocity features, in microseconds.
SPANS = {"velocity_6h": 6 * HOUR, "velocity_24h": 24 * HOUR, "velocity_4w": 28 * 24 * HOUR}


def running_count(points: DataFrame, keys: list[str], at: str, amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows with equal keys and a time (microseconds) up to the row's own."""
    hourly = points.withColumn("_hour", F.floor(F.col(at) / HOUR))
    so_far = Window.partitionBy(*keys, "_hour").orderBy(at).rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (hourly.groupBy(*keys, "_hour").agg(F.sum(amount).alias("_sum"))
             .select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_hour").alias("_same_hour"),
                     F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    same = F.col("_hour") == F.col("_same_hour")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return (hourly.withColumn("_now", F.sum(amount).over(so_far)).join(hours, same)
            .withColumn(name, F.col("_now") + F.col("_before"))
            .drop("_hour", "_same_hour", "_now", "_before", *(f"_{k}" for k in keys)))


def velocity_features(decoded: DataFrame) -> DataFrame:
    """Per message: its user's transactions in the spans up to it, and earlier frauds on its device.

    The message itself and others at the same time count for the user, but not for the
    device. Without a user or device the counts are null.
    """
    t = F.unix_micros("event_ts")

    def point(of: str, at: Column, amount: Column | int, use: str) -> Column:
        amount = F.lit(amount) if isinstance(amount, int) else amount
        return F.struct(F.lit(of).alias("of"), F.col(of).alias("id"), at.alias("at"),
                        amount.cast("long").alias("amount"), F.lit(use).alias("use"))

    fraud = F.coalesce(F.col("fraud_bool") == 1, F.lit(False))
    points = decoded.select("partition", "offset", F.inline(F.array(
        point("user_id", t, 1, "now"), *(point("user_id", t - span, 0, name) for name, span in SPANS.items()),
        point("device_id", t, fraud, "fraud"), point("device_id", t - 1, 0, "device_fraud_count"))))
    counted = running_count(points, ["of", "id"], "at", "amount", "so_far")

    def until(use: str) -> Column:
        return F.max(F.when((F.col("use") == use) & F.col("id").isNotNull(), F.col("so_far")))

    return counted.groupBy("partition", "offset").agg(
        *((until("now") - until(name)).alias(name) for name in SPANS),
        until("device_fraud_count").alias("device_fraud_count"))
