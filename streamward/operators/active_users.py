"""Active users and devices over any span of days, from one stored summary per day.

A summary holds the number of messages and a sketch of the different users and devices. Sketches of several
days merge into that of the whole span, so messages are read once, whatever spans are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^16 registers: a standard error of 0.4 %.
SKETCH_BITS = 16


def daily_summaries(transactions: DataFrame) -> DataFrame:
    """(day, transactions, users, devices): counts and sketches per UTC day of ``msg_ts``."""
    return transactions.groupBy(F.to_date("msg_ts").alias("day")).agg(
        F.count("*").alias("transactions"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"))


def active_by_span(summaries: DataFrame, spans: list[int]) -> DataFrame:
    """(stat_date, span_days, transactions, users, devices) for every day from the first to the last summary."""
    days = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    spans_of = F.explode(F.array(*map(F.lit, spans))).alias("span_days")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("stat_date")).select("stat_date", spans_of)
    covered = (summaries.select("*", spans_of)
               .withColumn("stat_date", F.explode(F.expr("sequence(day, date_add(day, span_days - 1))"))))
    merged = covered.groupBy("stat_date", "span_days").agg(
        F.sum("transactions").alias("transactions"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"))
    return calendar.join(merged, ["stat_date", "span_days"], "left").fillna(0)
