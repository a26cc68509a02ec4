"""Alerts on a stream of samples: one notification when a series starts firing and one when it stops.

Samples arrive in the order of their times, or at most ``delay`` seconds late. An evaluation time is judged once no
more samples can arrive for it and its metric has a sample at or after it. Each micro-batch leaves what the
next one needs: the samples that coming evaluations look back at (five minutes, and the newest one of each counter
series, however old), the times judged so far, and the runs that have not ended. This state lies in two slots that are
written in turn, so that a micro-batch repeated after a failure starts from the same state as its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.operators import alerts as A
from streamward.session import discard, stage
from streamward.streaming.common import write_batch

SAMPLES = "metric string, labels string, ts timestamp, value double"
JUDGED = "metric string, since timestamp, until timestamp, complete_to timestamp, batch_id long"


def _slot(root: str, batch_id: int) -> str:
    return f"{root}/state/slot_{batch_id % 2}"


def _due_times(samples: DataFrame, judged: DataFrame, delay: int, ended: bool) -> DataFrame:
    """Per metric, the evaluation times that can be judged now and have not been judged yet."""
    step = A.STEP * 1_000_000
    newest = samples.agg(F.max("ts")).scalar()
    last = F.unix_micros("until")
    if not ended:
        last = F.least(last, F.unix_micros(newest) - delay * 1_000_000 - 1)
    before = judged.select("metric", (F.col("until") + F.expr(f"INTERVAL {A.STEP} SECONDS")).alias("next"))
    return A.sampled_spans(samples).join(F.broadcast(before), "metric", "left").select(
        "metric", F.coalesce("next", "since").alias("since"),
        F.timestamp_micros(F.floor(last / step).cast("long") * step).alias("until"),
        (newest - F.expr(f"INTERVAL {delay} SECONDS")).alias("complete_to"))


def _still_needed(samples: DataFrame, judged: DataFrame) -> DataFrame:
    """The samples that evaluations after the judged times look back at."""
    s = samples.join(F.broadcast(judged.select("metric", "until", "complete_to")), "metric")
    is_part = F.col("metric").isin(A.SHARE_PARTS)
    recent = F.when(is_part, F.col("ts") >= F.col("complete_to")).otherwise(
        F.col("ts") > F.col("until") - F.expr(f"INTERVAL {A.LOOKBACK} SECONDS"))
    older = (s.where(~recent & F.col("metric").isin(A.COUNTERS) & ~F.isnan("value")).groupBy("metric", "labels")
             .agg(F.max_by(F.struct("ts", "value"), "ts").alias("s")).select("metric", "labels", "s.ts", "s.value"))
    return s.where(recent).select(A.SAMPLE_COLUMNS).distinct().unionByName(older)


def _notifications(runs: DataFrame, judged: DataFrame) -> DataFrame:
    """What changed with the newest judged times: series that started firing, and series that stopped."""
    started = F.timestamp_micros(F.unix_micros("first_time") + A.of_rule("hold") * F.lit(1_000_000).cast("long"))
    r = (runs.withColumn("metric", A.of_rule("metric")).join(F.broadcast(judged.select("metric", "until")), "metric")
         .withColumn("started_at", started).where("last_time >= started_at"))
    told = F.coalesce(F.col("known_until") >= F.col("started_at"), F.lit(False))
    resolved = F.when(F.col("last_time") < F.col("until"), F.col("last_time") + F.expr(f"INTERVAL {A.STEP} SECONDS"))
    events = F.filter(F.array(F.when(~told, F.struct(F.lit("firing").alias("event"), F.lit(None).cast("timestamp").alias("at"))),
                              F.when(resolved.isNotNull(), F.struct(F.lit("resolved").alias("event"), resolved.alias("at")))),
                      lambda e: e.isNotNull())
    return r.select("alert", A.of_rule("severity").alias("severity"), "labels", "started_at", F.explode(events).alias("e")).select(
        "alert", "severity", "labels", "started_at", "e.event", F.col("e.at").alias("resolved_at"))


def process_samples(batch: DataFrame, batch_id: int, root: str, delay: int = 0, ended: bool = False,
                    writer=write_batch) -> None:
    """Judge the evaluation times that a micro-batch completes; ``writer`` stores the notifications.

    With ``ended``, no more samples are expected and all times up to the last sample are judged.
    """
    spark = batch.sparkSession
    before, state = _slot(root, batch_id - 1), f"{root}/state/end" if ended else _slot(root, batch_id)
    if batch_id:
        kept = spark.read.schema(SAMPLES).parquet(f"{before}/samples")
        judged = spark.read.schema(JUDGED).parquet(f"{before}/judged")
        runs = spark.read.schema(A.RUNS).parquet(f"{before}/runs")
    else:
        kept, judged, runs = (spark.createDataFrame([], schema) for schema in (SAMPLES, JUDGED, A.RUNS))
    samples = stage(A.with_used_shares(kept.unionByName(batch.select(A.SAMPLE_COLUMNS))), "alert-samples")
    rates = stage(A.rule_rates(samples), "alert-rates")

    due = _due_times(samples, judged, delay, ended).withColumn("batch_id", F.lit(batch_id).cast("long"))
    due.coalesce(1).write.mode("overwrite").parquet(f"{state}/judged")
    due = spark.read.schema(JUDGED).parquet(f"{state}/judged")

    reached = judged.select(F.col("metric"), F.col("until").alias("reached"))
    open_runs = runs.withColumn("metric", A.of_rule("metric")).join(F.broadcast(reached), "metric").where("last_time = reached")
    found = A.raised(samples, rates, due.select("metric", "since", "until"))
    A.continue_runs(found, open_runs).write.mode("overwrite").parquet(f"{state}/runs")
    _still_needed(samples, due).write.mode("overwrite").parquet(f"{state}/samples")
    writer(_notifications(spark.read.schema(A.RUNS).parquet(f"{state}/runs"), due),
           f"{root}/notifications", batch_id)
    discard(rates, samples)


def start_alert_stream(samples: DataFrame, root: str, delay: int = 0, available_now: bool = True, writer=write_batch):
    """Evaluate the alert rules while samples arrive; state, checkpoint and notifications lie under ``root``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        process_samples(batch, batch_id, root, delay, writer=writer)

    query = samples.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        query = query.trigger(availableNow=True)
    return query.start()


def end_alert_stream(spark: SparkSession, root: str, writer=write_batch) -> None:
    """Judge the last evaluation times of a stream that gets no more samples.

    Its state stays as it was: if samples do come later, the next micro-batch replaces these notifications.
    """
    last = spark.read.schema(JUDGED).parquet(f"{root}/state/slot_*/judged").agg(F.max("batch_id")).first()[0]
    process_samples(spark.createDataFrame([], SAMPLES), last + 1, root, ended=True, writer=writer)


def firing_runs(notifications: DataFrame) -> DataFrame:
    """One row per alert, series and firing run; ``resolved_at`` is null while it fires."""
    return notifications.groupBy("alert", "severity", "labels", "started_at").agg(
        F.max("resolved_at").alias("resolved_at")).select("alert", "severity", "labels", "started_at", "resolved_at")
