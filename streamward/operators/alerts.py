"""The ten alert rules over monitoring samples, and the runs during which a series meets its rule.

Rules look at every series on its own, at evaluation times 15 seconds apart. What they compare is a gauge's
latest value, the used share of memory or disk, the rate of a counter, or a quantile of a histogram. A rule is
evaluated between the first and the last sample time of its metric.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamward.operators import monitoring as M

STEP = 15
LOOKBACK = 300

#: Used shares count as samples of a metric of their own: its name, the total and the free amount.
USED_SHARES = {
    "memory_used_share": ("node_memory_MemTotal_bytes", "node_memory_MemAvailable_bytes"),
    "disk_used_share": ("node_filesystem_size_bytes", "node_filesystem_free_bytes"),
}
BUCKETS = "http_request_duration_seconds_bucket"


@dataclass(frozen=True)
class AlertRule:
    """``condition`` of a value must hold for ``hold`` seconds, a multiple of the step.

    ``span`` is the length in seconds of the windows over which a counter's rate is taken, None for a gauge.
    ``series`` leaves out series by their label entries.
    """

    name: str
    severity: str
    metric: str
    condition: Callable[[Column], Column]
    hold: int
    span: int | None = None
    series: Callable[[Column], Column] | None = None


def _not_idle(labels: Column) -> Column:
    return ~M.label_value(labels, "mode").eqNullSafe("idle")


def _server_error(labels: Column) -> Column:
    return M.label_value(labels, "status").rlike("^(?:5..)$")


RULES = (
    AlertRule("InstanceDown", "critical", "up", lambda v: v == 0, 60),
    AlertRule("KafkaConsumerLagHigh", "critical", "kafka_consumergroup_lag", lambda v: v > 1000, 60),
    AlertRule("RedisErrorRate", "critical", "redis_errors_total", lambda v: v > 5, 60, span=60),
    AlertRule("HighCPUUsage", "warning", "node_cpu_seconds_total", lambda v: v > 0.9, 120, span=60, series=_not_idle),
    AlertRule("HighMemoryUsage", "warning", "memory_used_share", lambda v: v > 0.9, 120),
    AlertRule("DiskSpaceLow", "warning", "disk_used_share", lambda v: v > 0.9, 120),
    AlertRule("HighHttpErrorRate", "warning", "http_requests_total", lambda v: v > 1, 60, span=60, series=_server_error),
    AlertRule("SlowRequestDuration", "warning", BUCKETS, lambda v: v > 1, 120, span=60),
    AlertRule("TooManyKafkaErrors", "warning", "producer_errors_total", lambda v: v > 5, 60, span=60),
    AlertRule("NoMessagePublished", "warning", "messages_published_total", lambda v: v == 0, 120, span=180),
)
SHARE_PARTS = [part for parts in USED_SHARES.values() for part in parts]
GAUGES = [r.metric for r in RULES if r.span is None]
COUNTERS = [r.metric for r in RULES if r.span]
SAMPLE_COLUMNS = ["metric", "labels", "ts", "value"]


def of_rule(attribute: str) -> Column:
    """An attribute of the rule that the column ``alert`` names."""
    return F.create_map(*[F.lit(x) for r in RULES for x in (r.name, getattr(r, attribute))])[F.col("alert")]


def with_used_shares(samples: DataFrame) -> DataFrame:
    """The samples that rules need; each total and free amount of equal labels and time give one more, their used share.

    A share that cannot be computed is NaN: it has a time but no value.
    """
    name, total = F.lit(None), F.lit(False)
    for share, (whole, free) in USED_SHARES.items():
        name = F.when(F.col("metric").isin(whole, free), share).otherwise(name)
        total = total | (F.col("metric") == whole)
    pairs = (samples.where(F.col("metric").isin(SHARE_PARTS))
             .groupBy(name.alias("metric"), M.label_entries(F.col("labels")).alias("entries"), "ts")
             .agg(F.max(F.when(total, F.col("value"))).alias("total"), F.max(F.when(~total, F.col("value"))).alias("free"))
             .where("total IS NOT NULL AND free IS NOT NULL"))
    share = F.when(F.col("total") != 0, (F.col("total") - F.col("free")) / F.col("total")).otherwise(float("nan"))
    shares = pairs.select("metric", F.to_json(F.map_from_entries("entries"), {"ignoreNullFields": "false"}).alias("labels"),
                          "ts", share.alias("value"))
    wanted = F.col("metric").isin(*GAUGES, *COUNTERS, *SHARE_PARTS)
    return samples.where(wanted).select(SAMPLE_COLUMNS).unionByName(shares)


def rule_rates(samples: DataFrame) -> DataFrame:
    """Rates of the counters that rules look at, in windows that end at the evaluation times."""
    rates = None
    for span in sorted({r.span for r in RULES if r.span}):
        found = M.counter_rate(samples, span, STEP, [r.metric for r in RULES if r.span == span])
        rates = found if rates is None else rates.unionByName(found)
    return rates


def sampled_spans(samples: DataFrame) -> DataFrame:
    """The first and last sample time of each metric, as (metric, since, until)."""
    return samples.groupBy("metric").agg(F.min("ts").alias("since"), F.max("ts").alias("until"))


def raised(samples: DataFrame, rates: DataFrame, due: DataFrame) -> DataFrame:
    """(alert, labels, eval_time, value) wherever a rule's condition is true at a time that is due.

    ``samples`` come from ``with_used_shares`` and ``rates`` from ``rule_rates``; ``due`` has one row per metric
    with the times ``since`` and ``until`` between which its rule is evaluated.
    """
    gauges = M.prepare_samples(samples, GAUGES).select(F.struct("metric", "entries").alias("series"), "ts", "value")
    latest = M.gauge_at_eval_times(gauges, STEP, LOOKBACK, key="series", span=samples).select(
        "series.metric", F.col("series.entries").alias("labels"), "eval_time", "value")
    counted = rates.where(F.col("metric") != BUCKETS).select(
        "metric", "labels", F.col("window_end").alias("eval_time"), F.col("rate").alias("value"))
    slow = M.histogram_quantile(rates.where(F.col("metric") == BUCKETS)).select(
        F.lit(BUCKETS).alias("metric"), "labels", (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("eval_time"),
        F.col("quantile").alias("value"))
    values = latest.unionByName(counted).unionByName(slow).join(F.broadcast(due), "metric")
    alert = F.lit(None)
    for r in RULES:
        true = (F.col("metric") == r.metric) & r.condition(F.col("value"))
        alert = F.when(true & r.series(F.col("labels")) if r.series else true, r.name).otherwise(alert)
    return (values.where("eval_time BETWEEN since AND until").select(alert.alias("alert"), "labels", "eval_time", "value")
            .where("alert IS NOT NULL"))


def alert_states(found: DataFrame) -> DataFrame:
    """Pending and firing rows of all rules, from the rows of ``raised``."""
    keyed = found.withColumn("series", F.struct("alert", "labels"))
    return M.sustain(keyed, F.lit(True), of_rule("hold"), STEP, key="series").select(
        "alert", "labels", "eval_time", "state", of_rule("severity").alias("severity"), "value")


RUNS = ("alert string, labels array<struct<key:string,value:string>>, first_time timestamp, last_time timestamp, "
        "known_until timestamp")


def continue_runs(found: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Runs of consecutive evaluation times at which a condition is true; they go on from ``open_runs``.

    ``known_until`` is the last time of the open run that a run continues, null for a new one.
    """
    rows = found.select("alert", "labels", "eval_time", F.col("eval_time").alias("first_time"),
                        F.lit(None).cast("timestamp").alias("known_until"))
    rows = rows.unionByName(open_runs.select("alert", "labels", F.col("last_time").alias("eval_time"), "first_time",
                                             F.col("last_time").alias("known_until")))
    place = F.row_number().over(Window.partitionBy("alert", "labels").orderBy("eval_time"))
    number = F.expr(f"unix_seconds(eval_time) div {STEP}") - place
    return rows.withColumn("run", number).groupBy("alert", "labels", "run").agg(
        F.min("first_time").alias("first_time"), F.max("eval_time").alias("last_time"),
        F.max("known_until").alias("known_until")).drop("run")
