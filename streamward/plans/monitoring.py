"""Ready-made monitoring jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``metric_samples`` and ``container_logs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.functions.timecols import floor_to
from streamward.operators import alerts as A
from streamward.operators import logs as L
from streamward.operators import monitoring as M
from streamward.session import stage, use_utc
from streamward.sources.tables import read_table
from streamward.streaming import alerts as live
from streamward.streaming.common import read_file_stream, run_available


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "metric_samples")


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """5xx requests other than GET."""
    return M.select_series(samples(spark, data_dir), "http_requests_total",
                           [M.Matcher("status", "=~", "5.."), M.Matcher("method", "!=", "GET")])


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.counter_rate(samples(spark, data_dir), 60, 60)


def _bucket_rates(spark: SparkSession, data_dir: str, span: int = 60, step: int = 60):
    return M.counter_rate(samples(spark, data_dir), span, step,
                          ["http_request_duration_seconds_bucket"])


def histogram_quantile(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    return M.histogram_quantile(_bucket_rates(spark, data_dir), q)


def bucket_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.bucket_heatmap(_bucket_rates(spark, data_dir))


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    s = samples(spark, data_dir)
    return M.series_ratio(s, "node_memory_MemTotal_bytes", "node_memory_MemAvailable_bytes",
                          "memory").unionByName(
        M.series_ratio(s, "node_filesystem_size_bytes", "node_filesystem_free_bytes", "disk"))


def latest_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.latest_by_label(samples(spark, data_dir), "kafka_consumergroup_lag",
                             ["consumergroup", "topic"])


def request_rate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = M.counter_rate(samples(spark, data_dir), 60, 60, ["http_requests_total"])
    return M.sum_by(rates, ["status"]).select("status", "window_start", "rate", "increase",
                                              "series")


def service_overview(spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("job",)) -> DataFrame:
    """Requests, server errors and 95th-percentile latency per service and five minutes."""
    metrics = ["http_requests_total", "http_request_duration_seconds_bucket"]
    rates = stage(M.counter_rate(samples(spark, data_dir), 300, 300, metrics), "request-rates")
    return M.service_overview(rates, *metrics, list(by)).withColumnRenamed("quantile", "p95_seconds")


def cpu_busy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = M.counter_rate(samples(spark, data_dir), 60, 60, ["node_cpu_seconds_total"])
    mode = M.label_value(F.col("labels"), "mode")
    busy = rates.where(mode.isNull() | (mode != "idle"))
    return busy.select(M.label_value(F.col("labels"), "instance").alias("instance"),
                       M.label_value(F.col("labels"), "cpu").alias("cpu"),
                       mode.alias("mode"), "window_start", "rate",
                       (F.col("rate") > 0.9).alias("over_limit"))


# --------------------------------------------------------------------------
# Alerts


def _gauge_values(s: DataFrame, metric: str) -> DataFrame:
    every = M.prepare_samples(s, [metric], drop_nan=False).select("entries", "ts", "value")
    return M.gauge_at_eval_times(every.where(~F.isnan("value")), span=every).withColumnRenamed("entries", "labels")


def _alert(values: DataFrame, name: str, cond, hold: int, severity: str) -> DataFrame:
    out = M.sustain(values, cond, hold)
    return out.select(F.lit(name).alias("alert"), "labels", "eval_time", "state",
                      F.lit(severity).alias("severity"), "value")


def sustained_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer lag above 1000 held for one minute (critical)."""
    v = _gauge_values(samples(spark, data_dir), "kafka_consumergroup_lag")
    return _alert(v, "KafkaConsumerLag", F.col("value") > 1000, 60, "critical")


def alert_rules_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending and firing states of all ten alert rules, with their severities."""
    s = A.with_used_shares(samples(spark, data_dir))
    rates = stage(A.rule_rates(s), "alert-rates")
    return A.alert_states(A.raised(s, rates, A.sampled_spans(s)))


def alert_firing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert rule, the minutes in which at least one series was firing; 0 where none was."""
    rules = spark.createDataFrame([(r.name, r.severity) for r in A.RULES], "alert string, severity string")
    firing = (alert_rules_all(spark, data_dir).where("state = 'firing'").groupBy("alert")
              .agg(F.count_distinct(floor_to(F.col("eval_time"), 60)).alias("firing_minutes")))
    return rules.join(firing, "alert", "left").select("alert", "severity", F.coalesce(
        "firing_minutes", F.lit(0).cast("long")).alias("firing_minutes"))


def run_alert_stream(spark: SparkSession, source: str, root: str, delay: int = 0, files_per_trigger: int | None = None) -> None:
    """Notify of alerts in the samples that have arrived under ``source`` since the last run; see ``streaming.alerts``."""
    use_utc(spark)
    stream = read_file_stream(spark, source, live.SAMPLES, max_files_per_trigger=files_per_trigger)
    run_available(live.start_alert_stream(stream, root, delay))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.alert_episodes(sustained_alert(spark, data_dir))


# --------------------------------------------------------------------------
# Logs


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "container_logs")


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_logs(logs(spark, data_dir), include="/stack-txn-.*")


def log_levels_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.levels_per_minute(L.parse_logs(logs(spark, data_dir), include=".*"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above whose result SQL can state directly.

LATEST_LAG_BY_GROUP_SQL = """
WITH s AS (
  SELECT labels, ts, value FROM metric_samples
  WHERE metric = 'kafka_consumergroup_lag' AND NOT isnan(value)
    AND ts <= (SELECT max(ts) FROM metric_samples)
),
latest AS (SELECT labels, arg_max(value, ts) AS value FROM s GROUP BY labels)
SELECT json_extract_string(labels, '$.consumergroup') AS consumergroup,
       json_extract_string(labels, '$.topic') AS topic,
       sum(value) AS value, count(*) AS series
FROM latest GROUP BY 1, 2
"""

REQUEST_RATE_BY_STATUS_SQL = """
WITH s AS (
  SELECT DISTINCT labels, ts, value FROM metric_samples
  WHERE metric = 'http_requests_total' AND NOT isnan(value)
),
p AS (SELECT labels, ts, value, lag(value) OVER (PARTITION BY labels ORDER BY ts) AS prev FROM s),
d AS (
  SELECT labels, ts, CASE WHEN value >= prev THEN value - prev ELSE value END AS delta
  FROM p WHERE prev IS NOT NULL
),
w AS (
  SELECT labels, time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
           AS window_start, sum(delta) AS increase
  FROM d GROUP BY 1, 2
)
SELECT json_extract_string(labels, '$.status') AS status, window_start,
       sum(increase / 60.0) AS rate, sum(increase) AS increase, count(*) AS series
FROM w GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "latest_by_label": LATEST_LAG_BY_GROUP_SQL,
    "request_rate_by_status": REQUEST_RATE_BY_STATUS_SQL,
}

LOG_LEVELS_PER_MINUTE_SQL = r"""
WITH p AS (
  SELECT regexp_extract(container, '[^/]*$') AS container, read_at,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
  FROM container_logs
),
r AS (
  SELECT container, json_extract_string(j, '$.record.level.name') AS level,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.record.time.repr'),
                    '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}')
              THEN TRY_CAST(json_extract_string(j, '$.record.time.repr') AS TIMESTAMPTZ)
         END AS t,
         read_at
  FROM p
)
SELECT container, date_trunc('minute', coalesce(t, read_at)) AS minute, level, count(*) AS n
FROM r GROUP BY 1, 2, 3
"""

REFERENCE_SQL["log_levels_per_minute"] = LOG_LEVELS_PER_MINUTE_SQL
