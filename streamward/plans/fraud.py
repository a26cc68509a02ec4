"""Ready-made transaction jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the stored input tables (``txn_messages``, ``rule_sets``,
``score_models``). Jobs that must store results (archives, snapshots, merged
profiles) write under the session's shared checkpoint folder and return what
they read back.
"""

from __future__ import annotations

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.functions.ordering import BUCKET, bucket_width, top_n
from streamward.operators import active_users, behaviour
from streamward.operators import fraud_reports as R
from streamward.operators import model_reports, range_rules
from streamward.operators import transactions as T
from streamward.operators import upkeep as U
from streamward.operators.score_training import train_score_model
from streamward.schemas import NUMERIC_FEATURES
from streamward.session import stage, use_utc, work_folder
from streamward.sources import rules as rule_files
from streamward.sources.scoremodel import load_score_model, model_row
from streamward.plans import vehicles as vehicle_plans
from streamward.sources import jdbc
from streamward.sources.tables import read_table, table_path
from streamward.streaming import live, orphans
from streamward.streaming.common import publish_stream, read_file_stream, run_available, write_batch
from streamward.streaming.fraud import (FraudSinks, alert_messages, live_fraud_counts, read_alert_messages,
                                        start_fraud_stream)
from streamward.streaming.fraud import batch_counts as stream_batch_counts


# --------------------------------------------------------------------------
# Shared inputs


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages, hash partitioned on (partition, offset bucket) for numbering."""
    use_utc(spark)
    m = messages(spark, data_dir)
    return T.decode_transactions(m, width=bucket_width(m, "partition", "offset"))


def rule_file(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    return rule_files.rules_in_force(read_table(spark, data_dir, "rule_sets"), version)


def rules(spark: SparkSession, data_dir: str, version: str | None = None):
    return rule_files.collect_rules(rule_files.rule_comparisons(rule_file(spark, data_dir, version)))


def model(spark: SparkSession, data_dir: str, version: str = "v1"):
    return load_score_model(read_table(spark, data_dir, "score_models"), version)


def scored(spark: SparkSession, data_dir: str, model_version: str = "v1") -> DataFrame:
    """Every accepted message with id, score, prediction, rule hits and decoded fields."""
    return T.score_transactions(decoded(spark, data_dir), model(spark, data_dir, model_version),
                                rules(spark, data_dir))


def scored_unnumbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`scored`, with null ids: reports that return no ids need not number all messages."""
    d = T.decode_transactions(messages(spark, data_dir))
    s = T.score_transactions(d, model(spark, data_dir), rules(spark, data_dir), ids=False)
    return s.withColumn("transaction_id", F.lit(None).cast("string"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.prediction_records(scored(spark, data_dir))


# --------------------------------------------------------------------------
# Decoding, rules and scoring


# Leading columns of the decoded table; the other feature fields follow in message order.
DECODED_HEAD = ["partition", "offset", "msg_ts", "fraud_bool", "income", "velocity_24h",
                "payment_type", "credit_risk_score", "foreign_request", "month", "source_id",
                "user_id", "device_id", "event_time", "event_ts"]


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages, typed; rejected ones are written to a quarantine folder."""
    rejects_dir = work_folder(spark, "txn-rejects")
    T.transaction_rejects(messages(spark, data_dir)).write.parquet(rejects_dir)
    d = decoded(spark, data_dir).drop(BUCKET)
    return d.select(*DECODED_HEAD, *[c for c in d.columns if c not in DECODED_HEAD])


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.transaction_rejects(messages(spark, data_dir))


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rules as comparisons; rejected rule ids go to a rejects folder."""
    f = rule_file(spark, data_dir)
    rule_files.rejected_rules(f).write.parquet(work_folder(spark, "rule-rejects"))
    return rule_files.rule_comparisons(f).select(*rule_files.COMPARISON_COLUMNS)


def rejected_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_files.rejected_rules(rule_file(spark, data_dir))


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.feature_matrix(decoded(spark, data_dir), model(spark, data_dir))


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir)


def explain_scores(spark: SparkSession, data_dir: str, model_version: str = "v1") -> DataFrame:
    """Every score with the three features that raised it most."""
    use_utc(spark)
    m = model(spark, data_dir, model_version)
    return T.decode_transactions(messages(spark, data_dir)).select(
        "partition", "offset", T.fraud_score(m).alias("fraud_score"), T.top_features(m).alias("top_features"))


def rule_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rule_log(scored(spark, data_dir))


def top_rules(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k rules that fire most often (ties by rule id)."""
    return U.top_rules(T.rule_log(scored_unnumbered(spark, data_dir)), k)


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fraud_alerts(predictions(spark, data_dir))


def latest_alerts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n newest alerts, ranked."""
    alerts = T.fraud_alerts(predictions(spark, data_dir), keep=("partition", "offset"))
    newest = [F.desc("created_at"), F.desc("partition"), F.desc("offset")]
    return top_n(alerts, n, newest).select("rank", *alerts.columns[2:])


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.raw_archive(scored(spark, data_dir))


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON snapshot per transaction, then read it back field by field."""
    folder = work_folder(spark, "feature-store")
    T.feature_snapshots(scored(spark, data_dir)).write.parquet(folder)
    return T.snapshot_fields(spark.read.parquet(folder))


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.feature_scaler(decoded(spark, data_dir))


def batch_scope_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour batch statistics and first-appearance category codes."""
    d = decoded(spark, data_dir)
    hour = F.floor(F.unix_micros("msg_ts") / F.lit(3_600_000_000)).cast("long")
    out = R.batch_scope_features(d, hour, ["velocity_24h"], ["payment_type"])
    return out.select("partition", "offset", "batch_id", "velocity_24h", "payment_type_code")


def score_with_batch_features(spark: SparkSession, data_dir: str, model_version: str = "v1") -> DataFrame:
    """Scores prepared from each hour's own means and category codes."""
    d = stage(T.decode_transactions(messages(spark, data_dir)), "decoded")
    hour = F.floor(F.unix_micros("msg_ts") / F.lit(3_600_000_000)).cast("long")
    return model_reports.score_by_batch(d, hour, model(spark, data_dir, model_version))


# --------------------------------------------------------------------------
# Reports


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fraud_summary(T.prediction_records(scored_unnumbered(spark, data_dir)))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_histogram(T.prediction_records(scored_unnumbered(spark, data_dir)))


def fraud_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fraud_per_minute(T.prediction_records(scored_unnumbered(spark, data_dir)))


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_statistics(T.prediction_records(scored_unnumbered(spark, data_dir)))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored_unnumbered(spark, data_dir).withColumn("processed_at", F.col("msg_ts"))
    return R.user_profiles(s)


def device_log(spark: SparkSession, data_dir: str) -> DataFrame:
    s = scored(spark, data_dir).withColumn("processed_at", F.col("msg_ts"))
    return R.device_log(s)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.latest_predictions(predictions(spark, data_dir))


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_transactions(predictions(spark, data_dir))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_levels(predictions(spark, data_dir))


def transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows for the transactions that raised alerts."""
    s = stage(scored(spark, data_dir), "scored")
    pred = T.prediction_records(s)
    ids = T.fraud_alerts(pred).select("transaction_id")
    return R.transaction_detail(ids, T.feature_snapshots(s), pred,
                                T.rule_log(s, keep_position=True))


def rule_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    rs = rules(spark, data_dir)
    d = decoded(spark, data_dir)
    s = d.withColumn("hits", T.rule_hits(rs)).withColumn("transaction_id", F.lit(None))
    return R.rule_effectiveness(s, [r.rule_id for r in rs])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_calibration(scored_unnumbered(spark, data_dir))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fraud_by_category(scored_unnumbered(spark, data_dir))


def top_fraud_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_fraud_devices(scored_unnumbered(spark, data_dir))


def distinct_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_devices_approx(decoded(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.score_quantiles_approx(T.prediction_records(scored_unnumbered(spark, data_dir)))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_transactions(decoded(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    m = messages(spark, data_dir)
    return R.duplicate_messages(m, T.transaction_rejects(m))


# --------------------------------------------------------------------------
# Storage upkeep


def monthly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions, rule hits and alerts by month, sorted; return predictions read back."""
    s = stage(scored(spark, data_dir), "scored")
    pred = T.prediction_records(s)
    archive = s.select(
        "transaction_id", "prediction", "fraud_score",
        F.coalesce("source_id", F.lit("SRC")).alias("source_id"), F.col("event_ts").alias("event_time"),
        F.col("msg_ts").alias("processed_at"), F.col("msg_ts").alias("ingest_ts"))
    root = work_folder(spark, "monthly")
    U.write_monthly(archive, f"{root}/predictions", "processed_at", ["transaction_id"])
    U.write_monthly(T.rule_log(s), f"{root}/rule_log", "triggered_at", ["transaction_id", "rule_id"])
    U.write_monthly(T.fraud_alerts(pred), f"{root}/alerts", "created_at", ["fraud_score"])
    back = spark.read.parquet(f"{root}/predictions")
    return back.select(F.col("month").cast("string").alias("month"), "transaction_id",
                       "prediction", "fraud_score", "source_id", "event_time", "processed_at",
                       "ingest_ts")


def _result_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    s = stage(scored(spark, data_dir), "scored")
    pred = T.prediction_records(s)
    return {
        "scored": s,
        "raw_archive": T.raw_archive(s),
        "predictions": pred,
        "rule_log": T.rule_log(s),
        "alerts": T.fraud_alerts(pred),
        "feature_store": T.feature_snapshots(s),
    }


EMULATOR_DEVICE = "dv-emu-000001"


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete one device's transactions with their predictions and rule hits."""
    t = _result_tables(spark, data_dir)
    ids = t["scored"].where(F.col("device_id") == EMULATOR_DEVICE).select("transaction_id")
    names = {"raw_archive": "raw_archive", "predictions": "score_transactions", "rule_log": "rule_log",
             "alerts": "fraud_alerts", "feature_store": "feature_store"}
    tables = {name: t[k] for k, name in names.items()}
    return U.cascade_delete(spark, tables, ids, ["raw_archive", "score_transactions", "rule_log"],
                            work_folder(spark, "cascade"))


def age_tiers(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01 00:00:00",
              retain_hours: float | None = None) -> DataFrame:
    d = decoded(spark, data_dir).select("partition", "offset", "event_ts")
    tiered = U.age_tiers(d, "event_ts", F.to_timestamp(F.lit(as_of)), retain_hours)
    folder = work_folder(spark, "tiers")
    tiered.write.partitionBy("tier").parquet(folder)
    return spark.read.parquet(folder).select("partition", "offset", "event_ts", "tier")


def publish_transactions(spark: SparkSession, data_dir: str, source_id: str = "TEST_SOURCE"
                         ) -> DataFrame:
    """Publish decoded rows as JSON text messages to a folder and read them back."""
    folder = work_folder(spark, "published-txn")
    U.transaction_messages(decoded(spark, data_dir), source_id).write.text(folder)
    return spark.read.text(folder)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _result_tables(spark, data_dir)
    counts = vehicle_plans.vehicle_counts(spark, data_dir)
    return U.check_constraints(t["raw_archive"], t["predictions"], t["rule_log"], counts)


# --------------------------------------------------------------------------
# Streams


def run_fraud_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                     max_files_per_trigger: int | None = None, source: str | None = None, writer=write_batch):
    """Run the scoring stream over the stored topic; returns its sinks, which ``writer`` stores."""
    use_utc(spark)
    root = root or work_folder(spark, "fraud-stream")
    schema = messages(spark, data_dir).schema
    stream = read_file_stream(spark, source or table_path(data_dir, "txn_messages"), schema,
                              max_files_per_trigger)
    sinks = FraudSinks(root, writer)
    q = start_fraud_stream(stream, model(spark, data_dir), rules(spark, data_dir), sinks,
                           f"{root}/checkpoint")
    run_available(q)
    return sinks


def fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's predictions table after consuming the whole topic."""
    sinks = run_fraud_stream(spark, data_dir)
    return spark.read.parquet(sinks.path("predictions")).select(*T.PREDICTION_COLUMNS)


def stored_predictions(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """The predictions that the stream has stored in a database."""
    columns = [c for c in T.PREDICTION_COLUMNS if c != "top_features"]
    return jdbc.read_table(spark, url, "predictions", properties, key="offset").select(columns)


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_batch_counts(spark, run_fraud_stream(spark, data_dir))


def forward_alerts(spark: SparkSession, data_dir: str, root: str | None = None,
                   source: str | None = None) -> DataFrame:
    """Publish high-score alerts as JSON messages and read them back.

    Called again with the same ``root``, the stream continues after the messages it has read.
    """
    root = root or work_folder(spark, "forward-alerts")
    stream = read_file_stream(spark, source or table_path(data_dir, "txn_messages"), messages(spark, data_dir).schema)
    run_available(publish_stream(alert_messages(stream, model(spark, data_dir)), f"{root}/checkpoint", f"{root}/alerts"))
    return read_alert_messages(spark.read.text(f"{root}/alerts"))


def run_orphan_stream(spark: SparkSession, predictions: str, archive: str, root: str, files_per_trigger: int | None = None) -> None:
    """Report predictions that missed the archive, from the files of both streams that came since the last run."""
    use_utc(spark)
    streams = (read_file_stream(spark, path, schema, max_files_per_trigger=files_per_trigger)
               for path, schema in ((predictions, orphans.PREDICTED), (archive, orphans.ARCHIVED)))
    run_available(orphans.start_orphan_stream(orphans.match_archived(*streams), f"{root}/missing", f"{root}/checkpoint"))


def live_fraud_per_minute(spark: SparkSession, data_dir: str, delay: str = "2 minutes"
                          ) -> DataFrame:
    use_utc(spark)
    root = work_folder(spark, "live-fraud")
    stream = read_file_stream(spark, table_path(data_dir, "txn_messages"),
                              messages(spark, data_dir).schema)
    agg = live_fraud_counts(stream, model(spark, data_dir), delay)
    run_available(live.start_updates(agg, f"{root}/updates", f"{root}/checkpoint"))
    cur = live.current_values(spark, f"{root}/updates", [])
    return cur.select(F.col("window_start").alias("minute"), "frauds")


def jdbc_result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the result tables to an embedded database and read predictions back.

    The embedded Derby database lives in this process only; production runs
    point the same calls at a PostgreSQL or ClickHouse URL.
    """
    t = _result_tables(spark, data_dir)
    url = jdbc.derby_url(work_folder(spark, "jdbc"))
    for name in ["raw_archive", "predictions", "rule_log", "alerts", "feature_store"]:
        jdbc.write_table(t[name], url, f"fraud_{name}")
    return jdbc.read_table(spark, url, "fraud_predictions")


# --------------------------------------------------------------------------
# Models and drift


def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How busy each transaction's user was before it, and earlier frauds on its device."""
    d = T.decode_transactions(messages(spark, data_dir))
    return behaviour.velocity_features(stage(
        d.select("partition", "offset", "event_ts", "user_id", "device_id", "fraud_bool"), "events"))


def train_fraud_model(spark: SparkSession, data_dir: str, split_at: str = "2026-03-25 00:00:00") -> DataFrame:
    """Train a model on the labelled messages before ``split_at`` (UTC), save it, and score the later ones with it."""
    labelled = T.decode_transactions(messages(spark, data_dir)).where("fraud_bool IS NOT NULL")
    use_utc(spark)
    taken = {r["model_version"] for r in read_table(spark, data_dir, "score_models").select("model_version").collect()}
    version = next(v for n in count(1) if (v := f"v{n}") not in taken)
    trained = train_score_model(labelled.where(F.col("msg_ts") < split_at), version)
    folder = work_folder(spark, "score-model")
    model_row(spark, trained, datetime.fromisoformat(split_at)).write.parquet(folder)
    saved = load_score_model(spark.read.parquet(folder), version)
    return labelled.where(F.col("msg_ts") >= split_at).select(
        "partition", "offset", "fraud_bool", T.fraud_score(saved).alias("fraud_score"), F.lit(version).alias("model_version"))


def active_users_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users and devices of the last day, week and four weeks, for every day."""
    use_utc(spark)
    summaries = stage(active_users.daily_summaries(T.decode_transactions(messages(spark, data_dir))), "daily-summaries")
    return active_users.active_by_span(summaries, [1, 7, 28])


def backtest_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of range rules between the percentiles of every numeric feature."""
    return range_rules.backtest_range_rules(T.decode_transactions(messages(spark, data_dir)), NUMERIC_FEATURES)


def compare_fraud_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every stored model on the labelled messages that came after the last training."""
    table = read_table(spark, data_dir, "score_models")
    trained = table.select("model_version", "trained_at").collect()
    models = [load_score_model(table, r["model_version"]) for r in trained]
    d = T.decode_transactions(messages(spark, data_dir).where(
        F.col("msg_ts") >= F.lit(max(r["trained_at"] for r in trained))))
    return model_reports.model_quality(d.where("fraud_bool IS NOT NULL"), models)


def model_score_drift(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    """Daily scores of a model, by default the newest, beside those of its training period."""
    table = read_table(spark, data_dir, "score_models")
    chosen = table if model_version is None else table.where(F.col("model_version") == model_version)
    row = chosen.orderBy(F.desc("trained_at"), F.desc("model_version")).first()
    if row is None:
        raise ValueError(f"score model {model_version!r} not found")
    score = T.fraud_score(load_score_model(table, row["model_version"]))
    d = T.decode_transactions(messages(spark, data_dir))
    return model_reports.score_drift(
        d.select(F.col("msg_ts").alias("processed_at"), score.alias("fraud_score")), row["trained_at"])


def rule_hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_hits_by_day(T.rule_log(scored_unnumbered(spark, data_dir)))


def unseen_categories(spark: SparkSession, data_dir: str, model_version: str = "v1"
                      ) -> DataFrame:
    return R.unseen_categories(decoded(spark, data_dir),
                               model(spark, data_dir, model_version).categories)
