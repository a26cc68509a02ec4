"""Reports over scored transactions.

Each report is a single aggregation (partial aggregation on the map side, then
one shuffle of partial results) or a top-n that keeps only n rows per task.
Reports that need the clock take ``as_of`` as an argument; by default it comes
from the data through a scalar subquery, so no row crosses to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamward.functions.ordering import top_n
from streamward.functions.timecols import floor_to, seconds_between, utc_date
from streamward.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TXN_FIELD_TYPES


def risk_level(score: Column) -> Column:
    """HIGH from 0.8, MEDIUM from 0.5, else LOW (inclusive thresholds)."""
    return (F.when(score >= F.lit(0.8), F.lit("HIGH"))
             .when(score >= F.lit(0.5), F.lit("MEDIUM"))
             .otherwise(F.lit("LOW")))


def status(prediction: Column) -> Column:
    return F.when(prediction == F.lit(1), F.lit("FRAUD")).otherwise(F.lit("SAFE"))


def risk_levels(pred: DataFrame) -> DataFrame:
    return pred.select("transaction_id", "fraud_score",
                       risk_level(F.col("fraud_score")).alias("risk_level"),
                       status(F.col("prediction")).alias("status"))


def fraud_summary(pred: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Total, frauds, fraud rate, mean score and frauds in the five minutes to ``as_of``."""
    if as_of is None:
        as_of = pred.select(F.max("processed_at")).scalar()
    recent = (F.col("prediction") == 1) & (
        F.col("processed_at") > as_of - F.expr("INTERVAL 5 MINUTES"))
    flagged = pred.select("prediction", "fraud_score", recent.alias("_recent"))
    return flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1).alias("frauds"),
        F.avg("fraud_score").alias("avg_score"),
        F.count_if("_recent").alias("recent_frauds"),
    ).select("total", "frauds",
             (F.col("frauds") / F.greatest(F.col("total"), F.lit(1)) * F.lit(100.0))
             .alias("fraud_rate"),
             "avg_score", "recent_frauds")


def score_histogram(pred: DataFrame, bins: int = 30) -> DataFrame:
    """Counts per equal-width score bin on [0, 1] and prediction; a score of 1 is in the top bin."""
    b = F.least(F.floor(F.col("fraud_score") * F.lit(bins)) + 1, F.lit(bins)).cast("int")
    return (pred.groupBy(b.alias("bin"), "prediction").agg(F.count(F.lit(1)).alias("n"))
                .select("bin", "prediction",
                        ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
                        (F.col("bin") / F.lit(float(bins))).alias("bin_high"), "n"))


def fraud_per_minute(pred: DataFrame) -> DataFrame:
    return (pred.groupBy(floor_to(F.col("processed_at"), 60).alias("minute"))
                .agg(F.sum("prediction").cast("long").alias("frauds")))


def daily_statistics(pred: DataFrame) -> DataFrame:
    return (pred.groupBy(utc_date(F.col("processed_at")).alias("stat_date"))
                .agg(F.count(F.lit(1)).cast("int").alias("total_transactions"),
                     F.sum("prediction").cast("int").alias("fraud_transactions"),
                     F.avg("fraud_score").alias("avg_fraud_score"),
                     F.max("fraud_score").alias("max_fraud_score"))
                .withColumn("created_at", F.current_timestamp()))


def user_profiles(scored: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Per user: transactions, fraud attempts, latest score, last update.

    ``max_by`` is a declarative aggregate, so a very busy account is combined
    on the map side like any other and never collected into one task.
    """
    latest = F.struct("processed_at", "partition", "offset")
    return (scored.where(F.col(user_col).isNotNull())
                  .groupBy(F.col(user_col).alias("user_id"))
                  .agg(F.count(F.lit(1)).cast("int").alias("total_transactions"),
                       F.sum("prediction").cast("int").alias("fraud_attempts"),
                       F.max_by("fraud_score", latest).alias("last_fraud_score"),
                       F.max("processed_at").alias("updated_at")))


def device_log(scored: DataFrame, device_col: str = "device_id") -> DataFrame:
    return scored.where(F.col(device_col).isNotNull()).select(
        F.col(device_col).alias("device_id"), "transaction_id", "fraud_score",
        risk_level(F.col("fraud_score")).alias("event_type"),
        F.col("processed_at").alias("created_at"))


def latest_predictions(pred: DataFrame, n: int = 500) -> DataFrame:
    order = [F.col("processed_at").desc(), F.col("partition").desc(), F.col("offset").desc()]
    return top_n(pred, n, order).select("rank", "transaction_id", "prediction", "fraud_score",
                                        "violated_rule_count", "processed_at")


def recent_transactions(pred: DataFrame, n: int = 30) -> DataFrame:
    latest = latest_predictions(pred, n)
    return latest.select(
        "rank", F.date_format("processed_at", "yyyy-MM-dd HH:mm:ss").alias("time"),
        "transaction_id", "fraud_score", risk_level(F.col("fraud_score")).alias("risk_level"),
        status(F.col("prediction")).alias("status"), "violated_rule_count")


def transaction_detail(ids: DataFrame, snapshots: DataFrame, pred: DataFrame,
                       hits: DataFrame) -> DataFrame:
    """Investigation rows for the requested ids that have a snapshot and a prediction.

    ``hits`` holds transaction_id, rule_id, triggered_at and the rule's
    position; the hit list per id is bounded by the number of rules.
    """
    wanted = ids.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    feats = snapshots.join(wanted, "transaction_id", "left_semi").select(
        "transaction_id", F.from_json("features", "map<string,string>").alias("features"))
    p = pred.join(wanted, "transaction_id", "left_semi").select(
        "transaction_id", "prediction", "fraud_score")
    h = (hits.join(wanted, "transaction_id", "left_semi")
             .groupBy("transaction_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 (-F.unix_micros("triggered_at")).alias("t"), F.col("position").alias("p"),
                 F.col("rule_id").alias("r")))).alias("_h"))
             .select("transaction_id", F.transform("_h", lambda x: x["r"]).alias("hit_rules")))
    out = p.join(feats, "transaction_id").join(h, "transaction_id", "left")
    return out.select("transaction_id", "prediction", "fraud_score", "features",
                      F.coalesce(F.col("hit_rules"), F.array().cast("array<string>"))
                      .alias("hit_rules"))


def rule_effectiveness(scored: DataFrame, rule_ids: list[str]) -> DataFrame:
    """Hits, true hits, precision and recall per accepted rule against fraud_bool.

    One global aggregation computes every rule's counts in a single pass; the
    one-row result is then turned into one row per rule.
    """
    labelled = scored.where(F.col("fraud_bool").isNotNull()).select(
        "fraud_bool", F.transform("hits", lambda h: h["rule_id"]).alias("ids"))
    aggs = [F.count_if(F.col("fraud_bool") == 1).alias("frauds")]
    for i, rid in enumerate(rule_ids):
        hit = F.array_contains("ids", F.lit(rid))
        aggs.append(F.count_if(hit).alias(f"h{i}"))
        aggs.append(F.count_if(hit & (F.col("fraud_bool") == 1)).alias(f"t{i}"))
    one = labelled.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(rid).alias("rule_id"), F.col(f"h{i}").alias("hits"),
                              F.col(f"t{i}").alias("true_hits"))
                     for i, rid in enumerate(rule_ids)]) if rule_ids else F.array().cast(
        "array<struct<rule_id:string,hits:bigint,true_hits:bigint>>")
    out = one.select("frauds", F.inline(rows))
    return out.select(
        "rule_id", "hits", "true_hits", "frauds",
        F.try_divide(F.col("true_hits").cast("double"), F.nullif(F.col("hits"), F.lit(0)))
        .alias("precision"),
        F.try_divide(F.col("true_hits").cast("double"), F.nullif(F.col("frauds"), F.lit(0)))
        .alias("recall"))


def score_calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    b = F.least(F.floor(F.col("fraud_score") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (scored.where(F.col("fraud_bool").isNotNull())
                  .groupBy(b.alias("bin"))
                  .agg(F.count(F.lit(1)).alias("n"), F.avg("fraud_score").alias("mean_score"),
                       F.avg(F.col("fraud_bool").cast("double")).alias("fraud_rate")))


def category_text(field: str) -> Column:
    """A categorical field as text (month as decimal text)."""
    c = F.col(field)
    return c.cast("string") if TXN_FIELD_TYPES.get(field) != "string" else c


def fraud_by_category(scored: DataFrame, features: list[str] | None = None) -> DataFrame:
    feats = features or CATEGORICAL_FEATURES
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), category_text(f).alias("category"))
                      for f in feats])
    long = scored.select("prediction", "fraud_bool", F.inline(pairs))
    return (long.groupBy("feature", "category")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("prediction").cast("long").alias("frauds"),
                     F.sum("fraud_bool").cast("long").alias("labelled_frauds"))
                .withColumn("fraud_rate", F.col("frauds") / F.col("n")))


def top_fraud_devices(scored: DataFrame, n: int = 20) -> DataFrame:
    per = (scored.where(F.col("device_id").isNotNull())
                 .groupBy("device_id")
                 .agg(F.count(F.lit(1)).alias("transactions"),
                      F.sum("prediction").cast("long").alias("frauds")))
    order = [F.col("frauds").desc(), F.col("transactions").desc(), F.col("device_id").asc()]
    return top_n(per, n, order).select(
        "rank", "device_id", "transactions", "frauds",
        (F.col("frauds") / F.col("transactions")).alias("fraud_share"))


def distinct_devices_approx(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct devices and users per UTC event date."""
    return (decoded.groupBy(utc_date(F.col("event_ts")).alias("event_date"))
                   .agg(F.count(F.lit(1)).alias("transactions"),
                        F.approx_count_distinct("device_id", rsd).alias("devices"),
                        F.approx_count_distinct("user_id", rsd).alias("users")))


def score_quantiles_approx(pred: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 per processing date; each is one of the date's scores."""
    q = F.percentile_approx("fraud_score", [0.5, 0.9, 0.99], accuracy)
    return (pred.groupBy(utc_date(F.col("processed_at")).alias("stat_date"))
                .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
                .select("stat_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                        F.col("q")[2].alias("p99")))


def lateness_band(lag: Column) -> Column:
    return (F.when(lag < 0, F.lit("ahead"))
             .when(lag <= 60, F.lit("on_time"))
             .when(lag <= 3600, F.lit("minutes"))
             .when(lag <= 86400, F.lit("hours"))
             .when(lag <= 30 * 86400, F.lit("days"))
             .otherwise(F.lit("older")))


def late_transactions(decoded: DataFrame) -> DataFrame:
    lag = seconds_between(F.col("msg_ts"), F.col("event_ts"))
    d = decoded.where(F.col("event_time").isNotNull()).select("source_id", lag.alias("lag"))
    return (d.groupBy("source_id", lateness_band(F.col("lag")).alias("band"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("lag").alias("max_lag_seconds")))


def duplicate_messages(messages: DataFrame, rejects: DataFrame) -> DataFrame:
    """Rows, distinct offsets, replays, resent payloads and rejects per partition."""
    rows = messages.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    # Replays are whole-row copies: a hash distinct removes them without sorting.
    distinct = messages.distinct()
    offsets = distinct.groupBy("partition").agg(F.count(F.lit(1)).alias("offsets"))
    resent = (distinct.where(F.col("value").isNotNull())
                      .groupBy("partition", "value").agg(F.count(F.lit(1)).alias("k"))
                      .groupBy("partition").agg(F.sum(F.col("k") - 1).alias("resent")))
    rejected = rejects.groupBy("partition").agg(F.count(F.lit(1)).alias("rejected"))
    out = rows.join(offsets, "partition", "left").join(resent, "partition", "left") \
              .join(rejected, "partition", "left")
    return out.select("partition", "rows", F.coalesce("offsets", F.lit(0)).alias("offsets"),
                      (F.col("rows") - F.coalesce("offsets", F.lit(0))).alias("replays"),
                      F.coalesce("resent", F.lit(0)).cast("long").alias("resent"),
                      F.coalesce("rejected", F.lit(0)).alias("rejected"))


def feature_scaler(decoded: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Count, mean and population deviation of each numeric feature, in one pass."""
    feats = features or NUMERIC_FEATURES
    aggs = []
    for i, f in enumerate(feats):
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"),
                 F.stddev_pop(x).alias(f"s{i}")]
    one = decoded.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("n"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
                     for i, f in enumerate(feats)])
    return one.select(F.inline(rows))


def batch_scope_features(decoded: DataFrame, batch: Column, numeric: list[str],
                         categorical: list[str]) -> DataFrame:
    """Feature preparation scoped to each batch, as a per-batch job computes it.

    A null numeric value takes its batch's mean (0.0 if the batch has none);
    categories are coded 0, 1, 2... in order of first appearance in the batch by
    (partition, offset), null being a category of its own. Means and codes are
    small per-batch tables joined back on the batch key; the joins are broadcast
    at run time when the tables are small.
    """
    d = decoded.withColumn("batch_id", batch)
    out = d
    if numeric:
        means = d.groupBy("batch_id").agg(*[F.avg(F.col(f).cast("double")).alias(f"_mean_{f}")
                                            for f in numeric])
        out = out.join(means, "batch_id", "left")
        for f in numeric:
            out = out.withColumn(f, F.coalesce(F.col(f).cast("double"), F.col(f"_mean_{f}"),
                                               F.lit(0.0))).drop(f"_mean_{f}")
    for f in categorical:
        first = (d.groupBy("batch_id", F.col(f).alias("_v"))
                  .agg(F.min(F.struct("partition", "offset")).alias("_first")))
        w = Window.partitionBy("batch_id").orderBy("_first")
        codes = first.select(F.col("batch_id").alias("_b"), "_v", (F.row_number().over(w) - 1).cast("int")
                             .alias(f"{f}_code"))
        out = out.join(codes, (F.col("batch_id") == F.col("_b")) & F.col(f).eqNullSafe(F.col("_v")),
                       "left").drop("_b", "_v")
    return out


def rule_hits_by_day(log: DataFrame) -> DataFrame:
    """Hits per rule and UTC day of the hit, to watch rules drift over time."""
    return (log.groupBy("rule_id", utc_date(F.col("triggered_at")).alias("day"))
               .agg(F.count(F.lit(1)).alias("hits")))


def unseen_categories(decoded: DataFrame, model_categories: dict[str, list]) -> DataFrame:
    """Per UTC day and categorical feature: transactions whose value has no model code.

    A value the fitted model does not know is scored as code -1; a rising
    share of such values means the model's vocabulary has gone stale.
    """
    entries = []
    for feature in CATEGORICAL_FEATURES:
        known = [c for c, _ in model_categories.get(feature, []) if c is not None]
        has_null = any(c is None for c, _ in model_categories.get(feature, []))
        value = category_text(feature)
        unseen = F.when(value.isNull(), F.lit(not has_null)).otherwise(
            ~value.isin(*known) if known else F.lit(True))
        entries.append(F.struct(F.lit(feature).alias("feature"), unseen.alias("unseen")))
    long = decoded.select(utc_date(F.col("msg_ts")).alias("day"), F.inline(F.array(*entries)))
    return (long.groupBy("day", "feature")
                .agg(F.count(F.lit(1)).alias("transactions"),
                     F.count_if("unseen").alias("unseen"))
                .withColumn("unseen_share", F.col("unseen") / F.col("transactions")))
