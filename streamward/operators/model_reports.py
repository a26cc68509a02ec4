"""Other ways to apply scoring models: compare them, watch the one in use, score by batch statistics.

Scores are ranked exactly without ordering all rows in one task: equal scores are
counted first, then summed within narrow score bins, and each bin is shifted by the
counts of the bins below it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamward.functions.timecols import utc_date
from streamward.operators.fraud_reports import batch_scope_features
from streamward.operators.transactions import fraud_score, transaction_id
from streamward.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from streamward.sources.scoremodel import ScoreModel

#: Equal parts of the score range that are ranked separately.
SCORE_BINS = 10_000
#: percentile_approx is off by at most one part in this many of the rows.
ACCURACY = 10_000


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def model_quality(labelled: DataFrame, models: list[ScoreModel]) -> DataFrame:
    """Per model: n, frauds, flagged, precision, recall and auc over decoded, labelled messages.

    auc is the share of (fraud, other) pairs in which the fraud scores higher, equal
    scores counting half. Ratios without a divisor are null, and a model without any
    messages still has its row.
    """
    scores = F.array(*[F.struct(F.lit(m.version).alias("model_version"), fraud_score(m).alias("score"))
                       for m in models])
    is_fraud = F.coalesce(F.col("fraud_bool") == 1, F.lit(False)).cast("long")
    counts = (labelled.select(is_fraud.alias("fraud"), F.inline(scores))
              .groupBy("model_version", "score")
              .agg(F.sum("fraud").alias("frauds"), F.sum(1 - F.col("fraud")).alias("others"))
              .withColumn("bin", F.when(F.isnan("score"), SCORE_BINS + 1).otherwise(
                  F.floor(F.col("score") * SCORE_BINS))))
    in_bin = Window.partitionBy("model_version", "bin").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    lower_bins = Window.partitionBy("model_version").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (counts.groupBy("model_version", "bin").agg(F.sum("others").alias("others"))
            .select("model_version", "bin", F.coalesce(F.sum("others").over(lower_bins), F.lit(0)).alias("below")))
    ranked = (counts.withColumn("lower", F.coalesce(F.sum("others").over(in_bin), F.lit(0)))
              .join(bins, ["model_version", "bin"]))
    flagged = F.col("score") > 0.5
    sums = ranked.groupBy("model_version").agg(
        F.sum(F.col("frauds") + F.col("others")).alias("n"), F.sum("frauds").alias("frauds"),
        F.sum("others").alias("others"),
        F.sum(F.when(flagged, F.col("frauds") + F.col("others")).otherwise(0)).alias("flagged"),
        F.sum(F.when(flagged, F.col("frauds")).otherwise(0)).alias("caught"),
        F.sum(F.col("frauds") * (F.col("below") + F.col("lower") + F.col("others") / 2)).alias("won"))
    every = labelled.sparkSession.createDataFrame([(m.version,) for m in models], "model_version string")
    return every.join(sums, "model_version", "left").select(
        "model_version", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "frauds", "flagged")),
        _share(F.col("caught"), F.col("flagged")).alias("precision"),
        _share(F.col("caught"), F.col("frauds")).alias("recall"),
        _share(F.col("won"), F.col("frauds").cast("double") * F.col("others")).alias("auc"))


def score_drift(predictions: DataFrame, trained_at: datetime) -> DataFrame:
    """Per UTC day since ``trained_at``: n, mean and 90th percentile of the scores, and those of the time before.

    All days and the training period are summed in one pass; the training period is the group without a date.
    """
    day = F.when(F.col("processed_at") >= F.lit(trained_at), utc_date(F.col("processed_at")))
    days = predictions.groupBy(day.alias("stat_date")).agg(
        F.count("*").alias("n"), F.avg("fraud_score").alias("mean_score"),
        F.percentile_approx("fraud_score", 0.9, ACCURACY).alias("p90_score"))
    # One row per day is left here.
    trained = F.max(F.when(F.col("stat_date").isNull(), F.struct("mean_score", "p90_score"))).over(Window.partitionBy())
    return days.withColumn("trained", trained).where("stat_date IS NOT NULL").select(
        "stat_date", "n", "mean_score", "p90_score", F.col("trained.mean_score").alias("train_mean"),
        F.col("trained.p90_score").alias("train_p90"))


def score_by_batch(decoded: DataFrame, batch: Column, model: ScoreModel) -> DataFrame:
    """Scores with missing values and category codes taken from each batch instead of from the model.

    Messages are numbered within their batch by (partition, offset): within each partition first,
    then shifted by the counts of the partitions before it.
    """
    prepared = batch_scope_features(decoded, batch, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    scaled = [(F.col(f"{s.name}_code" if s.name in CATEGORICAL_FEATURES else s.name).cast("double") - s.center)
              / s.divisor for s in model.features]
    in_partition = Window.partitionBy("batch_id", "partition").orderBy("offset")
    before = Window.partitionBy("batch_id").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = (decoded.groupBy(batch.alias("batch_id"), "partition").agg(F.count("*").alias("rows"))
              .select("batch_id", "partition", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    scores = (prepared.withColumn("fraud_score", fraud_score(model, scaled))
              .withColumn("place", F.row_number().over(in_partition) - 1).join(starts, ["batch_id", "partition"]))
    return scores.select(
        "partition", "offset", "batch_id",
        transaction_id(F.col("batch_id"), F.col("start") + F.col("place")).alias("transaction_id"),
        (F.col("fraud_score") > 0.5).cast("int").alias("prediction"), "fraud_score")
