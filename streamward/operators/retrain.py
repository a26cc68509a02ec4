"""The retraining cycle of the review sentiment model.

build training rows -> split by review text -> fit a candidate -> evaluate it
on the held-out reviews -> record its metrics -> register it -> promote it only
when its macro F1 beats the active model's. Each step is a Spark job; the
registry and metrics are small tables rewritten as new snapshots.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.operators import reviews as RV
from streamward.operators import sentiment_models as SM
from streamward.schemas import ASPECT_NAMES
from streamward.sources.csvio import write_csv

REGISTRY_SCHEMA = "model_id string, path string, created_at timestamp, is_active boolean"
METRICS_SCHEMA = "model_id string, accuracy double, f1_macro double, created_at timestamp"


@dataclass(frozen=True)
class RetrainState:
    model_id: str
    model_path: str
    registry_path: str
    metrics_path: str
    promoted: bool


def retrain_cycle(spark: SparkSession, wide: DataFrame, registry: DataFrame, metrics: DataFrame,
                  folder: str, now: _dt.datetime | None = None) -> tuple[DataFrame, RetrainState]:
    """Run one cycle; returns (model_id, accuracy, f1_macro, promoted) and where things went."""
    now = now or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    model_id = SM.candidate_id(now)

    rows = RV.training_labels(SM.with_words(SM.dealt_out(wide)), keep=(SM.WORDS,))
    write_csv(rows.select("review", "aspect", "label"), f"{folder}/training_rows")
    usable = rows.where(RV.non_blank(F.col("review")))
    test_side = SM.held_out(F.col("review"))
    train, test = usable.where(~test_side), usable.where(test_side)

    model = SM.fit_sentiment(train)
    model_path = f"{folder}/models/{model_id}"
    model.write().save(model_path)

    labelled = SM.apply_sentiment(PipelineModel.load(model_path), test)
    scores = RV.evaluate_classifier(labelled.withColumn("model_id", F.lit(model_id)))
    m = scores.collect()[0]
    accuracy, f1 = float(m["accuracy"]), float(m["f1_macro"])

    ts = now.replace(tzinfo=None)
    new_metrics = metrics.select("model_id", "accuracy", "f1_macro", "created_at").unionByName(
        spark.createDataFrame([(model_id, accuracy, f1, ts)], METRICS_SCHEMA))
    metrics_path = f"{folder}/metrics"
    new_metrics.write.parquet(metrics_path)

    candidates = registry.select("model_id", "path", "created_at", "is_active").unionByName(
        spark.createDataFrame([(model_id, model_path, ts, False)], REGISTRY_SCHEMA))
    promoted_registry = SM.promote_model(candidates, spark.read.parquet(metrics_path))
    registry_path = f"{folder}/registry"
    promoted_registry.write.parquet(registry_path)
    active = SM.active_model(spark.read.parquet(registry_path)).collect()
    promoted = bool(active) and active[0]["model_id"] == model_id

    out = spark.createDataFrame([(model_id, accuracy, f1, promoted)],
                                "model_id string, accuracy double, f1_macro double, "
                                "promoted boolean")
    return out, RetrainState(model_id, model_path, registry_path, metrics_path, promoted)


def keyword_baseline(test: DataFrame) -> DataFrame:
    """Accuracy and macro F1 of the keyword labeller on the same (review, aspect, label) rows."""
    verdict = RV.keyword_sentiment(F.col("review"))
    return RV.evaluate_classifier(test.withColumn("sentiment", verdict["sentiment"])
                                  .withColumn("model_id", F.lit("keywords")))


class ActiveModel:
    """Labels reviews with the model that the registry marks active, and loads another one once it is promoted.

    The model is loaded where the job is driven, and its parameters travel with the tasks. A model that cannot be loaded
    fails the job; no other takes its place.
    """

    def __init__(self) -> None:
        self.model_id, self.model = None, None

    def label(self, reviews: DataFrame, registry: DataFrame) -> DataFrame:
        """Columns of ``reviews``, aspect, sentiment, confidence, model_id and processed_at; no rows without an active model."""
        active = SM.active_model(registry).first()
        if active is None:
            return RV.keyword_results(reviews.where("false")).withColumn("confidence", F.col("confidence").cast("double"))
        if active["model_id"] != self.model_id:
            self.model = PipelineModel.load(active["path"])
            self.model_id = active["model_id"]
        labelled = SM.apply_sentiment(self.model, RV.explode_aspects(SM.with_words(reviews), aspects=ASPECT_NAMES))
        return labelled.select(*reviews.columns, "aspect", "sentiment", F.col("confidence").cast("double").alias("confidence"),
                               F.lit(self.model_id).alias("model_id"), F.current_timestamp().alias("processed_at"))
