"""Streams give the same rows as the batch jobs over the same input."""

from pyspark.sql import functions as F

from streamward.operators import reviews as RV
from streamward.plans import fraud, reviews, vehicles


def test_review_stream_equals_batch(spark, sf0001):
    streamed = reviews.review_stream(spark, sf0001).drop("processed_at")
    batch = reviews.keyword_rows(spark, sf0001).select(*RV.RESULT_COLUMNS).drop("processed_at")
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_fraud_stream_equals_batch_scoring(spark, sf0001):
    cols = ["partition", "offset", "prediction", "fraud_score", "violated_rules",
            "violated_rule_count"]
    streamed = fraud.fraud_stream(spark, sf0001)
    batch = fraud.score_transactions(spark, sf0001)
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0
    assert streamed.select("transaction_id").distinct().count() == streamed.count()


def test_vehicle_stream_equals_batch(spark, sf0001):
    cols = ["partition", "offset", "camera_id", "count", "vehicle_type", "frame_time", "error"]
    streamed = vehicles.vehicle_stream(spark, sf0001).select(cols)
    batch = vehicles.vehicle_counts(spark, sf0001).select(cols)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_live_counts_match_batch_when_windows_closed(spark, sf0001):
    live = reviews.live_sentiment_per_minute(spark, sf0001)
    batch = reviews.sentiment_per_minute(spark, sf0001)
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0
    assert live.where(F.col("n") <= 0).count() == 0
