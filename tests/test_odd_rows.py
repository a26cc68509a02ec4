"""Result keys stay unique on tables with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from streamward.plans import fraud, monitoring, reviews, vehicles


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def assert_unique(df, keys):
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    assert dup.count() == 0


def test_transaction_keys_unique(spark, odd):
    pred = fraud.score_transactions(spark, odd).persist()
    assert_unique(pred, ["partition", "offset"])
    assert_unique(pred, ["transaction_id"])
    assert_unique(fraud.rule_log(spark, odd), ["transaction_id", "rule_id"])
    assert_unique(fraud.user_profiles(spark, odd), ["user_id"])
    pred.unpersist()


def test_other_result_keys_unique(spark, odd):
    assert_unique(reviews.training_labels(spark, odd), ["review_no", "aspect"])
    assert_unique(vehicles.decode_frames(spark, odd), ["partition", "offset"])
    assert_unique(monitoring.counter_rate(spark, odd), ["metric", "labels", "window_start"])
    assert_unique(monitoring.sustained_alert(spark, odd), ["labels", "eval_time"])
