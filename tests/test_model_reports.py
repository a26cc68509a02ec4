"""Behaviour features, model comparison and drift against plain loops over small made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from streamward.operators import behaviour, model_reports
from streamward.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from streamward.sources.scoremodel import FeatureSpec, ScoreModel

T0 = dt.datetime(2026, 3, 1)
DAY = 86_400


def test_velocity_counts_equal_a_plain_loop(spark):
    rng = random.Random(3)
    # Whole steps of two hours, so that many messages lie exactly on the edge of a span.
    rows = [(i % 2, i, T0 + dt.timedelta(hours=2 * rng.randrange(400)), rng.choice(["a", "a", "A", None]),
             rng.choice(["d", "e", None]), rng.choice([0, 1, None])) for i in range(300)]
    events = spark.createDataFrame(rows, "partition int, offset long, event_ts timestamp, user_id string, "
                                         "device_id string, fraud_bool int")

    def busy(row, hours):
        return None if row[3] is None else sum(
            o[3] == row[3] and row[2] - dt.timedelta(hours=hours) < o[2] <= row[2] for o in rows)

    want = {r[:2] + (busy(r, 6), busy(r, 24), busy(r, 28 * 24), None if r[4] is None else sum(
        o[4] == r[4] and o[5] == 1 and o[2] < r[2] for o in rows)) for r in rows}
    assert {tuple(r) for r in behaviour.velocity_features(events).collect()} == want


def test_model_quality_equals_all_pairs(spark):
    rng = random.Random(5)
    rows = [(rng.choice([0, 0, 1, 3]), float(rng.randrange(-6, 7))) for _ in range(200)]
    models = [ScoreModel(name, 0.0, (FeatureSpec("income", "numeric", 0.0, 1.0, weight),))
              for name, weight in (("rising", 0.4), ("falling", -1.0), ("level", 0.0))]
    labelled = spark.createDataFrame(rows, "fraud_bool int, income double")
    got = {r["model_version"]: r for r in model_reports.model_quality(labelled, models).collect()}
    frauds = [x for y, x in rows if y == 1]
    others = [x for y, x in rows if y != 1]
    rising = sum((a > b) + (a == b) / 2 for a in frauds for b in others) / len(frauds) / len(others)
    assert got["rising"]["auc"] == pytest.approx(rising)
    assert got["falling"]["auc"] == pytest.approx(1 - rising)
    assert (got["level"]["auc"], got["level"]["flagged"], got["level"]["precision"]) == (0.5, 0, None)
    caught, flagged = sum(x > 0 for x in frauds), sum(x > 0 for _, x in rows)
    assert tuple(got["rising"])[1:6] == (200, len(frauds), flagged, caught / flagged, caught / len(frauds))
    none = model_reports.model_quality(labelled.where("false"), models).collect()
    assert {tuple(r)[1:] for r in none} == {(0, 0, 0, None, None, None)} and len(none) == 3


def test_drift_separates_training_period_and_days(spark):
    rows = [(T0 + dt.timedelta(seconds=s), v) for s, v in
            [(0, 0.1), (10, 0.3), (DAY, 0.5), (DAY + 1, 0.7), (3 * DAY, 0.9)]]
    scores = spark.createDataFrame(rows, "processed_at timestamp, fraud_score double")
    got = model_reports.score_drift(scores, T0 + dt.timedelta(days=1)).orderBy("stat_date").collect()
    assert [(r[0].day, r[1], round(r[2], 9), r[3], round(r[4], 9), r[5]) for r in got] == [
        (2, 2, 0.6, 0.7, 0.2, 0.3), (4, 1, 0.9, 0.9, 0.2, 0.3)]
    untrained = model_reports.score_drift(scores, T0).collect()
    assert len(untrained) == 3 and {(r[4], r[5]) for r in untrained} == {(None, None)}


def test_batch_scores_use_the_batch_alone(spark):
    fields = {**{f: "double" for f in NUMERIC_FEATURES}, **{f: "string" for f in CATEGORICAL_FEATURES}}
    # (batch, partition, offset, income, payment_type); all other features are null.
    rows = [(7, 1, 0, 4.0, "x"), (7, 0, 9, None, "y"), (7, 0, 3, 2.0, None), (8, 0, 10, None, "x")]
    df = spark.createDataFrame(rows, "b long, partition int, offset long, income double, payment_type string")
    df = df.select("*", *(F.lit(None).cast(t).alias(f) for f, t in fields.items() if f not in df.columns),
                   F.lit(T0).alias("event_ts"), F.lit("s").alias("source_id"))
    model = ScoreModel("m", 0.0, (FeatureSpec("income", "numeric", 1.0, 0.0, 1.0),
                                  FeatureSpec("payment_type", "categorical", 0.0, 2.0, 1.0)))
    got = {(r["batch_id"], r["transaction_id"].split("_", 1)[1]): math.log(r["fraud_score"] / (1 - r["fraud_score"]))
           for r in model_reports.score_by_batch(df, F.col("b"), model).collect()}
    assert got == pytest.approx({(7, "s_7_0"): 1.0, (7, "s_7_1"): 2.5, (7, "s_7_2"): 4.0, (8, "s_8_0"): -1.0})
