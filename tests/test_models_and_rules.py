"""Trained score models, the active review model, range rules and active users, on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamward.operators import active_users, range_rules
from streamward.operators import sentiment_models as SM
from streamward.operators.retrain import REGISTRY_SCHEMA, ActiveModel
from streamward.operators.score_training import train_score_model
from streamward.operators.transactions import fraud_score
from streamward.schemas import CATEGORICAL_FEATURES, MODEL_FEATURES
from streamward.sources.scoremodel import load_score_model, model_row


def test_trained_model_tells_frauds(spark):
    random.seed(4)
    rows = []
    for _ in range(1500):
        fraud = random.random() < 0.2
        rows.append((int(fraud), random.gauss(2.0 * fraud, 1) if random.random() < 0.9 else None,
                     random.choice("ab" if fraud else "cb") if random.random() < 0.9 else None))
    table = spark.createDataFrame(rows, "fraud_bool int, income double, source string").repartition(3)
    kind = lambda f: "int" if f == "month" else "string" if f in CATEGORICAL_FEATURES else "double"
    table = table.withColumns({f: F.lit(None).cast(kind(f)) for f in MODEL_FEATURES if f not in table.columns})
    models = [train_score_model(table, "new") for _ in range(2)]
    saved = load_score_model(model_row(spark, models[0], dt.datetime(2026, 3, 1)), "new")
    assert saved == models[0]
    got = table.select("fraud_bool", *(fraud_score(m).alias(f"s{i}") for i, m in enumerate([saved, models[1]]))).toPandas()
    assert (got.s0 - got.s1).abs().max() < 1e-6 and abs(got.s0.mean() - got.fraud_bool.mean()) < 0.01
    rank = got.s0.rank()
    n, m = got.fraud_bool.sum(), (1 - got.fraud_bool).sum()
    assert (rank[got.fraud_bool == 1].sum() - n * (n + 1) / 2) / (n * m) > 0.9
    with pytest.raises(ValueError):
        train_score_model(table.limit(0), "none")


def test_the_active_model_labels(spark, tmp_path):
    reviews = ["tốt lắm", "rất tệ", "bình thường"]
    for name, labels in {"first": ["positive", "negative", "neutral"], "second": ["negative", "positive", "neutral"]}.items():
        rows = [(r, "Price", label) for r, label in zip(reviews, labels)] * 10
        SM.fit_sentiment(spark.createDataFrame(rows, "review string, aspect string, label string"), num_features=256).write().save(f"{tmp_path}/{name}")
    now = dt.datetime(2026, 3, 1)
    registry = lambda active: spark.createDataFrame(
        [(m, f"{tmp_path}/{m}", now, m == active) for m in ("first", "second", "lost")], REGISTRY_SCHEMA)
    lines, serving = spark.createDataFrame([(1, reviews[0]), (2, " "), (3, None)], "review_no long, review string"), ActiveModel()
    for active, verdict in (("first", "positive"), ("second", "negative")):
        got = serving.label(lines, registry(active)).where("aspect = 'Price'").collect()
        assert [(r.review_no, r.model_id, r.sentiment) for r in got] == [(1, active, verdict)]
    assert serving.label(lines, registry(None)).count() == 0
    with pytest.raises(Exception):
        serving.label(lines, registry("lost"))


def test_range_rules(spark):
    random.seed(6)
    rows = [(random.choice((0, 0, 1, None)), random.choice((None, float(round(random.gauss(0, 3))), random.random())), None) for _ in range(700)]
    got = range_rules.backtest_range_rules(spark.createDataFrame(rows, "fraud_bool int, a double, b double"), ["a", "b"]).collect()
    labelled = [(f, v) for f, v, _ in rows if f is not None]
    values, frauds = sorted(v for _, v in labelled if v is not None), sum(f for f, _ in labelled)
    cuts = {values[0]} | {next(v for i, v in enumerate(values) if values[i + 1:i + 2] != [v] and (i + 1) * 100 >= k * len(values))
                          for k in range(1, 101)}
    want = {}
    for low in cuts:
        for high in cuts:
            held = [f for f, v in labelled if v is not None and low <= v <= high]
            if low <= high:
                want["a", low, high] = len(held), sum(held), pytest.approx(sum(held) / len(held)), pytest.approx(sum(held) / frauds)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_active_users(spark):
    day = lambda d: dt.datetime(2026, 3, d, 12)
    rows = [(day(1), "a", "x"), (day(1), "b", None), (day(1), "a", None), (day(3), "a", None), (day(3), "c", None)]
    summaries = active_users.daily_summaries(spark.createDataFrame(rows, "msg_ts timestamp, user_id string, device_id string"))
    got = {(r.stat_date.day, r.span_days): tuple(r)[2:] for r in active_users.active_by_span(summaries, [1, 2, 7]).collect()}
    assert got == {(1, 1): (3, 2, 1), (1, 2): (3, 2, 1), (1, 7): (3, 2, 1), (2, 1): (0, 0, 0), (2, 2): (3, 2, 1), (2, 7): (3, 2, 1),
                   (3, 1): (2, 2, 0), (3, 2): (2, 2, 0), (3, 7): (5, 3, 1)}
