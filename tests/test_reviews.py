import unicodedata

from pyspark.sql import functions as F

from streamward.operators import reviews as RV
from streamward.operators import sentiment_models as SM


def verdicts(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_no long, review string")
    rows = RV.keyword_results(df).where("aspect = 'Price'").collect()
    return {r["review_no"]: (r["sentiment"], round(r["confidence"], 2)) for r in rows}


def test_keyword_verdicts(spark):
    nfd = unicodedata.normalize("NFD", "tốt")
    got = verdicts(spark, ["TỐT", "book", "không tệ", "không tốt", "abc", "nan", nfd])
    assert got == {0: ("positive", 0.8), 1: ("positive", 0.8), 2: ("negative", 0.8),
                   3: ("neutral", 0.55), 4: ("neutral", 0.5), 5: ("neutral", 0.5),
                   6: ("neutral", 0.5)}


def test_blank_reviews_give_no_rows_and_others_eight(spark):
    texts = [None, "", "   ", "\t\n", "　", "ok"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_no long, review string")
    rows = RV.keyword_results(df).collect()
    assert {r["review_no"] for r in rows} == {5}
    assert [r["aspect"] for r in rows] == ["Price", "Shipping", "Outlook", "Quality", "Size",
                                          "Shop_Service", "General", "Others"]


def test_training_labels_mapping_and_absent_column(spark):
    df = spark.createDataFrame([(1, "r", 1, 2, -1, 0, 3, None, 1)],
                               "review_no long, review string, price int, shipping int, "
                               "outlook int, quality int, size int, shop_service int, general int")
    got = {r["aspect"]: r["label"] for r in RV.training_labels(df).collect()}
    assert got == {"Price": "positive", "Shipping": "positive", "Outlook": "negative",
                   "Quality": "neutral", "Size": "neutral", "Shop_Service": "neutral",
                   "General": "positive", "Others": "neutral"}


def test_macro_f1_matches_hand_computation(spark):
    rows = [("m", "positive", "positive"), ("m", "positive", "neutral"),
            ("m", "negative", "negative"), ("m", "neutral", "neutral"),
            ("m", "neutral", "positive"), ("m", "neutral", "neutral")]
    df = spark.createDataFrame(rows, "model_id string, label string, sentiment string")
    r = RV.evaluate_classifier(df).first()
    f1 = {"positive": 2 / 4, "negative": 1.0, "neutral": 4 / 6}
    assert r["n"] == 6 and r["accuracy"] == round(4 / 6, 3)
    assert r["f1_macro"] == round(sum(f1.values()) / 3, 3)


REG = "model_id string, path string, created_at timestamp, is_active boolean"
MET = "model_id string, accuracy double, f1_macro double, created_at timestamp"


def _promote(spark, reg, met):
    out = SM.promote_model(spark.createDataFrame(reg, REG), spark.createDataFrame(met, MET))
    return {r["model_id"]: r["is_active"] for r in out.collect()}


def test_promotion_rules(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    later = t + dt.timedelta(days=1)
    reg = [("aspect_base", "p", t, True), ("aspect_20260102_000000", "q", later, False),
           ("aspect_20260101_000000", "r", later, True)]
    tie = [("aspect_20260101_000000", 0.7, 0.5, t), ("aspect_20260102_000000", 0.7, 0.5, t)]
    # Equal F1 keeps the active model and clears the stale second active flag.
    assert _promote(spark, reg, tie) == {"aspect_base": False, "aspect_20260102_000000": False,
                                         "aspect_20260101_000000": True}
    better = [("aspect_20260101_000000", 0.7, 0.4, t), ("aspect_20260102_000000", 0.7, 0.45, t)]
    assert _promote(spark, reg, better)["aspect_20260102_000000"] is True
    none = [("aspect_base", 0.7, 0.5, t)]
    assert _promote(spark, reg, none) == {r[0]: r[3] for r in reg}
    no_active = [(m, p, c, False) for m, p, c, _ in reg]
    assert _promote(spark, no_active, [("aspect_20260102_000000", 0.5, 0.1, t)])[
        "aspect_20260102_000000"] is True


def test_trained_model_uses_the_aspect_and_beats_keywords(spark, sf001):
    from streamward.operators.retrain import keyword_baseline
    from streamward.plans import reviews
    train, test = reviews.split_rows(spark, sf001)
    model = SM.fit_sentiment(train)
    labelled = SM.apply_sentiment(model, test).withColumn("model_id", F.lit("m"))
    mine = RV.evaluate_classifier(labelled).first()
    base = keyword_baseline(test).first()
    assert mine["f1_macro"] > base["f1_macro"]
    probs = labelled.agg(F.min("confidence"), F.max("confidence")).first()
    assert 1 / 3 <= probs[0] and probs[1] <= 1.0
    per_review = labelled.groupBy("review_no").agg(F.countDistinct("sentiment").alias("k"))
    assert per_review.where("k > 1").count() > 0
