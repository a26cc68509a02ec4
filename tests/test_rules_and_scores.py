import json
import math

from pyspark.sql import functions as F

from conftest import messages_frame
from streamward.operators import transactions as T
from streamward.sources import rules as R
from streamward.sources.scoremodel import FeatureSpec, ScoreModel, load_score_model
from streamward.sources.tables import read_table

# A made-up rule file covering chains, signs, strings and unsupported forms.
RULES = {
    "A": {"feature": "velocity_24h", "condition": "value > 5", "note": "fast"},
    "B": {"feature": "credit_risk_score", "condition": "1 < value < 5"},
    "C": {"feature": "income", "condition": "value == -1", "note": "minus one"},
    "D": {"feature": "payment_type", "condition": "value == 'WALLET'", "note": "wallet"},
    "E": {"feature": "payment_type", "condition": "value > 3", "note": "mixed"},
    "F": {"feature": "velocity_6h", "condition": "value > 2 and value < 4", "note": "and"},
    "G": {"feature": "device_os", "condition": "value in ['a']", "note": "in"},
    "H": {"feature": "not_a_field", "condition": "value > 0", "note": "absent"},
    "I": {"feature": "phone_mobile_valid", "condition": "value != 1", "note": "ne"},
    "J": {"feature": "income", "condition": "value", "note": "lone"},
    "K": {"feature": "income", "condition": "value * 2 > 4", "note": "arith"},
}


def rule_file(spark):
    return spark.createDataFrame([("x", json.dumps(RULES))], "version string, body string")


def test_load_rules_splits_chains_and_rejects_other_forms(spark):
    f = rule_file(spark)
    comps = R.rule_comparisons(f).orderBy("position", "step").collect()
    assert [(c.rule_id, c.step, c.left, c.op, c.right) for c in comps if c.rule_id == "B"] == [
        ("B", 0, "1", "<", "value"), ("B", 1, "value", "<", "5")]
    assert [c.note for c in comps if c.rule_id == "B"] == ["", ""]
    d = [c for c in comps if c.rule_id == "D"][0]
    assert d.right == "WALLET" and d.right_kind == "string"
    assert {r.rule_id for r in R.rejected_rules(f).collect()} == {"F", "G", "J", "K"}
    assert [c.position for c in comps if c.rule_id == "I"] == [8]


def test_rule_semantics(spark):
    rules = R.collect_rules(R.rule_comparisons(rule_file(spark)))
    # Made-up transactions: each row targets one rule behaviour.
    values = [
        '{"velocity_24h": 5, "credit_risk_score": 9, "income": -1, "payment_type": "WALLET"}',
        '{"velocity_24h": 5.01, "credit_risk_score": 3, "income": 0, "payment_type": "wallet"}',
        '{"velocity_24h": null, "credit_risk_score": null, "phone_mobile_valid": 0}',
        '{"velocity_24h": NaN, "phone_mobile_valid": 1, "payment_type": "9"}',
    ]
    scored = T.decode_transactions(messages_frame(spark, values)) \
        .withColumn("hits", T.rule_hits(rules)).orderBy("offset").collect()
    ids = [[h["rule_id"] for h in r["hits"]] for r in scored]
    assert ids == [["C", "D"], ["A", "B"], ["I"], []]
    assert scored[0]["hits"][1]["value_text"] == "WALLET"
    assert scored[0]["hits"][0]["value"] == -1.0


def _python_hit(rule, value, kind):
    if value is None:
        return False
    ok = True
    for c in rule.comparisons:
        def term(t, k):
            if k == "value":
                return value
            return float(t) if k == "number" else t
        a, b = term(c.left, c.left_kind), term(c.right, c.right_kind)
        if isinstance(a, str) != isinstance(b, str):
            return False
        ok = ok and {">": a > b, ">=": a >= b, "<": a < b, "<=": a <= b, "==": a == b,
                     "!=": a != b}[c.op]
    return ok


def test_rule_log_matches_brute_force(spark, sf001):
    from streamward.plans import fraud
    rules = fraud.rules(spark, sf001)
    decoded = fraud.decoded(spark, sf001)
    rows = decoded.collect()
    expected = {}
    for r in rules:
        kind = T.TXN_FIELD_TYPES.get(r.feature)
        n = 0
        if kind is not None:
            for row in rows:
                v = row[r.feature]
                v = float(v) if (v is not None and kind != "string") else v
                n += _python_hit(r, v, kind)
        if n:
            expected[r.rule_id] = n
    log = T.rule_log(T.score_transactions(decoded, fraud.model(spark, sf001), rules))
    got = {r["rule_id"]: r["count"] for r in log.groupBy("rule_id").count().collect()}
    assert got == expected


def test_scores_match_brute_force(spark, sf001):
    sm = read_table(spark, sf001, "score_models").where("model_version = 'v1'").first()
    feats = json.loads(sm["features"])
    cats = {}
    for c in json.loads(sm["categories"]):
        cats.setdefault(c["feature"], {})[c["category"]] = c["code"]
    model = load_score_model(read_table(spark, sf001, "score_models"), "v1")
    decoded = T.decode_transactions(read_table(spark, sf001, "txn_messages"))
    scored = T.score_transactions(decoded, model, [])
    got = {(r["partition"], r["offset"]): r["fraud_score"]
           for r in scored.select("partition", "offset", "fraud_score").collect()}
    for row in decoded.collect():
        logit = sm["intercept"]
        for f in feats:
            x = row[f["name"]]
            if f["kind"] == "categorical":
                key = None if x is None else str(x)
                x = cats.get(f["name"], {}).get(key, -1)
            elif x is None:
                x = f["center"]
            logit += f["weight"] * (x - f["center"]) / (f["scale"] or 1.0)
        want = 1.0 / (1.0 + math.exp(-logit))
        assert abs(got[(row["partition"], row["offset"])] - want) < 1e-12


def test_ids_number_accepted_messages_in_offset_order(spark, sf001):
    from streamward.plans import fraud
    pred = fraud.predictions(spark, sf001).select("partition", "offset", "transaction_id").collect()
    pred.sort(key=lambda r: (r["partition"], r["offset"]))
    positions = [int(r["transaction_id"].rsplit("_", 1)[1]) for r in pred]
    assert positions == list(range(len(pred)))
    assert all(r["transaction_id"].split("_")[0].isdigit() for r in pred)


def test_thresholds_of_predictions_alerts_and_levels(spark):
    from streamward.operators import fraud_reports as FR
    rows = [("a", 0, 0.5), ("b", 1, 0.8), ("c", 1, 0.81)]
    pred = spark.createDataFrame(rows, "transaction_id string, prediction int, fraud_score double") \
        .withColumn("processed_at", F.current_timestamp())
    levels = {r["transaction_id"]: (r["risk_level"], r["status"])
              for r in FR.risk_levels(pred).collect()}
    assert levels == {"a": ("MEDIUM", "SAFE"), "b": ("HIGH", "FRAUD"), "c": ("HIGH", "FRAUD")}
    alerts = T.fraud_alerts(pred).collect()
    assert [(a["transaction_id"], a["reason"]) for a in alerts] == [("c", "Fraud score 0.810")]


def test_unseen_categories_counts_values_without_codes(spark):
    from streamward.operators import fraud_reports as FR
    values = ['{"payment_type": "DEBIT", "month": 7}', '{"payment_type": "debit", "month": 13}',
              '{"payment_type": null}']
    decoded = T.decode_transactions(messages_frame(spark, values))
    cats = {"payment_type": [("DEBIT", 0), (None, 1)], "month": [("7", 0)]}
    rows = {r["feature"]: (r["transactions"], r["unseen"])
            for r in FR.unseen_categories(decoded, cats).collect()}
    assert rows["payment_type"] == (3, 1)
    assert rows["month"] == (3, 2)
    assert rows["source"] == (3, 3)


def logistic_predictor_factory(weights, intercept):
    """A caller-side predictor over the float32 feature matrix (NumPy logistic model)."""
    def make():
        import numpy as np
        w = np.asarray(weights, dtype=np.float64)

        def predict(x):
            return 1.0 / (1.0 + np.exp(-(intercept + x.astype(np.float64) @ w)))
        return predict
    return make


def test_external_predictor_matches_native_score(spark, sf001):
    model = load_score_model(read_table(spark, sf001, "score_models"), "v1")
    decoded = T.decode_transactions(read_table(spark, sf001, "txn_messages"))
    make = logistic_predictor_factory([f.weight for f in model.features], model.intercept)
    both = T.score_with_predictor(decoded.withColumn("native", T.fraud_score(model)), model, make)
    worst = both.agg(F.max(F.abs(F.col("native") - F.col("fraud_score")))).first()[0]
    assert worst < 1e-5


def test_top_features_by_contribution_then_model_order(spark):
    # income has no value and sits at its center; velocity_6h and velocity_24h raise the score equally.
    names = [("income", 9.0), ("velocity_24h", 1.0), ("velocity_6h", 1.0), ("month", -1.0), ("velocity_4w", 2.0),
             ("customer_age", -5.0), ("zip_count_4w", 0.5)]
    model = ScoreModel("m", 0.0, tuple(FeatureSpec(n, "numeric", 0.0, 1.0, w) for n, w in names))
    schema = ", ".join(f"{n} double" for n, _ in names)
    rows = spark.createDataFrame([(None, 2.0, 2.0, 1.0, 3.0, 1.0, 1.0), (None, 0.0, -1.0, 1.0, 1e-12, 1.0, float("nan")),
                                  (None, 0.0, 0.0, -4.0, None, 0.0, 1.0)], schema)
    got = [r[0] for r in rows.coalesce(1).select(T.top_features(model)).collect()]
    assert got == ['["velocity_4w", "velocity_24h", "velocity_6h"]', "[]", '["month", "zip_count_4w"]']
