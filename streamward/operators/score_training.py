"""Train the model that scores transactions.

The model is the one that scoring applies: a logistic regression over the 31 features, where numbers are scaled by mean and
standard deviation and each category has a code. Codes rise with the share of frauds among the category's
messages, so that one weight per feature can tell safe categories from risky ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamward.operators.transactions import scaled_features
from streamward.schemas import CATEGORICAL_FEATURES, MODEL_FEATURES, NUMERIC_FEATURES
from streamward.session import stage
from streamward.sources.scoremodel import FeatureSpec, ScoreModel

#: Categories that a feature keeps, the most frequent first; rarer ones are scored like unseen ones.
MAX_CATEGORIES = 1_000


def _categories(labelled: DataFrame) -> dict[str, list[tuple[str | None, int]]]:
    """The code of every category, null included."""
    counted = labelled.select("fraud_bool", F.inline(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category")) for f in CATEGORICAL_FEATURES)))
    ).groupBy("feature", "category").agg(F.count("*").alias("n"), F.avg("fraud_bool").alias("share"))
    found = {}
    for feature in CATEGORICAL_FEATURES:
        kept = counted.where(F.col("feature") == feature).orderBy(F.desc("n"), "category").limit(MAX_CATEGORIES).collect()
        kept.sort(key=lambda r: (r["share"], r["category"] or ""))
        found[feature] = [(r["category"], code) for code, r in enumerate(kept)]
    return found


def _specs(model: ScoreModel, labelled: DataFrame, features: list[str]) -> list[FeatureSpec]:
    """Center and scale of each feature as ``model`` prepares it; weights are still 1."""
    raw = dict(zip(MODEL_FEATURES, scaled_features(model)))
    present = {f: F.when(F.col(f).isNotNull(), raw[f]) if f in NUMERIC_FEATURES else raw[f] for f in features}
    moments = labelled.select(*(m(present[f]) for f in features for m in (F.avg, F.stddev_pop))).first()
    return [FeatureSpec(f, "numeric" if f in NUMERIC_FEATURES else "categorical", moments[2 * i] or 0.0, moments[2 * i + 1] or 0.0, 1.0)
            for i, f in enumerate(features)]


def train_score_model(transactions: DataFrame, version: str, regularisation: float = 1e-4) -> ScoreModel:
    """Fit on decoded transactions with a label; those without one are left out."""
    labelled = stage(transactions.where("fraud_bool IS NOT NULL").select("fraud_bool", *MODEL_FEATURES), "labelled")
    if labelled.isEmpty():
        raise ValueError("no labelled transactions to train on")
    kind = lambda f: "numeric" if f in NUMERIC_FEATURES else "categorical"
    unscaled = ScoreModel(version, 0.0, tuple(FeatureSpec(f, kind(f), 0.0, 1.0, 1.0) for f in MODEL_FEATURES), _categories(labelled))
    prepared = ScoreModel(version, 0.0, tuple(_specs(unscaled, labelled, MODEL_FEATURES)), unscaled.categories)
    rows = labelled.select(F.col("fraud_bool").cast("double").alias("label"),
                           array_to_vector(F.array(*scaled_features(prepared))).alias("features"))
    fitted = LogisticRegression(regParam=regularisation, maxIter=200, tol=1e-10, standardization=False).fit(rows)
    specs = tuple(FeatureSpec(s.name, s.kind, s.center, s.scale, float(w)) for s, w in zip(prepared.features, fitted.coefficients))
    return ScoreModel(version, float(fitted.intercept), specs, prepared.categories)
