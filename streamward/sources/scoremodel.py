"""Pre-fitted transaction scoring models.

A model row holds an intercept, one ``{name, kind, center, scale, weight}``
object per feature in model order, and the integer code of every known category
of the categorical features. The row is parsed in Spark and the parsed
parameters (a few dozen numbers) are brought to the driver, where they become
column expressions; no transaction ever leaves the executors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES_SCHEMA = ("array<struct<name: string, kind: string, center: double, "
                   "scale: double, weight: double>>")
CATEGORIES_SCHEMA = "array<struct<feature: string, category: string, code: int>>"


@dataclass(frozen=True)
class FeatureSpec:
    name: str
    kind: str
    center: float
    scale: float
    weight: float

    @property
    def divisor(self) -> float:
        """The scale, with 0 (or a missing scale) read as 1."""
        return self.scale if self.scale else 1.0


@dataclass(frozen=True)
class ScoreModel:
    version: str
    intercept: float
    features: tuple[FeatureSpec, ...]
    # feature -> list of (category or None, code), in the model's order
    categories: dict[str, list[tuple[str | None, int]]] = field(default_factory=dict)


def model_row(spark: SparkSession, model: ScoreModel, trained_at: datetime) -> DataFrame:
    """The model as a row of the table of models."""
    features = [{"name": f.name, "kind": f.kind, "center": f.center, "scale": f.scale, "weight": f.weight} for f in model.features]
    categories = [{"feature": name, "category": category, "code": code}
                  for name, codes in model.categories.items() for category, code in codes]
    return spark.createDataFrame([(model.version, trained_at, model.intercept, json.dumps(features), json.dumps(categories))],
                                 "model_version string, trained_at timestamp, intercept double, features string, categories string")


def load_score_model(score_models: DataFrame, version: str = "v1") -> ScoreModel:
    """Parse one model version; fails when the version is missing."""
    parsed = (score_models.where(F.col("model_version") == version)
              .select("model_version", "intercept",
                      F.from_json("features", FEATURES_SCHEMA).alias("f"),
                      F.from_json("categories", CATEGORIES_SCHEMA).alias("c"))
              .limit(2).collect())
    if not parsed:
        raise ValueError(f"score model {version!r} not found")
    if len(parsed) > 1:
        raise ValueError(f"score model {version!r} is not unique")
    row = parsed[0]
    feats = tuple(FeatureSpec(f["name"], f["kind"], float(f["center"] or 0.0),
                              float(f["scale"] or 0.0), float(f["weight"] or 0.0))
                  for f in row["f"])
    cats: dict[str, list[tuple[str | None, int]]] = {}
    for c in row["c"] or []:
        cats.setdefault(c["feature"], []).append((c["category"], int(c["code"])))
    return ScoreModel(row["model_version"], float(row["intercept"]), feats, cats)
