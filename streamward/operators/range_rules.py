"""Test every range rule ``low <= value <= high`` between the percentiles of a feature.

No rule is applied to a message. The values of a feature are counted once and added up in order; how often a range holds is then the
difference of two sums, so tens of thousands of rules cost one pass over the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamward.session import stage

#: Parts in which a feature's values are added up.
PARTS = 200


def _running_totals(counts: DataFrame) -> DataFrame:
    """For each (feature, value): n and frauds among smaller values (under_) and up to it (upto_), and n_all of the feature."""
    borders = counts.groupBy("feature").agg(F.percentile_approx(
        "value", F.array(*(F.lit(i / PARTS) for i in range(1, PARTS))), F.lit(10 * PARTS)).alias("borders"))
    placed = counts.join(F.broadcast(borders), "feature").withColumn(
        "part", F.size(F.filter("borders", lambda b: b < F.col("value")))).drop("borders")
    inside = Window.partitionBy("feature", "part").orderBy("value")
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("feature", "part").agg(F.sum("n").alias("part_n"), F.sum("frauds").alias("part_frauds"))
    before = parts.select("feature", "part", F.coalesce(F.sum("part_n").over(earlier), F.lit(0)).alias("before_n"),
                          F.coalesce(F.sum("part_frauds").over(earlier), F.lit(0)).alias("before_frauds"),
                          F.sum("part_n").over(Window.partitionBy("feature")).alias("n_all"))
    upto = {f"upto_{c}": F.sum(c).over(inside) + F.col(f"before_{c}") for c in ("n", "frauds")}
    return placed.join(F.broadcast(before), ["feature", "part"]).withColumns(upto).withColumns(
        {f"under_{c}": F.col(f"upto_{c}") - F.col(c) for c in ("n", "frauds")})


def backtest_range_rules(transactions: DataFrame, features: list[str]) -> DataFrame:
    """(feature, low, high, hits, true_hits, precision, recall) of every range between two cut points.

    Cut points are the smallest value and the smallest one that reaches each whole percent of a feature's values. Transactions
    without a label are left out; recall is null if none is a fraud.
    """
    labelled = transactions.where("fraud_bool IS NOT NULL")
    values = labelled.select((F.col("fraud_bool") == 1).cast("long").alias("fraud"), F.inline(F.array(*(
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))))
    # Null stands for the messages without the feature; they count for recall only.
    counts = stage(values.groupBy("feature", "value").agg(F.count("*").alias("n"), F.sum("fraud").alias("frauds")), "values")
    frauds = counts.where(F.col("feature") == features[0]).agg(F.sum("frauds")).scalar()
    percent = lambda c: F.expr(f"{c} * 100 div n_all")
    cuts = stage(_running_totals(counts.where("value IS NOT NULL")).where((percent("upto_n") > percent("under_n")) | (F.col("under_n") == 0)), "cuts")
    low = cuts.select("feature", F.col("value").alias("low"), "under_n", "under_frauds")
    high = cuts.select("feature", F.col("value").alias("high"), "upto_n", "upto_frauds")
    hits, true_hits = F.col("upto_n") - F.col("under_n"), F.col("upto_frauds") - F.col("under_frauds")
    return low.join(high, "feature").where("low <= high").select(
        "feature", "low", "high", hits.alias("hits"), true_hits.alias("true_hits"), (true_hits / hits).alias("precision"),
        (true_hits / F.nullif(frauds, F.lit(0))).alias("recall"))
