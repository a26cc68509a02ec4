"""Connected components of a graph given as pairs of ids.

Works by contracting stars: in turn, every node tells its larger neighbours,
then its smaller ones, about the smallest neighbour it knows, until each
component is one star around its smallest id. Every round is a few joins and
aggregates over the remaining pairs, written to the shared folder, so no
component ever has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamward.session import discard, stage


def _smallest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("low"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def component_ids(pairs: DataFrame) -> DataFrame:
    """(id, component_id) for every id that is not the smallest of its component.

    ``pairs`` has two id columns; order, repeats and self-pairs do not matter,
    and pairs with a null are ignored.
    """
    a, b = (F.col(c) for c in pairs.columns)
    stars = stage(pairs.where(a != b).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before, now = None, _state(stars)
    while now != before and now[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        upper = both.join(_smallest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = _smallest(upper)
        lower = upper.join(low, "a").where("b != low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        previous, stars = stars, stage(lower.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        discard(previous)
        before, now = now, _state(stars)
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
