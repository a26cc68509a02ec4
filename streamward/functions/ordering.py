"""Order-dependent helpers that never pull a whole table into one task.

``with_position`` numbers rows 0, 1, 2... in (group, offset) order. A window
without a partition key would do that in a single task. Instead the offsets
are cut into fixed-width buckets: rows are numbered inside each bucket, and
each bucket is shifted by the row counts of the buckets before it. The bucket
width comes from the offset span, so the bucket table stays under a fixed
size per topic partition; every step is deterministic, so a retried task
recomputes the same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on the number of offset buckets (rows of the broadcast table).
MAX_BUCKETS = 1 << 16


BUCKET = "_bucket"


def bucket_width(df: DataFrame, group: str, offset: str, max_buckets: int = MAX_BUCKETS) -> int:
    """Offset bucket width that keeps the number of (group, bucket) pairs bounded.

    Reads only the two key columns (a cheap scan, or the input's own small
    min/max per group); only their sum reaches the driver.
    """
    spans = df.groupBy(group).agg((F.max(offset) - F.min(offset) + 1).alias("span"))
    return max(1, math.ceil((spans.agg(F.sum("span")).first()[0] or 0) / max_buckets))


def with_bucket(df: DataFrame, offset: str, width: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.col(offset) / F.lit(width)).cast("long"))


def with_position(df: DataFrame, order: list[str], name: str = "position",
                  max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add a 0-based position of each row in ascending ``order`` = [group, offset].

    ``offset`` must be an integer column, unique within its group (for
    messages: partition and offset). When ``df`` already carries a bucket
    column (and is hash partitioned on group and bucket, as replay removal
    leaves it), numbering adds no shuffle of the rows: the per-bucket window
    and the per-bucket counts both reuse that partitioning.
    """
    group, offset = order
    keyed = df if BUCKET in df.columns else with_bucket(
        df, offset, bucket_width(df, group, offset, max_buckets))
    inner = Window.partitionBy(group, BUCKET).orderBy(offset)
    numbered = keyed.withColumn("_rn", F.row_number().over(inner))
    counts = numbered.groupBy(group, BUCKET).agg(F.max("_rn").alias("_n"))
    # One row per non-empty bucket: at most max_buckets plus one per group.
    before = Window.orderBy(group, BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, BUCKET,
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    out = numbered.join(starts, [group, BUCKET]).withColumn(
        name, (F.col("_start") + F.col("_rn") - 1).cast("long"))
    return out.drop(BUCKET, "_rn", "_start")


def top_n(df: DataFrame, n: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of at most n rows per partition, so the ranking window below only
    ever sees n rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_neighbour(df: DataFrame, keys: list[str], ts_col: str, value_col: str,
                   out_col: str, direction: str = "previous",
                   chunk_seconds: int = 86_400) -> DataFrame:
    """Attach the ``value_col`` of each row's previous (or next) row within ``keys`` by ``ts_col``.

    A plain ``lag`` over ``partitionBy(keys)`` puts a whole key into one task.
    Here the order is cut into time chunks: the lag runs inside each
    (key, chunk), and the first row of a chunk takes the last row of the
    nearest earlier non-empty chunk, found with a window over one summary row
    per (key, chunk). A key with many rows is therefore spread over many tasks.
    ``ts_col`` must be unique within a key.
    """
    sign = 1 if direction == "previous" else -1
    step = chunk_seconds * 1_000_000
    d = df.withColumn("_o", F.unix_micros(F.col(ts_col)) * F.lit(sign)) \
          .withColumn("_chunk", F.floor(F.col("_o") / F.lit(step)).cast("long"))
    inner = Window.partitionBy(*keys, "_chunk").orderBy("_o")
    d = d.withColumn("_near", F.lag(F.col(value_col)).over(inner))
    last = d.groupBy(*keys, "_chunk").agg(F.max_by(F.col(value_col), F.col("_o")).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    carry = last.select(*keys, "_chunk", F.lag("_last").over(across).alias("_carry"))
    out = d.join(carry, keys + ["_chunk"], "left").withColumn(
        out_col, F.coalesce(F.col("_near"), F.col("_carry")))
    return out.drop("_o", "_chunk", "_near", "_carry")
