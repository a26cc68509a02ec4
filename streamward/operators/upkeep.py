"""Table upkeep: rankings of rule hits, archives, key checks, deletes, merges.

What a relational store would do with constraints, partitions and upserts is
done here with Spark jobs over Parquet folders: anti joins for foreign keys,
range-partitioned sorted writes for the analytic copy, and tables in hashed
parts with a ledger of applied batches for idempotent merges.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamward.functions.ordering import top_n
from streamward.functions.timecols import utc_date
from streamward.schemas import TXN_FIELD_NAMES
from streamward.session import discard, stage


def top_rules(log: DataFrame, k: int = 10) -> DataFrame:
    """The k (rule_id, feature, note) groups with most hits; ties by rule id."""
    counts = log.groupBy("rule_id", "feature", "note").agg(F.count(F.lit(1)).alias("hits"))
    order = [F.col("hits").desc(), F.col("rule_id").asc(), F.col("feature").asc(),
             F.col("note").asc()]
    return top_n(counts, k, order).select("rule_id", "feature", "note", "hits")


def write_monthly(df: DataFrame, path: str, time_col: str, then: list[str]) -> None:
    """Write ``df`` partitioned by UTC ``yyyyMM`` of ``time_col``, rows sorted by time then ``then``.

    Range partitioning on (month, time, ...) gives each task a contiguous slice
    of one month, so a busy month is spread over many tasks and every file
    comes out sorted without a global sort.
    """
    month = F.date_format(utc_date(F.col(time_col)), "yyyyMM")
    keyed = df.withColumn("month", month)
    order = ["month", time_col] + then
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    (keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
          .write.mode("overwrite").partitionBy("month").parquet(path))


def orphan_rows(children: dict[str, DataFrame], parent: DataFrame,
                key: str = "transaction_id") -> DataFrame:
    """Child rows whose non-null key has no parent row; rule_id kept when present."""
    parts = []
    parent_keys = parent.select(key).where(F.col(key).isNotNull())
    for name, child in children.items():
        rule = F.col("rule_id") if "rule_id" in child.columns else F.lit(None).cast("string")
        c = child.where(F.col(key).isNotNull()).select(
            F.lit(name).alias("source"), F.col(key).alias(key), rule.alias("rule_id"))
        parts.append(c.join(parent_keys, key, "left_anti"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", key, "rule_id")


def cascade_delete(spark: SparkSession, tables: dict[str, DataFrame], ids: DataFrame,
                   cascade: list[str], folder: str, key: str = "transaction_id") -> DataFrame:
    """Remove ``ids`` from the ``cascade`` tables, keep the others whole.

    Each table's remaining rows are written to a new folder; the result counts
    rows before, deleted and after for every table.
    """
    ids = ids.select(key).where(F.col(key).isNotNull()).distinct()
    rows = []
    for name, df in tables.items():
        kept = df.join(ids, key, "left_anti") if name in cascade else df
        target = f"{folder}/{name}"
        kept.write.parquet(target)
        after = spark.read.parquet(target).count()
        before = df.count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def age_tiers(df: DataFrame, time_col: str, as_of: Column,
              retain_hours: float | None = None) -> DataFrame:
    """hot under 90 days, warm under 365, cold after; optionally drop rows older than retain."""
    age = F.unix_micros(as_of) - F.unix_micros(F.col(time_col))
    day = 86_400_000_000
    tier = (F.when(age < F.lit(90 * day), F.lit("hot"))
             .when(age < F.lit(365 * day), F.lit("warm"))
             .otherwise(F.lit("cold")))
    out = df.withColumn("tier", tier)
    if retain_hours is not None:
        out = out.where(age <= F.lit(int(retain_hours * 3_600_000_000)))
    return out


def transaction_messages(decoded: DataFrame, source_id: str | None = None) -> DataFrame:
    """One JSON message per decoded row, every field written (nulls as null)."""
    cols = [F.lit(source_id).alias(n) if (n == "source_id" and source_id is not None)
            else F.col(n) for n in TXN_FIELD_NAMES]
    return decoded.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def _length_over(col: str, n: int) -> Column:
    return F.count_if(F.char_length(F.col(col)) > F.lit(n))


def check_constraints(raw: DataFrame, pred: DataFrame, log: DataFrame,
                      counts: DataFrame) -> DataFrame:
    """Violations of the declared constraints of the result tables, zero counts included."""
    dup = (raw.where(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("k"))
              .where("k > 1").agg(F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("v"))
              .select(F.lit("raw_archive").alias("table_name"),
                      F.lit("transaction_id").alias("column_name"),
                      F.lit("unique").alias("check_name"), F.col("v").alias("violations")))

    def checks(df: DataFrame, table: str, specs: list[tuple[str, str, Column]]) -> DataFrame:
        one = df.agg(*[agg.alias(f"c{i}") for i, (_, _, agg) in enumerate(specs)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.lit(chk).alias("check_name"),
                                  F.col(f"c{i}").cast("long").alias("violations"))
                         for i, (c, chk, _) in enumerate(specs)])
        return one.select(F.inline(rows))

    parts = [
        dup,
        checks(raw, "raw_archive", [("transaction_id", "max_length", _length_over("transaction_id", 100)),
                                    ("source_id", "max_length", _length_over("source_id", 50))]),
        checks(pred, "score_transactions", [("model_version", "max_length",
                                             _length_over("model_version", 50))]),
        checks(log, "rule_log", [("rule_id", "max_length", _length_over("rule_id", 50)),
                                 ("feature", "max_length", _length_over("feature", 50))]),
        checks(counts, "vehicle_stream", [
            ("camera_id", "not_null", F.count_if(F.col("camera_id").isNull())),
            ("camera_id", "max_length", _length_over("camera_id", 50)),
            ("video_name", "max_length", _length_over("video_name", 255)),
            ("count", "non_negative", F.count_if(F.col("count") < 0))]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Idempotent merges into stored tables


class _PartedStore:
    """A table kept in parts by the hash of its key; a merge replaces the parts that its batch touches.

    Each merge writes the new rows of those parts to a new folder and then adds one row to the
    ledger, which makes them current. A store opened again continues from the ledger: a merge that
    failed half-way has no row there, so it can be repeated, and a batch that has one changes nothing.
    The number of parts is settled by the first merge. Merges of one store run one after another.
    """

    key: str = ""
    schema: str = ""

    def __init__(self, spark: SparkSession, folder: str, parts: int = 64):
        self.spark = spark
        self.folder = folder
        self.parts = parts

    def _ledger(self) -> DataFrame:
        schema = "version long, snapshot string, batch_id string, parts int, touched array<int>"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/ledger")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _current(self, touched: set[int] | None = None) -> DataFrame:
        """The stored rows, of all parts or of the ``touched`` ones."""
        newest = (self._ledger().select("version", "snapshot", F.explode("touched").alias("part"))
                  .groupBy("part").agg(F.max_by("snapshot", "version").alias("snapshot")).collect())
        paths = [f"{self.folder}/{r['snapshot']}/part={r['part']}" for r in newest if touched is None or r["part"] in touched]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge one batch; returns False when the batch was already applied."""
        ledger = self._ledger()
        if not ledger.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        version, parts = ledger.agg(F.coalesce(F.max("version"), F.lit(0)) + 1,
                                    F.coalesce(F.max("parts"), F.lit(self.parts))).first()
        snapshot = f"v{version}-{uuid.uuid4().hex[:12]}"
        part = F.pmod(F.hash(self.key), F.lit(parts))
        fresh = stage(self._aggregate(batch), "merge-batch")
        touched = {r[0] for r in fresh.select(part).distinct().collect()}
        merged = self._combine(self._current(touched), fresh).withColumn("part", part)
        merged.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.folder}/{snapshot}")
        entry = self.spark.createDataFrame([(version, snapshot, batch_id, parts, sorted(touched))], self._ledger().schema)
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")
        discard(fresh)
        return True

    def _aggregate(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _combine(self, stored: DataFrame, fresh: DataFrame) -> DataFrame:
        raise NotImplementedError


class ProfileStore(_PartedStore):
    """Per-user profiles: counts add up, the latest score wins by (time, partition, offset)."""

    key = "user_id"
    schema = ("user_id string, total_transactions int, fraud_attempts int, "
              "last struct<processed_at: timestamp, partition: int, offset: bigint, "
              "fraud_score: double>")

    def _aggregate(self, batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).cast("int").alias("total_transactions"),
                     F.sum("prediction").cast("int").alias("fraud_attempts"),
                     F.max(F.struct("processed_at", "partition", "offset", "fraud_score"))
                     .alias("last")))

    def _combine(self, stored: DataFrame, fresh: DataFrame) -> DataFrame:
        a, b = stored.alias("a"), fresh.alias("b")
        j = a.join(b, F.col("a.user_id") == F.col("b.user_id"), "full_outer")
        return j.select(
            F.coalesce("a.user_id", "b.user_id").alias("user_id"),
            (F.coalesce("a.total_transactions", F.lit(0))
             + F.coalesce("b.total_transactions", F.lit(0))).cast("int").alias("total_transactions"),
            (F.coalesce("a.fraud_attempts", F.lit(0))
             + F.coalesce("b.fraud_attempts", F.lit(0))).cast("int").alias("fraud_attempts"),
            F.greatest("a.last", "b.last").alias("last"))

    def read(self) -> DataFrame:
        return self._current().select(
            "user_id", "total_transactions", "fraud_attempts",
            F.col("last.fraud_score").alias("last_fraud_score"),
            F.col("last.processed_at").alias("updated_at"))


class DailyStatsStore(_PartedStore):
    """Per-date statistics kept as sums so touched dates merge exactly."""

    key = "stat_date"
    schema = ("stat_date date, total bigint, frauds bigint, score_sum double, "
              "max_fraud_score double, created_at timestamp")

    def _aggregate(self, batch: DataFrame) -> DataFrame:
        return (batch.groupBy(utc_date(F.col("processed_at")).alias("stat_date"))
                .agg(F.count(F.lit(1)).alias("total"), F.sum("prediction").cast("long").alias("frauds"),
                     F.sum("fraud_score").alias("score_sum"),
                     F.max("fraud_score").alias("max_fraud_score")))

    def _combine(self, stored: DataFrame, fresh: DataFrame) -> DataFrame:
        a, b = stored.alias("a"), fresh.alias("b")
        j = a.join(b, F.col("a.stat_date") == F.col("b.stat_date"), "full_outer")
        touched = F.col("b.stat_date").isNotNull()
        return j.select(
            F.coalesce("a.stat_date", "b.stat_date").alias("stat_date"),
            (F.coalesce("a.total", F.lit(0)) + F.coalesce("b.total", F.lit(0))).alias("total"),
            (F.coalesce("a.frauds", F.lit(0)) + F.coalesce("b.frauds", F.lit(0))).alias("frauds"),
            (F.coalesce("a.score_sum", F.lit(0.0)) + F.coalesce("b.score_sum", F.lit(0.0)))
            .alias("score_sum"),
            F.greatest("a.max_fraud_score", "b.max_fraud_score").alias("max_fraud_score"),
            F.when(touched, F.current_timestamp()).otherwise(F.col("a.created_at"))
            .alias("created_at"))

    def read(self) -> DataFrame:
        return self._current().select(
            "stat_date", F.col("total").cast("int").alias("total_transactions"),
            F.col("frauds").cast("int").alias("fraud_transactions"),
            (F.col("score_sum") / F.col("total")).alias("avg_fraud_score"),
            "max_fraud_score", "created_at")
