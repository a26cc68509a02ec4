"""Reports and upkeep jobs on a few made-up rows whose results are worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from streamward.operators import fraud_reports as R
from streamward.operators import reviews as RV
from streamward.operators import upkeep as U
from streamward.operators import vehicles as V

T0 = dt.datetime(2026, 3, 1, 12)
at = lambda seconds: T0 + dt.timedelta(seconds=seconds)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def predictions(spark):
    return spark.createDataFrame(
        [(0, 0, "t0", 0, 0.5, 0, at(0)), (0, 1, "t1", 1, 0.8, 2, at(30)), (0, 2, "t2", 1, 1.0, 1, at(300)), (1, 0, "t3", 0, 0.0, 0, at(330))],
        "partition int, offset long, transaction_id string, prediction int, fraud_score double, violated_rule_count int, processed_at timestamp")


def test_transaction_reports(spark):
    pred = predictions(spark)
    assert rows(R.fraud_summary(pred)) == [(4, 2, 50.0, 0.575, 1)]  # the fraud at 30 s is exactly five minutes old
    assert rows(R.fraud_summary(pred.limit(0))) == [(0, 0, 0.0, None, 0)]
    assert rows(R.score_histogram(pred, 10)) == [(1, 0, 0.0, 0.1, 1), (10, 1, 0.9, 1.0, 1), (6, 0, 0.5, 0.6, 1), (9, 1, 0.8, 0.9, 1)]
    assert rows(R.fraud_per_minute(pred)) == [(at(0), 1), (at(300), 1)]
    assert [tuple(r) for r in R.recent_transactions(pred, 3).orderBy("rank").collect()] == [
        (1, "2026-03-01 12:05:30", "t3", 0.0, "LOW", "SAFE", 0), (2, "2026-03-01 12:05:00", "t2", 1.0, "HIGH", "FRAUD", 1),
        (3, "2026-03-01 12:00:30", "t1", 0.8, "HIGH", "FRAUD", 2)]
    devices = pred.withColumn("device_id", F.when(F.col("offset") == 0, F.lit("d")))
    assert rows(R.device_log(devices)) == [("d", "t0", 0.5, "MEDIUM", at(0)), ("d", "t3", 0.0, "LOW", at(330))]


def test_top_rules(spark):
    hits = [("R2", "income", "a")] * 2 + [("R1", "income", "a")] * 2 + [("R3", "month", None)] * 3 + [("R9", "month", "b")]
    log = spark.createDataFrame(hits, "rule_id string, feature string, note string")
    assert [tuple(r) for r in U.top_rules(log, 3).collect()] == [("R3", "month", None, 3), ("R1", "income", "a", 2), ("R2", "income", "a", 2)]


def test_orphans_and_cascading_deletes(spark, tmp_path):
    table = lambda *values: spark.createDataFrame([(v, "R1") for v in values], "transaction_id string, rule_id string")
    raw, pred, log = table("a", "b", None), table("a", "c", None).drop("rule_id"), table("b", "c", "c")
    assert rows(U.orphan_rows({"predictions": pred, "rule_log": log}, raw)) == [
        ("predictions", "c", None), ("rule_log", "c", "R1"), ("rule_log", "c", "R1")]
    tables = {"raw": raw, "log": log, "alerts": log}
    assert rows(U.cascade_delete(spark, tables, table("c", "b", None), ["raw", "log"], str(tmp_path))) == [
        ("alerts", 3, 0, 3), ("log", 3, 3, 0), ("raw", 3, 1, 2)]
    assert rows(spark.read.parquet(f"{tmp_path}/raw").select("transaction_id")) == [("a",), (None,)]


def test_age_tiers(spark):
    days = {90: "warm", 89.99: "hot", 365: "cold", 364.99: "warm", -1: "hot"}
    table = spark.createDataFrame([(d, T0 - dt.timedelta(days=d)) for d in map(float, days)], "days double, ts timestamp")
    assert {r.days: r.tier for r in U.age_tiers(table, "ts", F.lit(T0)).collect()} == days
    assert {r.days for r in U.age_tiers(table, "ts", F.lit(T0), retain_hours=90 * 24).collect()} == {90, 89.99, -1}


def test_constraints(spark):
    raw = spark.createDataFrame([("a", "s" * 51), ("a", None), ("ü" * 100, "s" * 50), (None, ""), (None, "")], "transaction_id string, source_id string")
    pred = spark.createDataFrame([("v" * 51,), (None,)], "model_version string")
    log = spark.createDataFrame([("R", "f" * 51)], "rule_id string, feature string")
    counts = spark.createDataFrame([(None, "v" * 256, -1), ("C", None, 0)], "camera_id string, video_name string, count int")
    found = {(r.table_name, r.column_name, r.check_name): r.violations for r in U.check_constraints(raw, pred, log, counts).collect()}
    assert found == {
        ("raw_archive", "transaction_id", "unique"): 2, ("raw_archive", "transaction_id", "max_length"): 0, ("raw_archive", "source_id", "max_length"): 1,
        ("score_transactions", "model_version", "max_length"): 1, ("rule_log", "rule_id", "max_length"): 0, ("rule_log", "feature", "max_length"): 1,
        ("vehicle_stream", "camera_id", "not_null"): 1, ("vehicle_stream", "camera_id", "max_length"): 0,
        ("vehicle_stream", "video_name", "max_length"): 1, ("vehicle_stream", "count", "non_negative"): 1}


def test_monthly_files_are_sorted(spark, tmp_path):
    times = [dt.datetime(2026, 3, 31, 23, 59, 59), dt.datetime(2026, 4, 1), dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1)]
    U.write_monthly(spark.createDataFrame([*zip(times, "abdc")], "ts timestamp, id string"), str(tmp_path), "ts", ["id"])
    assert sorted(p.name for p in tmp_path.glob("month=*")) == ["month=202603", "month=202604"]
    march = [r.id for f in sorted(tmp_path.glob("month=202603/*.parquet")) for r in spark.read.parquet(str(f)).collect()]
    assert march == ["c", "d", "a"]


def test_review_and_frame_reports(spark):
    results = spark.createDataFrame([("Price", "positive", at(0)), ("Size", "positive", at(59)), ("Size", "neutral", at(60))],
                                    "aspect string, sentiment string, sent_at timestamp")
    assert rows(RV.sentiment_summary(results)) == [("neutral", 1, 3, 1 / 3), ("positive", 2, 3, 2 / 3)]
    assert rows(RV.sentiment_per_minute(results)) == sorted([(at(0), "positive", 2), (at(60), "neutral", 1)], key=str)
    assert rows(RV.sentiment_by_aspect(results)) == [("Price", "positive", 1), ("Size", "neutral", 1), ("Size", "positive", 1)]
    counts = spark.createDataFrame([("C1", "car,bus", 2, at(0), at(1)), ("C1", "car,bus", 2, at(0), at(3)), (None, "", 0, None, at(2)), ("C2", "bus,car", 2, at(0), None)],
                                   "camera_id string, vehicle_type string, count int, frame_time timestamp, processed_at timestamp")
    assert rows(V.vehicle_summary(counts)) == [(6, 2, 3, at(3))]
    assert rows(V.vehicles_over_time(counts)) == [(at(0), "bus,car", 2), (at(0), "car,bus", 4)]
    assert rows(V.vehicles_over_time_class(counts)) == [(at(0), "bus", 3), (at(0), "car", 3)]
