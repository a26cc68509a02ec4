"""Merged tables equal a one-shot computation, and a repeated batch changes nothing."""

import datetime as dt

import pytest

from streamward.operators import fraud_reports as FR
from streamward.operators import upkeep as U

SCHEMA = ("user_id string, prediction int, fraud_score double, processed_at timestamp, "
          "partition int, offset bigint")


def _rows(start, n, user_of):
    t0 = dt.datetime(2026, 3, 1)
    return [(user_of(i), i % 2, (i % 10) / 10.0, t0 + dt.timedelta(hours=i), 0, start + i)
            for i in range(n)]


def test_profile_and_daily_merges_are_idempotent(spark, tmp_path):
    a = spark.createDataFrame(_rows(0, 40, lambda i: f"u{i % 3}"), SCHEMA)
    b = spark.createDataFrame(_rows(40, 30, lambda i: f"u{i % 5}" if i % 7 else None), SCHEMA)
    profiles = U.ProfileStore(spark, str(tmp_path / "p"))
    daily = U.DailyStatsStore(spark, str(tmp_path / "d"))
    for name, batch in [("a", a), ("a", a), ("b", b), ("b", b)]:
        profiles.merge(batch, name)
        daily.merge(batch, name)
    whole = a.unionByName(b)
    want = sorted(FR.user_profiles(whole).collect())
    assert sorted(profiles.read().collect()) == want
    cols = ["stat_date", "total_transactions", "fraud_transactions", "max_fraud_score"]
    assert sorted(daily.read().select(cols).collect()) == sorted(
        FR.daily_statistics(whole).select(cols).collect())
    got_avg = {r[0]: r[1] for r in daily.read().select("stat_date", "avg_fraud_score").collect()}
    for r in FR.daily_statistics(whole).select("stat_date", "avg_fraud_score").collect():
        assert abs(got_avg[r[0]] - r[1]) < 1e-12


def test_reopened_table_continues_after_a_failed_merge(spark, tmp_path):
    batch = spark.createDataFrame(_rows(0, 20, lambda i: f"u{i % 3}"), SCHEMA)
    folder = str(tmp_path / "p")
    U.ProfileStore(spark, folder).merge(batch, "a")

    class Failing(U.ProfileStore):
        def _ledger(self):
            if any(p.name.startswith("v2") for p in (tmp_path / "p").iterdir()):
                raise OSError("made-up failure after the rows are written")
            return super()._ledger()

    with pytest.raises(OSError, match="made-up failure"):
        Failing(spark, folder).merge(batch, "b")
    again = U.ProfileStore(spark, folder)
    assert again.read().agg({"total_transactions": "sum"}).first()[0] == 20
    assert not again.merge(batch, "a") and again.merge(batch, "b")
    assert U.ProfileStore(spark, folder).read().agg({"total_transactions": "sum"}).first()[0] == 40


def test_a_batch_of_one_user_replaces_one_part(spark, tmp_path):
    many = spark.createDataFrame(_rows(0, 60, lambda i: f"u{i}"), SCHEMA)
    one = spark.createDataFrame(_rows(60, 5, lambda i: "u7"), SCHEMA)
    folder = tmp_path / "p"
    U.ProfileStore(spark, str(folder), parts=8).merge(many, "a")
    # The number of parts stays as it was when the table was made.
    again = U.ProfileStore(spark, str(folder), parts=3)
    again.merge(one, "b")
    assert len(list(folder.glob("v1-*/part=*"))) == 8 and len(list(folder.glob("v2-*/part=*"))) == 1
    assert sorted(again.read().collect()) == sorted(FR.user_profiles(many.unionByName(one)).collect())
    assert again.merge(one.limit(0), "nothing") and again.read().count() == 60
