import datetime as dt
import random

from pyspark.sql import functions as F

from streamward.functions.ordering import top_n, with_neighbour, with_position


def test_positions_follow_the_order_across_partitions(spark):
    rnd = random.Random(7)
    rows = [(p, o) for p in range(5) for o in rnd.sample(range(10_000), 300)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "partition int, offset bigint").repartition(7)
    got = with_position(df, ["partition", "offset"], max_buckets=16).collect()
    got.sort(key=lambda r: r["position"])
    assert [(r["partition"], r["offset"]) for r in got] == sorted(rows)
    assert [r["position"] for r in got] == list(range(len(rows)))


def test_neighbour_matches_lag_across_chunks(spark):
    base = dt.datetime(2026, 1, 1)
    rows = []
    for key in ["a", "b"]:
        t = base
        for i in range(200):
            t = t + dt.timedelta(seconds=random.Random(i).choice([1, 7, 3600, 30000]))
            rows.append((key, t, float(i)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    prev = with_neighbour(df, ["k"], "ts", "v", "prev", chunk_seconds=3600).collect()
    nxt = with_neighbour(df, ["k"], "ts", "v", "next", direction="next",
                         chunk_seconds=3600).collect()
    for got, step in [(prev, -1), (nxt, 1)]:
        by_key = {}
        for r in rows:
            by_key.setdefault(r[0], []).append(r)
        want = {}
        for key, rs in by_key.items():
            rs.sort(key=lambda r: r[1])
            for i, r in enumerate(rs):
                j = i + step
                want[(key, r[1])] = rs[j][2] if 0 <= j < len(rs) else None
        col = "prev" if step == -1 else "next"
        assert {(r["k"], r["ts"]): r[col] for r in got} == want


def test_top_n_ranks(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    out = top_n(df, 5, [F.col("id").desc()]).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in out] == [(1, 99), (2, 98), (3, 97), (4, 96), (5, 95)]
