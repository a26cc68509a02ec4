"""Duplicate removal against brute force over small made-up texts."""

import random
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from streamward.llm import exact_dedup, line_dedup, simhash, substring_dedup
from streamward.llm.components import component_ids

SCHEMA = "doc_id long, text string, digest string, code string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(d, t, "x", None) for d, t in rows], SCHEMA).repartition(3)


def passages(seed=3):
    random.seed(seed)
    noise = lambda n: "".join(random.choices("abcdé \n", k=n))
    shared = [noise(n) for n in (99, 100, 101, 150, 400, 1200)]
    rows = [(i, noise(random.randint(0, 120)) + "".join(
        random.choice(shared) + noise(random.randint(0, 60)) for _ in range(random.randint(0, 3))))
        for i in range(80)]
    return [*rows, (80, None), (81, ""), (82, "a" * 500), (83, "ab" * 300), (84, rows[5][1]), (85, "x" + "a" * 300)]


@pytest.mark.parametrize("shard_pieces", [substring_dedup.CHUNK_PIECES, 1])
def test_repeated_substrings(spark, shard_pieces):
    rows, seen, want = passages(), set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        runs = sum(bool(run) for run in bytes(gone).split(b"\0"))
        want[doc] = len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g)
    got = substring_dedup.drop_repeated_substrings(frame(spark, rows), shard_pieces=shard_pieces).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_repeated_substrings_without_id(spark):
    rows = [(1, "a long made up text " * 9), (None, "a long made up text " * 9), (None, "another text"), (None, None)]
    got = substring_dedup.drop_repeated_substrings(frame(spark, rows)).collect()
    first = len(bytes(next(r.kept for r in got if r.doc_id == 1)))
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in got) == [(0, 0, 0), (0, 12, 12), (0, 180, 0), (1, 180, first)]


def without_repeated_sentences(rows, least):
    """Plain search for rows of repeated sentences; also counts the removed ones."""
    first, texts = {}, []
    for doc, text in rows:
        cut, at = [], 0
        for unit in re.findall(r"[^.\n]+[.\n]*\s*", text or ""):
            key = " ".join(unit.lower().split())
            first[key] = min(first.get(key, (doc, at)), (doc, at))
            cut.append((unit, key, (doc, at)))
            at += len(unit)
        texts.append((doc, cut))
    want = {}
    for doc, cut in texts:
        kept, n = "", 0
        for again, row in groupby(cut, lambda u: first[u[1]] != u[2]):
            row = [*row]
            gone = again and sum(len(key.split()) for _, key, _ in row) >= least
            kept, n = kept + ("" if gone else "".join(u for u, _, _ in row)), n + gone * len(row)
        want[doc] = kept, n
    return want


def test_repeated_passages(spark):
    random.seed(8)
    sentence = lambda: " ".join(random.choices(("aa", "Bb", "cc"), k=random.randint(1, 9))) + random.choice((". ", ".\n", "\n\n"))
    passage = "".join(f"This made up sentence stands in many texts as number {i}. " for i in range(5))
    rows = [(i, "".join(sentence() for _ in range(random.randint(0, 12))) + "starts inside a line. " + passage * (i % 3)
             + "".join(sentence() for _ in range(random.randint(0, 9)))) for i in range(120)]
    rows += [(120, None), (121, ""), (122, rows[3][1]), (123, rows[4][1].upper())]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_passages(frame(spark, rows)).collect()}
    assert {d: (r.text, r.n_removed) for d, r in got.items()} == without_repeated_sentences(rows, line_dedup.MIN_WORDS)
    for doc, row in got.items():
        for u in row.removed:
            stays = rows[u.first_doc_id][1][u.first_start:]
            assert stays.lower().split()[:u.words] == rows[doc][1][u.start:u.end].lower().split()


def test_repeated_passages_of_odd_rows(spark):
    text = "今日は天気がいいので散歩に行きます。明日も行きます。"
    rows = [(1, text), (2, f"短い。{text}新しい行"), (3, "Menu"), (4, "Menu"), (5, text), (5, f"own words. {text}"), (None, f"{text}end")]
    got = line_dedup.drop_repeated_passages(frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == [
        ("1", text), ("2", "短い。新しい行"), ("3", "Menu"), ("4", "Menu"), ("5", ""), ("5", "own words. "), ("None", "end")]
    assert line_dedup.drop_repeated_passages(frame(spark, rows).limit(0)).count() == 0


def test_hot_keys_are_split(spark):
    """A line and a text that most documents share are joined in several tasks."""
    line = "A made up sentence that very many documents share, with more than twenty words in it, so that it counts as a long passage."
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"CASE WHEN id % 10 < 8 THEN '{line}' ELSE uuid() END AS text")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.files.maxPartitionBytes": "64k", "spark.sql.files.openCostInBytes": "16k"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        verdicts = exact_dedup.judge_once(docs)
        assert verdicts.where("kept").count() == 6_001
        rows = verdicts.select("doc_id", "keep_id")
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_dropping_copies_keeps_one_of_repeated_rows(spark):
    rows = [(1, "same text of a few words"), (1, "same text of a few words"), (2, "another one"), (None, "no id"), (None, "no id")]
    left = exact_dedup.drop_duplicates(frame(spark, rows), exact_dedup.new_index(spark)).select("doc_id", "text").collect()
    assert sorted(map(str, left)) == sorted(map(str, simhash.drop_near_duplicates(frame(spark, rows), 3, 2).select("doc_id", "text").collect()))
    assert len(left) == 3


def test_exact_duplicates_and_later_batches(spark):
    index = exact_dedup.new_index(spark)
    rows = [(1, "Same Text"), (7, "same text"), (3, "É"), (4, "é"), (5, None), (6, "")]
    first = {r.doc_id: r for r in exact_dedup.judge(frame(spark, rows), index).collect()}
    assert {d: (r.keep_id, r.group_size, r.kept) for d, r in first.items()} == {
        1: (7, 2, False), 7: (7, 2, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True)}
    kept = exact_dedup.drop_duplicates(frame(spark, [(9, "SAME text"), (10, "new")]), index)
    assert [r.doc_id for r in kept.collect()] == [10] and kept.columns == ["doc_id", "text", "digest", "code"]
    assert index.rows().count() == 5


def test_first_batch_is_compared_with_the_index(spark, capsys):
    index = exact_dedup.new_index(spark)
    new = index.missing(spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text_sha256 string"))
    new.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "LeftAnti" in plan
    assert [tuple(r) for r in new.collect()] == [("a", 2, 2)] and index.rows().count() == 0


def test_exact_duplicates_match_sql(spark, sf0001):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = exact_dedup.judge(docs, exact_dedup.new_index(spark)).collect()
    assert sorted(map(tuple, got)) == sorted(con.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_close_fingerprints(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    flips = lambda: np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)
    codes = np.unique(rng.integers(0, 2**63, 40, dtype=np.uint64)[rng.integers(0, 40, 900)] ^ flips() ^ flips() ^ flips())
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= max_bits
    reach = near.copy()
    while (further := reach @ near).sum() > reach.sum():
        reach = further
    want = {i: int(row.argmax()) for i, row in enumerate(reach) if row.argmax() != i}
    prints = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes.view(np.int64))], "node long, code long")
    got = component_ids(simhash.link_fingerprints(prints, max_bits)).collect()
    assert {r.id: r.component_id for r in got} == want


def test_near_duplicates_of_odd_texts(spark):
    long = " ".join(f"word{i}" for i in range(900))
    rows = [(4, long), (9, long + " end"), (5, None), (6, " \n"), (7, "two words"), (8, "TWO\twords")]
    groups = defaultdict(set)
    for r in simhash.near_duplicates(frame(spark, rows), 3, 2).collect():
        groups[r.component_id].add(r.doc_id)
    assert {5: {5, 6}, 7: {7, 8}}.items() <= dict(groups).items()
    assert simhash.near_duplicates(frame(spark, rows).limit(0), 3, 2).count() == 0
