"""Periodic runs against brute force over small made-up texts."""

import random

import pytest

from streamward.llm.periodic_runs import periodic_runs


def brute_force(words: list[str], least: int) -> tuple[list, str]:
    """Every run by trying all periods at all places, and the words outside their repeats."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, 2 * q):
                found.setdefault((start, end - start), q)
            start = max(end - q, start) + 1
    gone = {i for (s, length), q in found.items() for i in range(s + q, s + length)}
    return sorted((s, length, q) for (s, length), q in found.items()), " ".join(w for i, w in enumerate(words) if i not in gone)


def texts() -> list[str | None]:
    random.seed(5)
    rows = [None, "", " \n\t", "one", "a " * 12, "a " * 11, "x " + "a b c " * 4, "a b " * 300 + "c", "é\x1c é\x1c\r\n" * 9]
    for _ in range(400):
        words = []
        while len(words) < random.choice((5, 30, 120)):
            unit = random.choices("abc", k=random.randint(1, 8))
            words += (unit * 9)[:random.randint(1, 9 * len(unit))]
        rows.append("  ".join(words))
    return rows


@pytest.mark.parametrize("least", [12, 5])
def test_periodic_runs(spark, least):
    # The extra column has the name of one of the results.
    rows = [(i, t, "x") for i, t in enumerate(texts())] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = docs.select("text", periodic_runs(docs["text"], least).alias("r")).collect()
    assert len(got) == len(rows)
    for row in got:
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs, left = brute_force(words, least)
        assert ([tuple(run) for run in row.r.runs], row.r.n_words, row.r.collapsed) == (runs, len(words), left)
    assert docs.limit(0).select(periodic_runs(docs["text"])).count() == 0
