"""Ranked search against scoring every document for every query."""

import math
import random
from collections import Counter

import pytest

from streamward.llm import ranked_search
from streamward.llm.ranked_search import search, terms


def brute_force(docs, queries, k):
    bags = [(d, Counter(found), len(found)) for d, t in docs if (found := terms(t))]
    n_docs, n_terms = len(bags), sum(n for _, _, n in bags)
    held = Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for q, text in {(q, t) for q, t in queries if t is not None}:
        scored = []
        for d, bag, n in bags:
            m, score = 25 + 75 * n * n_docs // n_terms, 0
            for t in terms(text):
                if t in bag:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
            if score > 0:
                scored.append((-score, math.inf if d is None else d))
        out += [(q, rank, None if d == math.inf else d, -score) for rank, (score, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def made_up():
    """Texts with few common and many rare words, ties, repeats and nulls."""
    random.seed(11)
    word = lambda: f"w{int(random.paretovariate(0.4)) % 500}"
    docs = [(i, " ".join(word() for _ in range(random.randint(1, 60)))) for i in range(3000)]
    docs += [(7, docs[7][1]), (3001, None), (None, "w1 w2 w3 w499"), (3002, " .,"), (3003, "É é W1-w2 " * 3000), (3004, docs[9][1])]
    queries = [(i, " ".join(word() for _ in range(random.randint(1, 30)))) for i in range(40)]
    queries += [(3, queries[3][1]), (3, "w7 É"), (50, None), (51, "?"), (52, "notfound"), (None, "w2 w2 W2")]
    return docs, queries


@pytest.mark.parametrize("k, block, shard_terms, at_once", [(10, 2048, 8_000_000, 1000), (3, 64, 5000, 20)])
def test_best_documents(spark, k, block, shard_terms, at_once):
    how = {"k": k, "block": block, "shard_terms": shard_terms, "at_once": at_once}
    docs, queries = made_up()
    # The extra column has the name of one that the search makes.
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, shard string").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, search(table, asked, **how).collect()), key=str) == brute_force(docs, queries, k)
    assert search(table.limit(0), asked, **how).count() == 0 == search(table, asked.limit(0), **how).count()


def test_index_of_all_terms(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "B c"), (3, None)], "doc_id long, text string").coalesce(1)
    rows = ranked_search.build_index(docs).orderBy("term").select("term", "n_docs", "n_terms").collect()
    assert [tuple(r) for r in rows] == [(None, 2, 5), ("a", 1, 0), ("b", 2, 0), ("c", 1, 0)]
