"""Find the documents that answer each query best, by a lexical score.

Documents are indexed in shards. A shard lists, for every term, the documents that hold it, in blocks of
``block`` neighbouring documents. Each block is compressed by itself and states the most uses of the term
in one document and the shortest document, which bound what the term can add to a score there.

A shard answers a query by Block-Max MaxScore. Terms whose bounds together cannot lift a document into the best k are not essential:
documents that hold only those are never looked at. Documents with an essential term are dropped as soon as
the bounds of their block show that the other terms cannot lift them far enough, and a block of such a term
is decompressed only if a document is left in it. The best k of each shard are then merged.

The score of a document is the sum over the query's terms, repeats included, of w * (10^9 * tf div (1000 * tf + 8 * m)).
w is floor(1000 * ln((2 * N + 2) / (2 * df + 1))), and m = 25 + 75 * n * N div L grows with the length n of the
document; N documents hold L terms. All of it is computed over all documents that have terms, in integers.

Queries are answered ``at_once`` at a time, so that what is sent to the tasks stays bounded. A null text has
no terms; a query without terms finds nothing. Repeated documents are found each; documents without an id come last among equal scores.
Repeated queries are answered once; queries that share an id but not a text are answered each. Other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamward.session import stage

#: Terms are lower-case ASCII letters, digits and everything beyond ASCII; the rest separates them.
AS_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
BLOCK = 2_048
#: Documents and terms that a shard takes; one document may be longer.
SHARD_DOCS, SHARD_TERMS = 32_768, 8_000_000
QUERIES_AT_ONCE = 1_000
NO_ID = np.iinfo(np.int64).max
INDEX = ("shard long, term string, n_docs long, n_terms long, "
         "blocks array<struct<block:int,most:long,shortest:long,postings:binary>>")


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode().translate(AS_TERMS).split()


class _Numbering(dict):
    def __missing__(self, term: bytes) -> int:
        self[term] = len(self)
        return self[term]


def _pack(*columns: np.ndarray) -> bytes:
    return zlib.compress(np.concatenate([c.astype("<i8").view(np.uint8).reshape(-1, 8).T.ravel() for c in columns]).tobytes(), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _index_shards(wanted: list[bytes] | None, block: int, shard_terms: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        shard = TaskContext.get().partitionId() << 32

        def shard_rows() -> pa.RecordBatch:
            lengths = np.array([n for _, n, _ in held], dtype=np.int64)
            found = np.concatenate([numbers for _, _, numbers in held])
            doc = np.repeat(np.arange(len(held)), [len(numbers) for _, _, numbers in held])
            key, uses = np.unique(found.astype(np.int64) * SHARD_DOCS + doc, return_counts=True)
            term, doc = key // SHARD_DOCS, key % SHARD_DOCS
            # A block starts with each new term and each new range of documents.
            starts = np.flatnonzero(np.diff(term * SHARD_DOCS + doc // block, prepend=-1))
            ends = np.r_[starts[1:], len(key)]
            most = np.maximum.reduceat(uses, starts) if len(starts) else starts
            shortest = np.minimum.reduceat(lengths[doc], starts) if len(starts) else starts
            blocks = pa.StructArray.from_arrays(
                [pa.array((doc[starts] // block).astype(np.int32)), pa.array(most), pa.array(shortest),
                 pa.array([_pack(doc[a:b], uses[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                names=["block", "most", "shortest", "postings"])
            first = np.flatnonzero(np.diff(term[starts], prepend=-1))
            last = np.r_[first[1:], len(starts)]
            n_docs = np.r_[ends[last - 1]] - starts[first]
            names = [*number]
            # The row without a term holds the ids and lengths of the shard's documents.
            ids = np.array([d for d, _, _ in held], dtype=np.int64)
            whole = pa.array([[{"block": 0, "most": 0, "shortest": 0, "postings": _pack(ids, lengths)}]], blocks_type)
            listed = pa.ListArray.from_arrays(pa.array(np.r_[first, len(starts)].astype(np.int32)), blocks).cast(blocks_type)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first) + 1, shard)), pa.array([None, *(names[t].decode() for t in term[starts[first]])], pa.string()),
                 pa.array(np.r_[len(held), n_docs]), pa.array(np.r_[lengths.sum(), np.zeros(len(first), np.int64)]),
                 pa.concat_arrays([whole, listed])], names=["shard", "term", "n_docs", "n_terms", "blocks"])

        blocks_type = pa.list_(pa.struct([("block", pa.int32()), ("most", pa.int64()), ("shortest", pa.int64()), ("postings", pa.binary())]))
        asked = None if wanted is None else {t: k for k, t in enumerate(wanted)}
        number = _Numbering() if asked is None else asked
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = terms(text.as_py())
                if not found:
                    continue
                if len(held) == SHARD_DOCS or held and size + len(found) > shard_terms:
                    yield shard_rows()
                    shard, held, size = shard + 1, [], 0
                    number = _Numbering() if asked is None else asked
                numbers = [number[t] for t in found] if asked is None else [number[t] for t in found if t in number]
                held.append((NO_ID if doc_id is None else doc_id, len(found), np.array(numbers, dtype=np.int32)))
                size += len(found)
        if held:
            yield shard_rows()

    return index


def build_index(docs: DataFrame, wanted: list[bytes] | None = None, id_col: str = "doc_id", block: int = BLOCK,
                shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The index of (id, text) rows, one row per shard and term, written to the shared folder.

    With ``wanted``, only those terms are listed; lengths still count all terms.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), "text")
    return stage(texts.mapInArrow(_index_shards(wanted, block, shard_terms), INDEX), "index")


class _Shard:
    """The listed terms of one shard, decompressed as far as they are needed."""

    def __init__(self, rows: pd.DataFrame, n_docs: int, n_terms: int, block: int):
        named = rows["term"].notna()
        self.ids, lengths = _unpack(rows["blocks"][~named].iloc[0][0]["postings"], 2)
        self.weakness = 25 + 75 * lengths * n_docs // n_terms
        self.blocks, self.bounds, self.read, self.block = {}, {}, {}, block
        n_blocks = -(-len(self.ids) // block)
        for term, blocks in zip(rows["term"][named], rows["blocks"][named]):
            self.blocks[term] = {b["block"]: b["postings"] for b in blocks}
            self.bounds[term] = bound = np.zeros(n_blocks, np.int64)
            for b in blocks:
                bound[b["block"]] = self.part(b["most"], 25 + 75 * b["shortest"] * n_docs // n_terms)

    @staticmethod
    def part(uses, weakness):
        """What a use of a term adds for each unit of its weight."""
        return 1_000_000_000 * uses // (1_000 * uses + 8 * weakness)

    def scores(self, term: str, block: int) -> np.ndarray:
        """The part of each document of a block, zero where the term is missing."""
        if (term, block) not in self.read:
            out = np.zeros(self.block, np.int64)
            if block in self.blocks[term]:
                doc, uses = _unpack(self.blocks[term][block], 2)
                out[doc - block * self.block] = self.part(uses, self.weakness[doc])
            self.read[term, block] = out.astype(np.int32)
        return self.read[term, block]

    def best(self, query: dict[str, int], k: int) -> list[tuple[int, int]]:
        """(score, negated id) of the k best documents; ``query`` has the weight of each term."""
        weights = sorted(((w * int(self.bounds[t].max()), w, t) for t, w in query.items() if t in self.blocks and w > 0))
        if not weights:
            return []
        bounds = np.stack([w * self.bounds[t] for _, w, t in weights])
        # below[i] bounds what the terms up to i can add anywhere, and ahead[i] in each block.
        below, ahead = np.cumsum([most for most, _, _ in weights]), np.cumsum(bounds, axis=0)
        heap: list[tuple[int, int]] = []
        for block in np.argsort(-ahead[-1], kind="stable").tolist():
            least = heap[0][0] if len(heap) == k else 1
            if ahead[-1, block] < least:
                break
            essential = int(np.searchsorted(below, least))
            total = np.zeros(self.block, np.int64)
            for _, w, t in weights[essential:]:
                total += w * self.scores(t, block).astype(np.int64)
            left = np.flatnonzero(total)
            for i in range(essential - 1, -1, -1):
                left = left[total[left] + ahead[i, block] >= least]
                if not len(left):
                    break
                if bounds[i, block]:
                    total[left] += weights[i][1] * self.scores(weights[i][2], block)[left].astype(np.int64)
            left = left[total[left] >= least]
            if len(left) > k:
                left = left[total[left] >= np.partition(total[left], -k)[-k]]
            for place in left.tolist():
                found = int(total[place]), -int(self.ids[block * self.block + place])
                if len(heap) < k:
                    heapq.heappush(heap, found)
                elif found > heap[0]:
                    heapq.heapreplace(heap, found)
        return heap


def _search(queries: list[tuple[int, dict[str, int]]], n_docs: int, n_terms: int, k: int, block: int):
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        shard = _Shard(rows, n_docs, n_terms, block)
        found = [(number, -doc, score) for number, query in queries for score, doc in shard.best(query, k)]
        return pd.DataFrame(found, columns=["number", "doc_id", "score"], dtype="int64")

    return answer


def _answer(docs: DataFrame, queries: list[tuple[int, Counter]], k: int, block: int, shard_terms: int) -> DataFrame:
    index = build_index(docs, sorted({t for _, query in queries for t in query}), block=block, shard_terms=shard_terms)
    size = index.where("term IS NULL").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = size[0] or 0, size[1] or 1
    held = dict(map(tuple, index.where("term IS NOT NULL").groupBy("term").agg(F.sum("n_docs")).collect()))
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in held.items()}
    weighted = [(number, {name: uses * weight[name] for t, uses in query.items() if (name := t.decode()) in weight})
                for number, query in queries]
    return index.groupBy("shard").applyInPandas(_search(weighted, n_docs, n_terms, k, block), "number long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, query_id: str = "item_id", id_col: str = "doc_id",
           block: int = BLOCK, shard_terms: int = SHARD_TERMS, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """(query id, rank, doc_id, score) of the k best documents for each (query id, text) row.

    Equal scores are ranked by ascending id. A query may have fewer results, as scores are above 0.
    """
    numbered = stage(queries.select(F.col(query_id).alias("query_id"), "text").where("text IS NOT NULL").distinct()
                     .withColumn("number", F.monotonically_increasing_id()), "queries")
    blocks = max(-(-numbered.count() // at_once), 1)
    found = []
    for turn in range(blocks):
        part = numbered.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == turn).select("number", "text").collect()
        found.append(_answer(docs.withColumnRenamed(id_col, "doc_id"), [(r.number, Counter(terms(r.text))) for r in part], k,
                             block, shard_terms))
    best = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(numbered.drop("text"), "number").select(
        F.col("query_id").alias(query_id), "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
