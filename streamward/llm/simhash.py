"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits; bit k is set when over half of the hashes of the
text's word shingles have it set. Documents link when their fingerprints differ
in few bits, and groups are the connected components of these links.

Links between distinct fingerprints are found without comparing all of them:
cut into eight bytes, two fingerprints that differ in d bits agree in at least
8 - d bytes, so each fingerprint is dealt once per choice of those bytes to the
group that shares them. For d = 2 such a group shares 48 bits and so holds
65,536 distinct fingerprints at most, however large the corpus. Inside a group the
fingerprints are sorted by Gray rank, which puts similar ones side by side, and
runs of them are factored into a tree whose nodes keep the bits their members
share. Two nodes are opened only while their shared bits differ in at most d places.

A null text counts as empty; texts without words have fingerprint zero and link
like others. Equal texts always share a group. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.llm.components import component_ids
from streamward.llm.texts import keep_ids, without_repeated_rows
from streamward.session import stage

#: Nodes joined into one parent, and node pairs opened at once.
FANOUT, PAIRS_AT_ONCE = 8, 20_000
#: Rows that a task compares at once; groups are never split over two such chunks.
CHUNK_ROWS = 200_000
SEED = 42


def fingerprint_of(text: str, shingle: int) -> int:
    """The unsigned fingerprint of one text; words are split at ASCII white space."""
    words = text.encode().lower().split()
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)] * bool(words)
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint as a signed long."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(t.as_py() or "", shingle) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return prints(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the sequence where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _expand(first: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray):
    """All pairs of a child of a[i] and a child of b[i], each unordered pair once."""
    count = size[a] * size[b]
    pair = np.repeat(np.arange(len(a)), count)
    k = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    left, right = first[a][pair] + k // size[b][pair], first[b][pair] + k % size[b][pair]
    once = left <= right
    return left[once], right[once]


def close_pairs(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Index pairs of codes of the same group that differ in at most ``max_bits`` bits.

    ``groups`` is sorted, and codes are in Gray order within each group.
    """
    shared, mask, owner = codes, np.full(len(codes), ~np.uint64(0)), groups
    levels = []
    while True:
        levels.append((shared, mask))
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        if len(starts) == len(owner):
            break
        place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
        first = np.flatnonzero(place % FANOUT == 0)
        size = np.diff(np.r_[first, len(owner)])
        head = np.repeat(shared[first], size)
        mask = np.bitwise_and.reduceat(mask & ~(shared ^ head), first)
        shared, owner = shared[first] & mask, owner[first]
        levels[-1] += (first, size)

    def search(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple]:
        shared, mask = levels[level][:2]
        differ = np.bitwise_count((shared[a] ^ shared[b]) & mask[a] & mask[b])
        a, b = a[differ <= max_bits], b[differ <= max_bits]
        if level == 0:
            yield a[a != b], b[a != b]
            return
        for i in range(0, len(a), PAIRS_AT_ONCE):
            part = slice(i, i + PAIRS_AT_ONCE)
            yield from search(level - 1, *_expand(*levels[level - 1][2:], a[part], b[part]))

    roots = np.arange(len(owner))
    yield from search(len(levels) - 1, roots, roots)


def _stars(n: int, pairs: Iterator[tuple]) -> np.ndarray:
    """For each of n items the smallest item that the pairs connect it to."""
    low = np.arange(n)
    for a, b in pairs:
        while (low[a] != low[b]).any():
            np.minimum.at(low, np.maximum(low[a], low[b]), np.minimum(low[a], low[b]))
            while (low[low] != low).any():
                low = low[low]
    return low


def _links_in_groups(max_bits: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[np.ndarray]) -> pa.RecordBatch:
            choice, key, code, node = np.concatenate(parts, axis=1)
            new = np.r_[True, (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])]
            group = np.cumsum(new) - 1
            many = np.bincount(group)[group] > 1
            group, code, node = group[many], code[many].view(np.uint64), node[many]
            order = np.lexsort((gray_rank(code), group))
            group, code, node = group[order], code[order], node[order]
            low = _stars(len(code), close_pairs(code, group, max_bits)) if len(code) else group
            tied = low != np.arange(len(low))
            return pa.RecordBatch.from_arrays(
                [pa.array(node[tied]), pa.array(node[low[tied]])], names=["a", "b"])

        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if not rows.shape[1]:
                continue
            if sum(h.shape[1] for h in held) >= CHUNK_ROWS:
                new_group = (rows[:2] != held[-1][:2, -1:]).any(axis=0)
                end = int(new_group.argmax()) if new_group.any() else rows.shape[1]
                held.append(rows[:, :end])
                rows = rows[:, end:]
                if rows.shape[1]:
                    yield found(held)
                    held = []
            held.append(rows)
        if held:
            yield found(held)

    return links


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of nodes that connect all (node, code) rows whose codes differ in few bits.

    Codes must be distinct. The pairs span each set of connected codes within a
    group instead of listing all its links.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    masks = [reduce(or_, (0xFF << 8 * i for i in kept)) for kept in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = prints.select("node", "code", F.posexplode(F.array(
        *(F.col("code").bitwiseAND(F.lit(m)) for m in signed))).alias("choice", "key"))
    return (dealt.select("choice", "key", "code", "node").repartition("choice", "key")
            .sortWithinPartitions("choice", "key")
            .mapInArrow(_links_in_groups(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (hex), component_id (smallest id of its group)."""
    prints = stage(docs.select(F.col(id_col).alias("doc_id"),
                               fingerprint(docs[text_col], shingle).alias("code")), "fingerprints")
    distinct = stage(prints.groupBy("code").agg(F.min("doc_id").alias("node")), "codes")
    joined = component_ids(link_fingerprints(distinct.where("node IS NOT NULL"), max_bits))
    groups = distinct.join(joined, F.col("node") == F.col("id"), "left").select(
        "code", F.coalesce("component_id", "node").alias("component_id"))
    return prints.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    docs = without_repeated_rows(docs)
    found = near_duplicates(docs, shingle, max_bits)
    return keep_ids(docs, found.where("doc_id <=> component_id").select("doc_id"))
