"""Byte-level BPE encoding and decoding with a given table of merge ranks.

Texts are split into pre-tokens by a pattern; each pre-token starts as single
bytes, and the adjacent pair with the lowest rank is merged until no pair has a
rank. All new pre-tokens of a batch are merged together: they stand in one linked
list, and their pairs wait in a rank queue with one bucket of positions per rank
and a two-level bitmap of the ranks in use, whose lowest set bit gives the next
rank at once. All positions of a rank merge in one step; entries whose pair has
changed since are skipped. Merging a pair only creates pairs of higher rank in a
trained table, so the steps equal those of each pre-token on its own. The work per
merge does not depend on the length of a pre-token, which matters for long runs
of one character class.

Ids are packed as little-endian unsigned 32-bit integers. A null or empty text
gives no ids. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits at contractions, letters, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose pre-tokens are merged together, and pre-tokens a worker remembers between batches.
BATCH_CHARS, REMEMBERED = 4_000_000, 250_000
BITS = 256


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class RankQueue:
    """Arrays of positions by rank; gives the lowest rank first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * BITS
        self.used = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]) if len(ranks) else ranks
        ends = [*starts[1:].tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), ends):
            if rank not in self.buckets:
                self.buckets[rank] = []
                self.words[rank // BITS] |= 1 << rank % BITS
                self.used |= 1 << rank // BITS
            self.buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        word = (self.used & -self.used).bit_length() - 1
        bits = self.words[word]
        rank = word * BITS + (bits & -bits).bit_length() - 1
        self.words[word] = bits & bits - 1
        if not self.words[word]:
            self.used &= self.used - 1
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


class Merger:
    """Encodes many pre-tokens at once."""

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values(), default=0) >= BITS * BITS:
            raise ValueError(f"ranks of {BITS * BITS} and more are not supported")
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], r) for t, r in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.merged = np.array(pairs, dtype=np.int64).reshape(-1, 2).T.copy()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or -1; token -1 has no pair."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (right >= 0), self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each piece has."""
        size = np.array([len(p) + 1 for p in pieces], dtype=np.int64)
        token = np.r_[-1, self.of_byte[np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)]]
        token[np.cumsum(size)] = -1
        n = len(token)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        pair = np.r_[self.rank_of(token[:-1], token[1:]), -1]
        queue, ranked = RankQueue(), np.flatnonzero(pair >= 0)
        queue.push(pair[ranked], ranked)
        while queue.used:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            gone = after[at]
            if len(at) > 1 and (chained := gone[:-1] == at[1:]).any():
                # Of pairs that overlap in a row, every other one merges, from the left.
                place = np.arange(len(at))
                start = np.maximum.accumulate(np.where(np.r_[True, ~chained], place, 0))
                again = (place - start) % 2 == 0
                at, gone = at[again], gone[again]
            token[at], token[gone], pair[gone] = rank, -2, -1
            after[at] = end = after[gone]
            before[end] = at
            changed = np.concatenate((before[at], at))
            pair[changed] = new = self.rank_of(token[changed], token[after[changed]])
            queue.push(new[new >= 0], changed[new >= 0])
        piece = np.repeat(np.arange(len(pieces)), size)
        left = token[1:] >= 0
        return token[1:][left], np.bincount(piece[left], minlength=len(pieces))


class Numbering(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the pre-tokens it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.merger, self.split = Merger(ranks), regex.compile(pattern).findall
        self.forget()

    def forget(self) -> None:
        self.number, self.ids = Numbering(), np.empty(0, np.uint32)
        self.start, self.size = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self) -> None:
        """Merge the pre-tokens that have a number but no ids yet."""
        new = [w.encode() for w in islice(self.number, len(self.size), None)]
        whole = np.array([self.merger.ranks.get(w, -1) for w in new], dtype=np.int64)
        ids, size = self.merger.merge([b"" if r >= 0 else w for w, r in zip(new, whole.tolist())])
        start = np.cumsum(size) - size
        ids = np.insert(ids, start[whole >= 0], whole[whole >= 0])
        size[whole >= 0] = 1
        self.start = np.r_[self.start, len(self.ids) + np.cumsum(size) - size]
        self.size, self.ids = np.r_[self.size, size], np.r_[self.ids, ids.astype(np.uint32)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if len(self.number) > REMEMBERED:
            self.forget()
        split = [np.fromiter(map(self.number.__getitem__, self.split(t)), np.int32) for t in texts]
        if len(self.number) > len(self.size):
            self.learn()
        for words in split:
            size = self.size[words]
            skip = np.repeat(self.start[words] - (np.cumsum(size) - size), size)
            yield self.ids[skip + np.arange(len(skip))]


@lru_cache(maxsize=1)
def encoder_of(ranks: bytes, pattern: str) -> Encoder:
    """One encoder for all tasks of a worker process."""
    return Encoder(parse_ranks(ranks), pattern)


def in_slices(texts: pa.Array, chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters; null becomes empty."""
    held, size = [], 0
    for t in texts:
        held.append(t.as_py() or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def encoded(ranks: bytes, text: Column, pattern: str = SPLIT_PATTERN) -> Column:
    """The packed ids of a text, given the lines of a rank file."""

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(ranks, pattern)
        for texts in batches:
            for part in in_slices(texts):
                yield pa.array([ids.astype("<u4").tobytes() for ids in encoder.encode(part)], pa.binary())

    return encode(text)


def decoded(ranks: bytes, ids: Column) -> Column:
    """The bytes that packed ids stand for."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {i: token for token, i in parse_ranks(ranks).items()}
        for packed in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, np.frombuffer(p.as_py() or b"", "<u4").tolist()))
                            for p in packed], pa.binary())

    return decode(ids)


def encoded_and_decoded(ranks: bytes, text: Column, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of the packed ids and the bytes decoded from them, made by one worker per task."""

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(ranks, pattern)
        tokens = {i: token for token, i in encoder.merger.ranks.items()}
        for texts in batches:
            for part in in_slices(texts):
                packed = [ids.astype("<u4").tobytes() for ids in encoder.encode(part)]
                back = [b"".join(map(tokens.__getitem__, np.frombuffer(p, "<u4").tolist())) for p in packed]
                yield pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(back, pa.binary())],
                                                 names=["ids", "decoded"])

    return both(text)
