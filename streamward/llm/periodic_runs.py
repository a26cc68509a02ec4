"""Find stretches of text that repeat the same few words over and over, and collapse them.

A *run* is a stretch of words with smallest period q (words q apart are identical) that
is at least ``min_length`` words and two periods long and that no neighbouring word extends.

Take the two places where a run's words start and start again: they share all words up to
the run's end and differ in the words before and behind, so they are a maximal pair. The pairs come
from the tree of common prefixes over a text's suffixes, built bottom-up: a node joins the
places whose suffixes share so many words. Each node keeps its places in text order, where neighbours after the same
left word form one class list. A maximal pair can only lie at a seam between two class lists, and
it is a run exactly when its distance is no longer than what both places share. So nothing has to be extended word by word.

Only documents that hold some words twice get a tree; a document is worked on alone, in
memory in proportion to its length. Words are split at ASCII white space and compared as they are.
A null text has no words. Every row is judged by itself, so repeated ids do not matter; an empty table gives an empty
result, and all columns of the input stay.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ODD = np.uint64(0x9E3779B97F4A7C15)
#: Words that are looked at together when searching for documents that repeat any.
WORDS_AT_ONCE = 1_000_000
RUNS = "runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string"


def _ordered_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the one before it."""
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    levels, width = [rank], 1
    while rank.max() < n:
        behind = np.zeros(n, np.int64)
        behind[:max(n - width, 0)] = rank[width:]
        rank = np.unique(rank * (n + 1) + behind, return_inverse=True)[1] + 1
        levels.append(rank.astype(np.int32))
        width *= 2
    order = np.argsort(rank)
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for level in reversed(range(len(levels))):
        inside = np.maximum(left, right) + (1 << level) <= n
        same = inside & (levels[level][np.minimum(left, n - 1)] == levels[level][np.minimum(right, n - 1)])
        step = same.astype(np.int64) << level
        shared[1:] += step
        left, right = left + step, right + step
    return order, shared


def find_runs(words: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of word numbers, by start and period."""
    order, shared = _ordered_suffixes(words)
    least = (min_length + 1) // 2
    seams = np.flatnonzero(shared >= least)
    seams = seams[np.argsort(-shared[seams], kind="stable")]
    before = [-1, *words.tolist()]  # before[i] is the word left of place i
    places = [[place] for place in order.tolist()]
    first, last = list(range(len(order))), list(range(len(order)))  # the other end of a node's range, at its ends
    found: dict[tuple[int, int], int] = {}
    for seam, depth in zip(seams.tolist(), shared[seams].tolist()):
        low, high = first[seam - 1], last[seam]
        large, small = places[low], places[seam]
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            at = bisect_left(large, place)
            for other in large[max(at - 1, 0):at + 1]:
                i, j = (place, other) if place < other else (other, place)
                if j - i <= depth and j - i + depth >= min_length and before[i] != before[j]:
                    run = i, depth + j - i
                    found[run] = min(found.get(run, j - i), j - i)
        for place in small:
            insort(large, place)
        places[low], places[seam] = large, []
        last[low], first[high] = high, low
    return sorted((start, length, period) for (start, length), period in found.items())


def _documents_with_repeats(numbers: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The texts, given one after the other up to ``ends``, that hold some ``width`` words twice."""
    if len(numbers) < width:
        return np.empty(0, np.int64)
    places = np.arange(len(numbers) - width + 1)
    text = np.searchsorted(ends, places, side="right")
    key = text.astype(np.uint64)
    for k in range(width):
        key = (key ^ numbers[k:len(numbers) - width + 1 + k].astype(np.uint64)) * ODD
        key ^= key >> np.uint64(29)
    whole = ends[text] - places >= width
    key, text = key[whole], text[whole]
    order = np.argsort(key)
    key, text = key[order], text[order]
    return np.unique(text[1:][key[1:] == key[:-1]])


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with one period left of each run."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def periodic_runs(text: Column, min_length: int = 12) -> Column:
    """A struct: runs (start, length and period in words), n_words, and the text with one period left of each run."""

    def judged(texts: list[list[bytes]]) -> Iterator[tuple]:
        number: dict[bytes, int] = {}
        flat = np.array([number.setdefault(w, len(number)) for words in texts for w in words], dtype=np.int64)
        ends = np.cumsum([len(words) for words in texts])
        several = {*_documents_with_repeats(flat, ends, (min_length + 1) // 2).tolist()}
        for k, words in enumerate(texts):
            runs = find_runs(flat[ends[k] - len(words):ends[k]], min_length) if k in several else []
            yield runs, len(words), _without_repeats(words, runs).decode()

    @F.arrow_udf(RUNS)
    def scan(batch: pa.Array) -> pa.Array:
        rows, held, size = [], [], 0
        for t in batch:
            held.append((t.as_py() or "").encode().split())
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                rows += judged(held)
                held, size = [], 0
        rows += judged(held)
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.list_(run)), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.string())], names=["runs", "n_words", "collapsed"])

    return scan(text)
