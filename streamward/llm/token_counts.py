"""Token counts from a byte-level BPE tokenizer compiled to finite-state transducers.

Two deterministic machines do the work. The first walks over characters and marks
where pre-tokens start. It has eight states, so a chunk of text is a map from
entry state to exit state; the maps of all chunks compose through a parallel
prefix scan, after which every chunk knows its entry state. The second walks over
the bytes of a pre-token. Each of its transitions carries how many tokens the
encoding gains or loses by that byte, so the count is the sum along the path. The
encoding of a prefix ends in the one token that can follow the encoding of what
stands before it. A state therefore keeps the places where a longer token may have
begun, each with the token before it, and forgets everything earlier; transitions
are compiled when a text first takes them.

Special tokens that occur in a text count as one token each, as the tokenizer's own
library does by default. A null or empty text has no tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from streamward.llm.bpe import REMEMBERED, Numbering, in_slices

#: Classes of characters, seen with what follows them, and states of the splitting machine.
LETTER, NUMBER, SIGN, GLUE, LONE, SPACES, SHORT, LONG, END = range(9)
START, IN_LETTERS, IN_NUMBERS, IN_SIGNS, GLUED, IN_SPACES, ONE_MORE, TWO_MORE = range(8)
CHUNK, SLICE_CHARS = 64, 2_000_000
#: Compiled transitions that a task keeps.
TRANSITIONS = 400_000


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a pre-token starts, by state and class."""
    to, new = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    to[:] = [IN_LETTERS, IN_NUMBERS, IN_SIGNS, GLUED, START, IN_SPACES, ONE_MORE, TWO_MORE, START]
    for state, kind in ((IN_LETTERS, LETTER), (IN_NUMBERS, NUMBER), (IN_SIGNS, SIGN), (IN_SPACES, SPACES)):
        new[state, kind] = False
    new[GLUED, [LETTER, NUMBER, SIGN]] = False
    for state in (IN_SIGNS, GLUED):  # an apostrophe after other signs is one of them
        to[state, [SHORT, LONG]], new[state, [SHORT, LONG]] = IN_SIGNS, False
    to[ONE_MORE], new[ONE_MORE] = START, False
    to[TWO_MORE], new[TWO_MORE] = ONE_MORE, False
    new[:, END] = False
    return to, new


def _classes() -> np.ndarray:
    """LETTER, NUMBER, SPACES or SIGN for each code point."""
    table = np.full(0x110000, SIGN, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACES, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            table[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    return table


class Splitter:
    """Finds the pre-tokens of many texts at once."""

    def __init__(self) -> None:
        to, new = _machine()
        #: By state * 16 + class: the next state * 16, plus 8 * 16 where a pre-token starts.
        self.table, self.steps = _classes(), np.zeros(256, np.uint8)
        self.steps[:128].reshape(8, 16)[:, :9] = to * 16 + new * 128

    def starts(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pre-tokens start; ``ends`` are the places between texts."""
        kind = self.table[codes]
        kind[ends] = END
        after = np.r_[kind[1:], END]
        last = (kind == SPACES) & (after != SPACES) & (after != END)
        pair = np.r_[codes[1:], 0], np.r_[codes[2:], 0, 0]
        kind[last] = np.where(codes[last] == ord(" "), GLUE, LONE)
        quote = (codes == ord("'")) & (kind == SIGN)
        kind[quote & np.isin(pair[0], [*map(ord, "stmd")])] = SHORT
        for a, b in ("re", "ve", "ll"):
            kind[quote & (pair[0] == ord(a)) & (pair[1] == ord(b))] = LONG

        chunks = np.full(-(-len(kind) // CHUNK) * CHUNK, END, np.uint8)
        chunks[:len(kind)] = kind
        chunks = chunks.reshape(-1, CHUNK).T.copy()
        maps = np.repeat(np.arange(0, 128, 16, dtype=np.uint8)[:, None], chunks.shape[1], axis=1)
        for kinds in chunks:
            maps = self.steps.take(maps | kinds) & 127
        maps >>= 4
        step = 1
        while step < maps.shape[1]:
            maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.int64), axis=0)
            step *= 2
        state = np.r_[START, maps[START, :-1]].astype(np.uint8) << 4
        new = np.empty(chunks.shape, bool)
        for k, kinds in enumerate(chunks):
            state = self.steps.take(state | kinds)
            new[k] = state > 127
            state &= 127
        return np.flatnonzero(new.T.ravel())


class CountTransducer:
    """Counts the tokens of a pre-token along transitions compiled on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {r: t for t, r in ranks.items()}
        self.begun = {t[:k] for t in ranks for k in range(1, len(t))}
        self.fit: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        #: A state's bytes since its first open place, and its open places: (offset, token before, tokens
        #: up to there less tokens up to here).
        self.states: list[tuple] = [(b"", ((0, -1, 0),))]
        self.known = {self.states[0]: 0}
        self.next: dict[int, int] = {}  # next state * 256 + 128 + gain, by state * 256 + byte

    def encode(self, text: bytes) -> list[bytes]:
        """Plain merging, for a few bytes."""
        none = 1 << 30
        get, parts = self.ranks.get, [text[i:i + 1] for i in range(len(text))]
        ranks = [get(text[i:i + 2], none) for i in range(len(text) - 1)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = get(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = get(parts[i] + parts[i + 1], none)
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether both tokens stay as they are when they stand side by side."""
        key = left << 32 | right
        if (known := self.fit.get(key)) is None:
            if len(self.fit) >= TRANSITIONS:
                self.fit.clear()
            a, b = self.tokens.get(left, b""), self.tokens[right]
            known = self.fit[key] = (not a or a + b not in self.ranks) and \
                self.encode(a + b) == [t for t in (a, b) if t]
        return known

    def compile(self, state: int, byte: int) -> int:
        """The state that a byte leads to and the tokens gained, packed as in ``next``."""
        held, places = self.states[state]
        held += bytes([byte])
        token, gain = next((t, before + 1) for start, last, before in places
                           if (t := self.ranks.get(held[start:])) is not None and self.fits(last, t))
        places = [(start, last, before - gain) for start, last, before in places if held[start:] in self.begun]
        cut = places[0][0] if places else len(held)
        new = held[cut:], tuple((start - cut, last, before) for start, last, before in
                                [*places, (len(held), token, 0)])
        if new not in self.known:
            self.known[new] = len(self.states)
            self.states.append(new)
        return self.known[new] << 8 | gain + 128

    def count(self, piece: bytes) -> int:
        if len(self.next) >= TRANSITIONS:
            self.forget()
        steps, step, total = self.next, 0, 0
        for byte in piece:
            key = step >> 8 << 8 | byte
            step = steps.get(key)
            if step is None:
                step = steps[key] = self.compile(key >> 8, byte)
            total += step & 255
        return total - 128 * len(piece)


def read_tokenizer(definition: bytes) -> tuple[dict[bytes, int], list[str]]:
    """Ranks by token, and the special tokens, from a tokenizer's JSON definition."""
    parsed = json.loads(definition)
    # Bytes that print as themselves stand for themselves; the others for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = [t["content"] for t in parsed["added_tokens"]]
    return {bytes(byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
            if token not in special}, special


class Counter:
    """Token counts of texts, remembering the pre-tokens it has seen."""

    def __init__(self, definition: bytes):
        ranks, self.special = read_tokenizer(definition)
        self.splitter, self.transducer = Splitter(), CountTransducer(ranks)
        self.number, self.counts = Numbering(), np.empty(0, np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        parts = [reduce(lambda found, s: [p for f in found for p in f.split(s)], self.special, [t])
                 for t in texts]
        owner = np.repeat(np.arange(len(texts)), [*map(len, parts)])
        joined = "\n".join(p for found in parts for p in found) + "\n"
        ends = np.cumsum([len(p) + 1 for found in parts for p in found]) - 1
        starts = self.splitter.starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
        stops = np.minimum(np.r_[starts[1:], len(joined)], ends[np.searchsorted(ends, starts)])
        if len(self.number) > REMEMBERED:
            self.number, self.counts = Numbering(), np.empty(0, np.int64)
        words = np.fromiter((self.number[joined[a:b]] for a, b in zip(starts.tolist(), stops.tolist())),
                            np.int64, len(starts))
        new = [self.transducer.count(w.encode()) for w in islice(self.number, len(self.counts), None)]
        self.counts = np.r_[self.counts, np.array(new, dtype=np.int64)]
        text = owner[np.searchsorted(ends, starts)]
        found = np.bincount(text, self.counts[words], len(texts)).astype(np.int64)
        return found + np.bincount(owner, minlength=len(texts)) - 1


@lru_cache(maxsize=1)
def counter_of(definition: bytes) -> Counter:
    """One counter for all tasks of a worker process."""
    return Counter(definition)


def token_count(definition: bytes, text: Column) -> Column:
    """The number of tokens of a text, given a tokenizer's JSON definition."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_of(definition)
        for texts in batches:
            yield pa.array([n for part in in_slices(texts, SLICE_CHARS) for n in counter.count(part)],
                           pa.int64())

    return count(text)
