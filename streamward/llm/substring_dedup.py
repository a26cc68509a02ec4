"""Remove every passage of 100 bytes or more that occurs earlier in the corpus.

A byte goes when some 100-byte string that covers it also starts earlier: in a document
with a smaller id, or earlier in the same one. Strings never cross documents and are
judged on the input, not on what is left.

Equal strings have to meet without sending the whole corpus around:

1. In each 100-byte string the 24 bytes with the smallest hash are its anchor. Neighbouring
   strings mostly share one, so a text is covered by few *stretches*: an anchor and the
   starts it stands for. Equal strings have equal anchors. Each task keeps one stretch of
   those it finds equal, so a passage shared by a third of all documents reaches the next
   step once per task. A stretch equal to an earlier one is removed whole.
2. Only stretches that share an anchor but not all of their bytes are still open: the ends of
   repeated passages. They are cut into pieces of up to sixteen starts, keyed by the bytes that
   all strings of a piece contain. Pieces equal to an earlier one are removed whole as well, and
   what still differs under a common key, next to the very ends, is dealt to shards. Each shard builds a suffix array by Larsson-Sadakane refinement and finds equal strings by
   Kasai's common prefixes. A key with more pieces than a shard should hold has its strings
   grouped by their hashes instead, over all tasks.

Shards meet by these keys; merging the suffix arrays of all shards pairwise would
grow with the square of their number.

A null text counts as empty. Rows that repeat an id are treated as one place, so what they
repeat of each other stays; rows without an id come last. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.llm.texts import let, whole_text
from streamward.session import discard, stage

LENGTH, ANCHOR, PIECE = 100, 24, 16
#: Bytes a task looks at together; longer texts are cut with an overlap.
SLICE, PLACE_BITS = 4_000_000, 23
CHUNK_PIECES = 20_000
#: The highest numbers stand for rows without an id.
LAST_ID, N_WITHOUT_ID = (1 << 63) - 1, 1 << 40
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(words: np.ndarray) -> np.ndarray:
    words = (words ^ (words >> np.uint64(32))) * ODD
    return (words ^ (words >> np.uint64(29))) * ODD


def stretches(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of texts that stand one after the other and end at ``ends``.

    Arrays: first start, number of starts, place of the anchor, hash of the anchor, and
    hash of all bytes that the stretch's strings cover.
    """
    n = len(data)
    padded = np.frombuffer(data + bytes(LENGTH + ANCHOR), np.uint8)
    words = _mixed(np.lib.stride_tricks.sliding_window_view(padded, 8)[:n + LENGTH]
                   .copy().view("<u8").ravel())
    anchors = _mixed(words[:n + 84] + ODD * words[8:n + 92] ^ words[16:n + 100])
    low = anchors >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(anchors), dtype=np.uint64)
    width, want = 1, LENGTH - ANCHOR + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    owner = (low[:n] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    text = np.searchsorted(ends, np.arange(n), side="right")
    valid = np.arange(n) + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
    new = valid & np.r_[True, (owner[1:] != owner[:-1]) | ~valid[:-1] | (text[1:] != text[:-1])]
    first = np.flatnonzero(new)
    size = np.add.reduceat(valid, first, dtype=np.int64) if len(first) else first
    # Any substring's hash is the difference of two prefix sums, brought to a common power.
    power = np.cumprod(np.r_[np.uint64(1), np.full(n + 99, ODD)])
    total = np.r_[np.uint64(0), np.cumsum(words[:n + 99] * power[:n + 99])]
    stop = first + size + LENGTH - 1 - 7
    cover = (total[stop] - total[first]) * power[n + 99 - first]
    cover = _mixed(cover + (owner[first] - first).astype(np.uint64) * ODD + size.astype(np.uint64))
    return first, size, owner[first], anchors[owner[first]], cover


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([len(part) for _, _, part in held])
        first, size, owner, anchor, cover = stretches(b"".join(part for _, _, part in held), ends)
        at = np.searchsorted(ends, first, side="right")
        doc = np.array([d for d, _, _ in held], dtype=np.int64)[at]
        shift = (np.array([o for _, o, _ in held]) - np.r_[0, ends[:-1]])[at]
        order = np.lexsort((first + shift, doc, cover, anchor))
        again = np.zeros(len(order), bool)
        again[order[1:]] = (anchor[order][1:] == anchor[order][:-1]) & (cover[order][1:] == cover[order][:-1])
        columns = doc, (first + shift).astype(np.int32), size.astype(np.int32), (owner - first).astype(np.int32), \
            anchor.view(np.int64), cover.view(np.int64), again
        return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=[
            "doc_id", "start", "n", "anchor_at", "anchor", "cover", "repeated"])

    held, size = [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py().encode()
            for offset in range(0, max(len(text) - LENGTH + 1, 0), SLICE - LENGTH + 1):
                part = text[offset:offset + SLICE]
                if size + len(part) > SLICE:
                    yield found(held)
                    held, size = [], 0
                held.append((doc, offset, part))
                size += len(part)
    if held:
        yield found(held)


def _pieces(text: Column, spans: Column) -> Column:
    """Open stretches in pieces: (key, cover, start, n)."""

    @F.arrow_udf("array<struct<key:long,cover:long,start:int,n:int>>")
    def cut(texts: pa.Array, open_spans: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(texts, open_spans.to_pylist()):
            data, pieces = t.as_py().encode(), []
            for span in found:
                start, end = span["start"], span["start"] + span["n"]
                anchor = start + span["anchor_at"]
                while start < end:
                    # Pieces are aligned to the anchor, so equal strings fall into equal pieces.
                    last = anchor - (anchor - start) // PIECE * PIECE
                    stop = min(end, last + 1)
                    core = data[last:last - PIECE + 1 + LENGTH]
                    key = xxhash.xxh3_64_intdigest(core, (anchor - last) // PIECE)
                    cover = xxhash.xxh3_64_intdigest(data[start:stop - 1 + LENGTH], last - start)
                    pieces.append((key - (key >> 63 << 64), cover - (cover >> 63 << 64), start, stop - start))
                    start = stop
            out.append(pieces)
        return pa.array(out, pa.list_(pa.struct([("key", pa.int64()), ("cover", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])))

    return cut(text, spans)


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` bytes at least, and the rank of each.

    Larsson-Sadakane refinement: suffixes are grouped by a prefix, and each round sorts the
    groups that still have several members by the rank of what follows that prefix.
    """
    n = len(data)
    padded = np.r_[data, np.zeros(8, np.uint8)]
    word = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
    order = np.argsort(word, kind="stable")
    new = np.r_[True, word[order][1:] != word[order][:-1]]
    known = 8
    while True:
        group = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank = np.empty(n, np.int64)
        rank[order] = group
        if known >= depth:
            return order, rank
        open_ = np.flatnonzero(~new | ~np.r_[new[1:], True])
        follow = order[open_] + known
        follow = np.where(follow < n, rank[np.minimum(follow, n - 1)], -1)
        within = np.lexsort((follow, group[open_]))
        order[open_] = order[open_][within]
        follow, inside = follow[within], group[open_][within]
        new[open_] = np.r_[True, (follow[1:] != follow[:-1]) | (inside[1:] != inside[:-1])][:len(open_)]
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, size: np.ndarray,
                    longest: int) -> np.ndarray:
    """For each suffix in order, the bytes it shares with the one before, up to ``longest``.

    Kasai's scan: the next suffix of a text shares at most one byte less. It runs through all
    pieces (``starts``, ``size``) side by side.
    """
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    padded, shared = np.r_[data, np.zeros(longest, np.uint8)], np.zeros(len(order), np.int64)
    length = np.zeros(len(starts), np.int64)
    for t in range(int(size.max(initial=0))):
        live = np.flatnonzero((size > t) & (place[np.minimum(starts + t, len(order) - 1)] > 0))
        length = np.maximum(length - 1, 0)
        at = starts[live] + t
        before, more = order[place[at] - 1], np.arange(len(live))
        while len(more):
            reach = length[live[more]]
            same = (reach < longest) & (padded[at[more] + np.minimum(reach, longest - 1)]
                                        == padded[before[more] + np.minimum(reach, longest - 1)])
            more = more[same]
            length[live[more]] += 1
        shared[place[at]] = length[live]
        length[(size > t) & (place[np.minimum(starts + t, len(order) - 1)] == 0)] = 0
    return shared


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of strings that occur earlier among the pieces of the same key."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        parts = rows["part"].to_pylist()
        size = np.array([*map(len, parts)], dtype=np.int64)
        starts = np.cumsum(size) - size
        data = np.frombuffer(b"".join(parts), np.uint8)
        order, _ = suffix_array(data, LENGTH)
        shared = common_prefixes(data, order, starts, size, LENGTH)
        piece = np.repeat(np.arange(len(parts)), size)[order]
        inside = order - starts[piece]
        string = np.cumsum(shared < LENGTH)
        whole = inside + LENGTH <= size[piece]
        doc = rows["doc_id"].to_numpy()[piece[whole]]
        start = rows["start"].to_numpy()[piece[whole]] + inside[whole]
        string = string[whole]
        by_place = np.lexsort((start, doc, string))
        again = np.r_[False, string[by_place][1:] == string[by_place][:-1]][:len(by_place)]
        gone = by_place[again]
        return pa.RecordBatch.from_arrays([pa.array(doc[gone]), pa.array(start[gone].astype(np.int32))],
                                          names=["doc_id", "start"])

    held: pa.Table | None = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if len(held) >= CHUNK_PIECES:
            keys = held["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield found(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None and len(held):
        yield found(held)


def _left(text: Column, gone: Column) -> Column:
    """What remains of a text without the strings that start at the given (start, n)."""

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        bounds, rows = removed.fill_null([]).offsets.to_numpy().tolist(), []
        starts, sizes = (removed.fill_null([]).values.field(k).to_numpy() for k in (0, 1))
        for t, a, b in zip(texts, bounds, bounds[1:]):
            data, start = t.as_py().encode(), starts[a:b]
            reach = np.maximum.accumulate(start + sizes[a:b] + (LENGTH - 1))
            first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]]) if b > a else start
            begins, ends = start[first].tolist(), reach[np.r_[first[1:] - 1, -1]].tolist() if b > a else []
            kept = b"".join(data[i:j] for i, j in zip([0, *ends], [*begins, len(data)]))
            rows.append((len(data) - len(kept), len(begins), kept))
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return cut(text, gone)


def _judged(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """``columns`` of rows that are ``gone``, as they repeat an earlier one of the same key, and those that others of the key differ from.

    Keys are only aggregated and joined, so that Spark can split one that very many rows share.
    """
    rows = stage(rows, name)
    place, unsure = F.struct("doc_id", "start"), rows.where("NOT repeated")
    keys = unsure.groupBy("key").agg(F.count("*").alias("n_rows"), (F.min("cover") != F.max("cover")).alias("several"))
    shared = stage(unsure.join(keys.where("n_rows > 1").drop("n_rows"), "key"), f"{name}-shared")
    firsts = shared.groupBy("key", "cover").agg(F.min(place).alias("first"))
    judged = (shared.join(firsts, ["key", "cover"]).withColumn("gone", place != F.col("first"))
              .where("gone OR several").select(*rows.columns, "gone"))
    judged = stage(judged.union(rows.where("repeated").withColumn("gone", F.lit(True))).select(*columns), f"{name}-judged")
    discard(rows, shared)
    return judged


def _parts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The bytes of pieces: (doc_id, key, start, part)."""
    ends = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n")).alias("pieces"))
    return docs.join(ends, "doc_id").select("doc_id", F.inline(let(F.col("text").cast("binary"), lambda data: F.transform(
        "pieces", lambda p: F.struct(p["key"].alias("key"), p["start"].alias("start"), F.substring(
            data, p["start"] + 1, p["n"] - 1 + LENGTH).alias("part"))))))


def _repeats_by_hash(parts: DataFrame) -> DataFrame:
    """What ``_find_repeats`` finds, for keys with more pieces than one task should hold."""
    strings = stage(parts.select("doc_id", "key", F.inline(F.transform(
        F.sequence(F.lit(0), F.octet_length("part") - LENGTH), lambda i: F.struct(
            (F.col("start") + i).alias("start"), F.xxhash64(F.substring(F.col("part"), i + 1, F.lit(LENGTH))).alias("string"))))),
        "strings")
    place = F.struct("doc_id", "start")
    firsts = strings.groupBy("key", "string").agg(F.min(place).alias("first"))
    return strings.join(firsts, ["key", "string"]).where(place != F.col("first")).select("doc_id", "start")


def drop_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             shard_pieces: int = CHUNK_PIECES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the bytes left).

    Keys with more than ``shard_pieces`` pieces are not given to one shard.
    """
    text = whole_text(docs[text_col])
    # Rows without an id come last, told apart by their text.
    last = F.lit(LAST_ID) - F.pmod(F.xxhash64(text), F.lit(N_WITHOUT_ID))
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("doc_id"), text.alias("text"))
    covers = docs.mapInArrow(
        _find_stretches, "doc_id long, start int, n int, anchor_at int, anchor long, cover long, repeated boolean")
    judged = _judged(covers.withColumnRenamed("anchor", "key"), "stretches", "doc_id", "start", "n", "anchor_at", "gone")
    unsure = judged.where("NOT gone").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n", "anchor_at")).alias("spans"))
    pieces = _judged(docs.join(unsure, "doc_id").select("doc_id", F.inline(_pieces(F.col("text"), F.col("spans"))))
                     .withColumn("repeated", F.lit(False)), "pieces", "doc_id", "key", "start", "n", "gone")
    open_pieces = pieces.where("NOT gone")
    crowded = stage(open_pieces.groupBy("key").count().where(F.col("count") > shard_pieces).select("key"), "crowded")
    few = open_pieces.join(F.broadcast(crowded), "key", "left_anti")
    repeats = (_parts(docs, few).repartition("key").sortWithinPartitions("key")
               .mapInArrow(_find_repeats, "doc_id long, start int"))
    if not crowded.isEmpty():
        many = open_pieces.join(F.broadcast(crowded), "key", "left_semi")
        repeats = repeats.union(_repeats_by_hash(_parts(docs, many)))
    repeats = repeats.withColumn("n", F.lit(1))
    gone = (judged.where("gone").select("doc_id", "start", "n")
            .union(pieces.where("gone").select("doc_id", "start", "n")).union(repeats)
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("gone")))
    left = docs.join(gone, "doc_id", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), _left(F.col("text"), F.col("gone")).alias("left"))
    known = F.when(F.col("doc_id") <= LAST_ID - N_WITHOUT_ID, F.col("doc_id"))
    return left.select(known.alias("doc_id"), "n_bytes", "left.n_removed", "left.n_spans", "left.kept")
