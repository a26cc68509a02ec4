"""Remove passages whose lines or sentences stand earlier in the corpus.

Texts are cut into units at line breaks and at the ends of sentences. The words of a unit are compared in lower case with
single spaces, as a 128-bit digest. Digests are grouped over the whole corpus, and of equal units
the one in the document with the smallest id, and there the first, stays. Units that repeat an earlier one
are removed where they stand in a row of ``MIN_WORDS`` words or more; a shorter row, such as a greeting or a
heading, is no passage and stays. In scripts without spaces each character counts as a word.

Only digests and places are shuffled to find the copies. A unit that a third of all
documents share is counted before the shuffle; the digests that repeat are stored, so that Spark can split
the join that brings them back to their places.

Null texts come back as empty, and an empty table gives an empty result. Rows that repeat both id and text share their places, so
passages repeated between them stay; rows that share only an id, or have none, are judged each. Other columns are ignored.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.llm.texts import whole_text
from streamward.session import discard, stage

#: Words that removed units standing in a row have together at least.
MIN_WORDS = 20
UNIT_END = re.compile(r"\n\s*|(?<=[.!?])\s+|(?<=[。！？])\s*")
#: Thai, Lao, Burmese and Khmer letters, kana and Chinese characters.
UNSPACED = (r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
            r"\U00020000-\U0003ffff")
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")


def units(text: Column) -> Column:
    """An array of (start, end, words, digest) for lines and sentences; ``end`` is after the white space that follows."""

    @F.arrow_udf("array<struct<start:int,end:int,words:int,digest:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        starts, ends, sizes, digests, offsets = [], [], [], [], [0]
        for t in texts:
            text, at = t.as_py() or "", 0
            for end in [*(m.end() for m in UNIT_END.finditer(text)), len(text)]:
                if words := text[at:end].lower().split():
                    joined = " ".join(words)
                    starts.append(at)
                    ends.append(end)
                    sizes.append(len(words) if joined.isascii() else len(WORD.findall(joined)))
                    digests.append(xxhash.xxh3_128_digest(joined.encode()))
                    at = end
            offsets.append(len(starts))
        found = pa.StructArray.from_arrays(
            [pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary())],
            names=["start", "end", "words", "digest"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)

    return cut(text)


def without_passages(text: Column, repeated: Column, min_words: int) -> Column:
    """A struct: the text without rows of repeated units of ``min_words`` or more, and the units removed.

    ``repeated`` is an array of (start, end, words, ...) in order.
    """

    @F.arrow_udf("text string, gone array<int>")
    def cut(texts: pa.Array, units: pa.Array) -> pa.Array:
        kept_texts, removed = [], []
        for t, found in zip(texts.to_pylist(), units.to_pylist()):
            at, kept, gone, row, words = 0, [], [], [], 0
            for k, unit in enumerate([*(found or ()), None]):
                if row and (unit is None or unit["start"] != found[row[-1]]["end"]):
                    if words >= min_words:
                        kept.append(t[at:found[row[0]]["start"]])
                        at, gone = found[row[-1]]["end"], gone + row
                    row, words = [], 0
                if unit:
                    row.append(k)
                    words += unit["words"]
            kept_texts.append("".join([*kept, t[at:]]))
            removed.append(gone)
        return pa.StructArray.from_arrays([pa.array(kept_texts, pa.string()), pa.array(removed, pa.list_(pa.int32()))],
                                          names=["text", "gone"])

    return cut(text, repeated)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: doc_id, text (what is left), n_removed, removed.

    ``removed`` lists the removed units by their offsets in the original text, each with the
    document and offset of the one that stays.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), whole_text(docs[text_col]).alias("text"))
    # Rows are told apart by id and text.
    docs = docs.withColumn("copy", F.xxhash64("doc_id", "text"))
    found = stage(docs.select("doc_id", "copy", F.inline(units(F.col("text")))), "units")
    place = F.struct("doc_id", "copy", "start")
    # Null ids come last, so that a document with an id keeps its text.
    first = F.min_by(place, F.struct(F.col("doc_id").isNull(), place))
    repeated = stage(found.groupBy("digest").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
                     .select("digest", "first"), "repeated")
    copies = stage(found.join(repeated, "digest").where(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "copy", F.struct("start", "end", "words", F.col("first.doc_id").alias("first_doc_id"),
                         F.col("first.start").alias("first_start")).alias("unit")), "copies")
    discard(found, repeated)
    by_text = copies.groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set("unit")).alias("units"))
    same = (docs["copy"] == by_text["copy"]) & docs["doc_id"].eqNullSafe(by_text["doc_id"])
    cut = docs.join(by_text, same, "left").select(
        docs["doc_id"], "units", without_passages(F.col("text"), F.col("units"), min_words).alias("left"))
    return cut.select("doc_id", "left.text", F.size("left.gone").alias("n_removed"), F.transform(
        "left.gone", lambda k: F.get("units", k)).alias("removed"))
