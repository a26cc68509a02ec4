"""Find benchmark items that leaked into documents, also with their values changed.

Numbers, names and units are replaced by typed placeholders, so that a question
asked again about other people and quantities gives the same template. A capitalised
word that opens a sentence counts as a name unless the texts mostly write it in lower
case. Windows of five template words are hashed and joined between items and documents.
A document holds an item when it has at least 0.8 of the item's distinct windows
and the values fit together: within one passage, each value of the item must be
replaced by the same value of the document throughout, in at least 0.8 of its uses.

Only DataFrame operations are used. Hashes of the benchmark's windows are
broadcast while they are few, and joined by a shuffle otherwise. Items of fewer
than five words are reported where a line has exactly their words. In scripts without spaces each character is a word. Null texts
count as empty, equal items are reported each, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.llm.texts import keep_ids, let, whole_text
from streamward.session import stage

WINDOW, SHARE = 5, 0.8
#: Benchmark windows that are broadcast at most; about 50 MB.
BROADCAST_ROWS = 1_000_000
UNITS = ("mm|cm|m|km|in|ft|mi|miles?|mg|g|kg|lbs?|oz|ml|l|litres?|liters?|s|sec|seconds?|min|minutes?|h|hours?"
         "|days?|weeks?|months?|years?|km/h|mph|dollars?|euros?|cents?|percent")
#: Letters of scripts without spaces, each a word of its own: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
#: Template words start with these marks where a value stood; a digit never starts another word.
NUMBER, NAME, UNIT = "0n", "0a", "0u"
#: Stands before a capitalised word that opens a sentence, until it is known to be a name or not.
OPENER = "0o"


def _among(words: Iterable[str]) -> Callable[[Column], Column]:
    """A test whether a word is one of ``words``, by a hash table that is part of the expression."""
    words = set(words)
    slots = [" "] * (len(words) + 1)
    for word in words:
        slots[crc32(word.encode()) % len(slots)] += f"{word} "
    table = F.split(F.lit("\n".join(slots)), "\n")
    return lambda word: F.contains(F.get(table, (F.crc32(word.cast("binary")) % len(slots)).cast("int")),
                                   F.concat(F.lit(" "), word, F.lit(" ")))


def _marked_words(text: Column, values: bool) -> Column:
    """The words of a text in lower case with placeholders, and sentence openers after their mark."""
    kept = "$0" if values else ""
    # Each pattern first tests the character it starts with, so that most places are passed over quickly.
    text = F.regexp_replace(text, r"[.,:/](?<=\d.)(?=\d)", "")
    # A capital after a lower-case word inside a sentence starts a name.
    text = F.regexp_replace(text, r"(?=\p{Lu})(?<=[\p{Ll},;] )\p{Lu}\p{Ll}\p{L}*", NAME + kept)
    text = F.regexp_replace(text, r"(?=\p{Lu})(?<![\p{L}\d])\p{Lu}\p{Ll}\p{L}*", OPENER + "$0")
    text = F.regexp_replace(text, rf"(?<number>\d ?)\b(?<unit>{UNITS})\b",
                            "${number}" + UNIT + ("${unit}" if values else ""))
    text = F.regexp_replace(text, r"(?=\d)(?<![\p{L}\d])(?:[1-9]\d*|0(?![anou\d]))", NUMBER + kept)
    text = F.regexp_replace(F.lower(text), f"[{UNSPACED}]", " $0 ")
    words = F.split(F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\d]+", " ")), " ")
    return F.filter(words, lambda w: w != "")


def ordinary_words(docs: DataFrame, items: DataFrame) -> set[str]:
    """The words of the items that are no names where they open a sentence.

    A word that opens a sentence of an item is ordinary when all texts together have it more often in
    lower case than capitalised inside a sentence. Words that no item has cannot match and need no entry.
    """
    found = items.select(F.explode(_marked_words(F.col("text"), values=False)).alias("word")).distinct()
    words = {row.word for row in found.collect()}
    openers = {w.removeprefix(OPENER) for w in words if w.startswith(OPENER)}
    uses = (docs.select("text").union(items.select("text"))
            .select(F.explode(F.regexp_extract_all(
                "text", F.lit(r"(?<![\p{L}\d])(?:\p{Ll}+|(?<=[\p{Ll},;] )\p{Lu}\p{Ll}\p{L}*)"), F.lit(0))).alias("use"))
            .select("use", F.lower("use").alias("word")).where(_among(openers)(F.col("word"))))
    lower = (uses.groupBy("word").agg(F.sum(F.when(F.col("use") == F.col("word"), 1).otherwise(-1)).alias("more"))
             .where("more > 0"))
    return {w for w in words - openers if not w.startswith("0")} | {row.word for row in lower.collect()}


def template_words(text: Column, ordinary: Iterable[str], values: bool = False) -> Column:
    """The words of a text in lower case with placeholders; ``values`` keeps each value after its mark.

    Sentence openers that are not ``ordinary`` are names.
    """
    is_ordinary = _among(ordinary)

    def settled(word: Column) -> Column:
        opener = F.substr(word, F.lit(len(OPENER) + 1))
        name = F.concat(F.lit(NAME), opener) if values else F.lit(NAME)
        return F.when(~word.startswith(OPENER), word).when(is_ordinary(opener), opener).otherwise(name)

    return F.transform(_marked_words(text, values), settled)


def template_windows(words: Column) -> Column:
    """A hash for each run of five template words; none for shorter texts."""
    return let(words, lambda w: F.transform(
        F.when(F.size(w) >= WINDOW, F.sequence(F.lit(0), F.size(w) - WINDOW)),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))))


def _slots(table: DataFrame, name: str) -> DataFrame:
    """Values by place: (<name>_id, <name>_place, kind, <name>_value)."""
    # The outer form keeps Spark from testing every text for words before it picks the wanted documents.
    return (table.select(f"{name}_id", F.posexplode_outer("words").alias(f"{name}_place", "word"))
            .where(F.col("word").rlike("^0[anu]."))
            .select(f"{name}_id", f"{name}_place", F.substring("word", 1, 2).alias("kind"),
                    F.substr("word", F.lit(3)).alias(f"{name}_value")))


def _short_leaks(docs: DataFrame, short: DataFrame) -> DataFrame:
    """(doc_id, item_id) where a line of a document has exactly the words of an item."""
    words = lambda text: F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\d]+", " "))
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), words))).alias("line"))
    return lines.join(short.select("item_id", words("text").alias("line")).where("line != ''"), "line").select("doc_id", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, item_id, containment, slot_agreement) for every item that a document holds.

    slot_agreement is null where the item's shared windows have no values to compare.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), whole_text("text").alias("text"))
    items = benchmark.select("item_id", whole_text("text").alias("text"))
    ordinary = ordinary_words(docs, items)
    template = template_words(F.col("text"), ordinary)
    # A window that an item repeats is looked for once, at its first place.
    windows = stage(items.select("item_id", F.posexplode(template_windows(template)).alias("item_start", "template"))
                    .groupBy("item_id", "template").agg(F.min("item_start").alias("item_start")), "windows")
    needed = windows.groupBy("item_id").agg(F.count("*").alias("needed"))
    listed = F.broadcast(windows) if windows.count() <= BROADCAST_ROWS else windows
    held = (docs.select("doc_id", F.explode(F.array_distinct(template_windows(template))).alias("template"))
            .join(listed, "template").groupBy("doc_id", "item_id").agg(F.count_distinct("template").alias("n"))
            .join(needed, "item_id").withColumn("containment", F.col("n") / F.col("needed"))
            .where(F.col("containment") >= SHARE).select("doc_id", "item_id", "containment"))
    held = stage(held, "candidates")

    with_values = template_words(F.col("text"), ordinary, values=True)
    doc_words = stage(keep_ids(docs, held.select("doc_id").distinct()).select("doc_id", with_values.alias("words")), "words")
    without_values = F.transform("words", lambda w: F.when(w.rlike("^0[anu]."), F.substring(w, 1, 2)).otherwise(w))
    found = (doc_words.select("doc_id", F.posexplode(template_windows(without_values)).alias("doc_start", "template"))
             .join(windows, "template").join(held, ["doc_id", "item_id"], "left_semi"))
    ours = _slots(doc_words, "doc")
    theirs = _slots(items.select("item_id", with_values.alias("words")), "item")
    places = (found.select("doc_id", "item_id", "doc_start", "item_start",
                           F.explode(F.sequence(F.lit(0), F.lit(WINDOW - 1))).alias("k"))
              .select("doc_id", "item_id", (F.col("doc_start") + F.col("k")).alias("doc_place"),
                      (F.col("item_start") + F.col("k")).alias("item_place")).distinct())
    pairs = places.join(theirs, ["item_id", "item_place"]).join(ours, ["doc_id", "doc_place", "kind"])
    passage = ["doc_id", "item_id", "shift", "kind", "item_value"]
    agreement = (pairs.withColumn("shift", F.col("doc_place") - F.col("item_place"))
                 .groupBy(*passage, "doc_value").agg(F.count("*").alias("uses"))
                 .groupBy(*passage).agg(F.max("uses").alias("most"), F.sum("uses").alias("uses"))
                 .groupBy("doc_id", "item_id")
                 .agg((F.sum("most") / F.sum("uses")).alias("slot_agreement")))
    leaks = (held.join(agreement, ["doc_id", "item_id"], "left")
             .where(F.coalesce("slot_agreement", F.lit(1.0)) >= SHARE))
    short = stage(items.where(F.size(template) < WINDOW), "short-items")
    if short.isEmpty():
        return leaks
    return leaks.union(_short_leaks(docs, short).select(
        "doc_id", "item_id", F.lit(1.0).alias("containment"), F.lit(None).cast("double").alias("slot_agreement")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaked_id"]), "left_anti")
