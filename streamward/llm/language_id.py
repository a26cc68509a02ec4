"""Tell the language of texts by character models with interpolated Kneser-Ney smoothing.

Each language has a model of how likely a letter is after the three before it. Words are
read in lower case with their boundaries, and everything but letters is passed over. Letter sequences are counted over all labelled texts;
the models follow from the distinct sequences, grouped and smoothed as DataFrames.

A model is a few arrays of hashed letter sequences in sorted order, with a probability
each. A hash is a remainder by ``SLOTS``, so a language has at most that many entries per length, however
large the corpus; sequences that share a hash share the larger probability. That bound lets the models go to every task.

A text gets the language whose model needs the fewest bits per letter. How many bits texts of a language
usually need is measured on all labelled texts; a text that needs many more
is marked as not accepted, since it is probably in a language without a model.

Null texts and texts without letters have language ``und`` and score 0, as all texts have when nothing was
labelled. Rows without text or language teach nothing, and repeated rows count each. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamward.session import discard, stage

WORD = re.compile(r"[^\W\d_]+")
#: Letters per sequence, each packed into 16 bits, and what smoothing takes from each count.
ORDER, LETTER_BITS, DISCOUNT = 4, 16, 0.75
#: A prime; entries that one language can have at most for each length.
SLOTS = 4_194_301
#: How much a lead over other languages may count; calibration chooses.
SHARPNESS = 0.1, 0.2, 0.5, 1.0, 2.0, 5.0
#: Share of the texts of a language that its limit accepts.
ACCEPTED = 0.999
UNKNOWN = "und"
WORDS_AT_ONCE = 1_000_000


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The packed sequences of all words in order, and how many each word has.

    A word is padded with spaces: its first letter follows three of them, and its end is predicted as one.
    """
    sizes = np.array([*map(len, words)], dtype=np.int64) + 1
    pad = " " * (ORDER - 1)
    codes = np.frombuffer("".join([*(f"{pad}{w} " for w in words), pad]).encode("utf-32-le"), np.uint32)
    letters = (codes ^ codes >> LETTER_BITS).astype(np.uint16).astype(np.uint64)
    packed = letters[:len(letters) - ORDER + 1].copy()
    for k in range(1, ORDER):
        packed = packed << np.uint64(LETTER_BITS) | letters[k:len(letters) - ORDER + 1 + k]
    starts = np.cumsum(sizes + ORDER - 1) - (sizes + ORDER - 1)
    inside = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return packed[inside].view(np.int64), sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, sequence, n) of all words of the task, added up while they fit in memory."""
    def counted() -> Iterator[pa.RecordBatch]:
        for lang, words in held.items():
            packed, sizes = letter_sequences([*words])
            distinct, which = np.unique(packed, return_inverse=True)
            n = np.bincount(which, np.repeat(np.array([*words.values()], dtype=float), sizes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(distinct), pa.array(n)],
                                             names=["lang", "sequence", "n"])
        held.clear()

    held: defaultdict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held[lang].update(map(_letters, WORD.findall(text.as_py().lower())))
            if sum(map(len, held.values())) > WORDS_AT_ONCE:
                yield from counted()
    yield from counted()


def _letters(word: str) -> str:
    """The word without the few number signs that the pattern takes for letters."""
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def smoothed(counts: DataFrame) -> DataFrame:
    """(lang, level, slot, value) from (lang, sequence, n).

    Level k has the discounted share of sequences of k letters among those with the same beginning, and level
    -k the weight that such a beginning leaves to shorter sequences. Shorter ones count the distinct sequences
    they end.
    """
    parts = []
    for level in range(ORDER, 0, -1):
        begins = F.shiftrightunsigned("sequence", LETTER_BITS)
        same = Window.partitionBy("lang", "begins")
        shares = (counts.withColumn("begins", begins)
                  .withColumns({"total": F.sum("n").over(same), "kinds": F.count("*").over(same)}))
        entry = lambda kind, sequence, value: F.struct(
            F.lit(kind).alias("level"), F.pmod(sequence, F.lit(SLOTS)).alias("slot"), value.alias("value"))
        parts.append(shares.select("lang", F.inline(F.array(
            entry(level, F.col("sequence"), (F.col("n") - DISCOUNT) / F.col("total")),
            entry(-level, F.col("begins"), DISCOUNT * F.col("kinds") / F.col("total"))))))
        shorter = F.col("sequence").bitwiseAND((1 << LETTER_BITS * (level - 1)) - 1)
        counts = counts.groupBy("lang", shorter.alias("sequence")).agg(F.count("*").alias("n"))
    return reduce(DataFrame.union, parts).groupBy("lang", "level", "slot").agg(F.max("value").alias("value"))


class LanguageModels:
    """Models of all languages, and what calibration found."""

    def __init__(self, rows: pa.Table):
        """``rows`` are those of ``smoothed``."""
        lang, level = rows["lang"].to_numpy(), rows["level"].to_numpy()
        slot, value = rows["slot"].to_numpy(), rows["value"].to_numpy()
        self.languages = sorted({*lang})
        self.tables: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for k, name in enumerate(self.languages):
            for n in {*range(-ORDER, ORDER + 1)} - {0}:
                chosen = np.flatnonzero((lang == name) & (level == n))
                order = chosen[np.argsort(slot[chosen])]
                self.tables[k, n] = slot[order].astype(np.int32), value[order].astype(np.float32)
        # Until calibration, every text is accepted.
        self.usual, self.limit = np.zeros(len(self.languages)), np.full(len(self.languages), np.inf)
        self.sharpness = 1.0

    def _look_up(self, language: int, level: int, packed: np.ndarray, missing: float) -> np.ndarray:
        slots, values = self.tables[language, level]
        wanted = np.mod(packed, SLOTS)
        at = np.minimum(np.searchsorted(slots, wanted), len(slots) - 1)
        return np.where(slots[at] == wanted, values[at], missing)

    def bits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each word, and the letters predicted, ends included."""
        packed, sizes = letter_sequences(words)
        packed, which = np.unique(packed, return_inverse=True)
        bits = np.empty((len(words), len(self.languages)))
        for k in range(len(self.languages)):
            p = np.full(len(packed), 1.0 / (1 << LETTER_BITS))
            for level in range(1, ORDER + 1):
                sequence = packed if level == ORDER else packed & ((1 << LETTER_BITS * level) - 1)
                begins = (sequence.view(np.uint64) >> np.uint64(LETTER_BITS)).view(np.int64)
                p = self._look_up(k, level, sequence, 0.0) + self._look_up(k, -level, begins, 1.0) * p
            bits[:, k] = np.add.reduceat(-np.log2(p)[which], np.cumsum(sizes) - sizes)
        return bits, sizes

    def needs(self, texts: Iterator[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text in each language, and its letters; a word is looked up once."""
        number: dict[str, int] = {}
        found = [[number.setdefault(w, len(number)) for w in WORD.findall(t.lower())] for t in texts]
        if not number or not self.languages:
            return np.zeros((len(found), len(self.languages))), np.zeros(len(found))
        words = [*map(_letters, number)]
        bits, sizes = self.bits(words)
        sizes = np.where([*map(bool, words)], sizes, 0)
        bits[sizes == 0] = 0
        text = np.repeat(np.arange(len(found)), [*map(len, found)])
        word = np.array([w for ws in found for w in ws], dtype=np.int64)
        letters = np.bincount(text, sizes[word], len(found))
        total = np.stack([np.bincount(text, column[word], len(found)) for column in bits.T], axis=1)
        return total / np.maximum(letters, 1)[:, None], letters

    def judge(self, needs: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the best language, its share of the evidence, and whether it is accepted."""
        rows, best = np.arange(len(needs)), needs.argmin(axis=1)
        weight = np.sqrt(letters)
        lead = (needs - needs[rows, best][:, None]) * weight[:, None] * self.sharpness
        surplus = (needs[rows, best] - self.usual[best]) * weight
        return best, 1 / np.exp(-lead).sum(axis=1), surplus <= self.limit[best]

    def losses(self, needs: np.ndarray, letters: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How badly each ``SHARPNESS`` fits each text of a known language."""
        lead = (needs - needs[np.arange(len(needs)), language][:, None]) * np.sqrt(letters)[:, None]
        return np.stack([np.logaddexp.reduce(-lead * s, axis=1) for s in SHARPNESS], axis=1)


def calibrate(models: LanguageModels, known: DataFrame) -> None:
    """Set limits, and how much a lead counts, from all texts of known languages; a few numbers a language are collected."""
    texts = stage(known.select("lang", _measured(models, F.col("text"), F.col("lang")).alias("m"))
                  .select("lang", "m.*").where("letters > 0"), "calibration")
    sums = texts.groupBy("lang").agg(F.avg("need").alias("usual"), F.count("*").alias("n"), *(F.sum(F.col("losses")[i]) for i in range(len(SHARPNESS))))
    found = sums.collect()
    if found:
        # The limit lies between the two texts that are next to the accepted share.
        places = [(row["n"] - 1) * ACCEPTED for row in found]
        near = texts.agg(*(F.percentile_approx(
            F.when(F.col("lang") == row["lang"], (F.col("need") - row["usual"]) * F.sqrt("letters")),
            [(int(at) + 0.5) / row["n"], min(int(at) + 1.5, row["n"] - 0.5) / row["n"]], 100_000)
            for row, at in zip(found, places))).first()
        for row, at, (low, high) in zip(found, places, near):
            k = models.languages.index(row["lang"])
            models.usual[k], models.limit[k] = row["usual"], low + (high - low) * (at - int(at))
        models.sharpness = SHARPNESS[int(np.sum([row[3:] for row in found], axis=0).argmin())]
    discard(texts)


def fit(labelled: DataFrame) -> LanguageModels:
    """Models of the languages in (text, lang) rows."""
    known = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = stage(known.mapInArrow(_count, "lang string, sequence long, n long")
                   .groupBy("lang", "sequence").agg(F.sum("n").alias("n")), "letters")
    models = LanguageModels(smoothed(counts).toArrow())
    calibrate(models, known)
    return models


def _in_slices(models: LanguageModels, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= 5 * WORDS_AT_ONCE:
            yield models.needs(held)
            held, size = [], 0
    if held:
        yield models.needs(held)


def _measured(models: LanguageModels, text: Column, lang: Column) -> Column:
    """A struct for a text of a known language: need (bits per letter in it), letters, and losses."""
    number = {name: k for k, name in enumerate(models.languages)}

    @F.arrow_udf("need double, letters double, losses array<double>")
    def measured(texts: pa.Array, langs: pa.Array) -> pa.Array:
        # A language whose texts have no letters has no model; those texts are passed over.
        own, at, out = np.array([number.get(name, 0) for name in langs.to_pylist()], dtype=int), 0, [[], [], []]
        for needs, letters in _in_slices(models, texts) if number else ():
            language = own[at:at + len(needs)]
            at += len(needs)
            out[0] += needs[np.arange(len(needs)), language].tolist()
            out[1] += letters.tolist()
            out[2] += models.losses(needs, letters, language).tolist()
        if not number:
            out = [[0.0] * len(texts), [0.0] * len(texts), [None] * len(texts)]
        return pa.StructArray.from_arrays([pa.array(out[0], pa.float64()), pa.array(out[1], pa.float64()),
                                           pa.array(out[2], pa.list_(pa.float64()))], names=["need", "letters", "losses"])

    return measured(text, lang)


def language(models: LanguageModels, text: Column) -> Column:
    """A struct: lang, score (0 to 1), accepted, and bits_per_letter (null without letters)."""

    @F.arrow_udf("lang string, score double, accepted boolean, bits_per_letter double")
    def told(texts: pa.Array) -> pa.Array:
        names = np.array([*models.languages, UNKNOWN], dtype=object)
        out: list[list] = [[], [], [], []]
        for needs, letters in _in_slices(models, texts):
            if not models.languages:
                best, score, accepted, least = np.zeros(len(letters), int), letters, letters > 0, letters
            else:
                best, score, accepted = models.judge(needs, letters)
                least = needs.min(axis=1)
            some = letters > 0
            out[0] += names[np.where(some, best, -1)].tolist()
            out[1] += np.where(some, score, 0.0).tolist()
            out[2] += (some & accepted).tolist()
            out[3] += [bits if s else None for bits, s in zip(least.tolist(), some.tolist())]
        kinds = pa.string(), pa.float64(), pa.bool_(), pa.float64()
        return pa.StructArray.from_arrays([pa.array(o, kind) for o, kind in zip(out, kinds)],
                                          names=["lang", "score", "accepted", "bits_per_letter"])

    return told(text)
