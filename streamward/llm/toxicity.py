"""Toxicity scores learned from document labels, down to the offending sentence.

Multiple-instance learning: a document is a bag of sentences, only the document
is labelled, and its probability is the noisy-or of its sentences' scores. The
gradient of the document loss therefore falls on the sentences that explain the
label, and the same weights later point at them.

A sentence scores by the words it contains, and by their beginnings, so that new forms of
a known word count too. Sentences without any weighted word
add nothing, so long clean documents do not drift upwards. Null and empty texts
score as low as any clean text. Words are compared in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.llm.bpe import Numbering

#: Labelled documents the model is fitted on at most; the fit runs in one process.
MAX_LABELLED = 5_000
#: Standard deviations by which a word's use in toxic documents must exceed its expected use to get a weight.
SURPRISE = 5.0
#: Lengths of the beginnings of a word that have a weight of their own.
STEMS = range(4, 9)
#: Word weights that a task remembers.
REMEMBERED = 200_000
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Log-odds of a sentence with no weighted word, and evidence that every document starts with.
BASE, LEAK = -3.0, 0.01
NEUTRAL = float(np.log1p(np.exp(BASE)))


def features(word: str) -> list[str]:
    """The word itself, and its beginnings marked as such."""
    return [word, *(word[:k] + "*" for k in STEMS if len(word) > k)]


class ToxicityModel(dict):
    """The weight of each word, summed from the weights of its features when it is first asked for."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __reduce__(self):
        return ToxicityModel, (self.weights,)

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = weight = sum(self.weights.get(f, 0.0) for f in features(word))
        return weight

    def evidence(self, sentence: str) -> float:
        """-log(1 - p) of a sentence's probability p, beyond that of a neutral sentence."""
        z = sum(map(self.__getitem__, set(WORD.findall(sentence))))
        return float(np.log1p(np.exp(min(BASE + z, 500.0))) - NEUTRAL) if z > 0 else 0.0


def fit(labelled: DataFrame, max_rows: int = MAX_LABELLED, steps: int = 150,
        rate: float = 0.1, sparsity: float = 0.02) -> ToxicityModel:
    """Fit on (text, toxic) rows, at most ``max_rows`` of which should be given.

    With no rows, or rows of one class only, every text gets the same low score.
    """
    rows = labelled.select("text", "toxic").limit(max_rows).toArrow()
    y = np.array(rows["toxic"].to_pylist(), dtype=float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel({})
    # Words become numbers text by text, so that no more than one text is held as strings.
    number, bags = Numbering(), []
    for text in rows["text"]:
        bags.append([np.array([number[w] for w in set(WORD.findall(s))], dtype=np.int32)
                     for s in SENTENCE.findall((text.as_py() or "").lower())])
    word = np.concatenate([s for bag in bags for s in bag] or [np.empty(0, np.int32)])
    size = np.array([len(s) for bag in bags for s in bag], dtype=np.int64)
    document = np.repeat(np.arange(len(y)), [len(bag) for bag in bags])
    del bags
    sentence = np.repeat(np.arange(len(size)), size)
    # Which features each word has; weights of words are sums over these.
    feature = Numbering()
    parts = [[feature[f] for f in features(w)] for w in number]
    owner, part = np.repeat(np.arange(len(parts)), [*map(len, parts)]), np.array([f for p in parts for f in p])
    # Keep features that toxic documents use more often than their share of all words explains.
    used = np.unique(word.astype(np.int64) * len(y) + document[sentence])
    toxic = y[used % len(y)] == 1
    uses, of_toxic = np.bincount(used // len(y)), np.bincount(used // len(y), toxic)
    expected = np.bincount(part, uses[owner]) * toxic.mean()
    telling = (np.bincount(part, of_toxic[owner]) - expected) / np.sqrt(expected + 1) >= SURPRISE
    owner, part = owner[telling[part]], part[telling[part]]

    w = np.zeros(len(feature))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        z = np.bincount(sentence, np.bincount(owner, w[part], len(number))[word], len(size))
        gain = np.logaddexp(0, BASE + z) - NEUTRAL
        total = LEAK + np.bincount(document, np.maximum(gain, 0), len(y))
        slope = np.where(y == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0) / len(y)
        push = slope[document] * (z >= 0) / (1 + np.exp(-BASE - z))
        grad = np.bincount(part, np.bincount(word, push[sentence], len(number))[owner], len(w))
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-5)
        w = np.sign(w) * np.maximum(np.abs(w) - rate * sparsity, 0)
    words = list(feature)
    return ToxicityModel({words[i]: float(w[i]) for i in np.flatnonzero(w)})


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) covers, leaving out the held-out fifth.

    Above ``max_rows`` labels, those with the smallest hashed ids are taken.
    """
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(texts, max_rows)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """A struct: score (0 to 1) and the offsets of the most toxic sentence (null if none counts)."""

    @F.arrow_udf("score double, worst_start int, worst_end int")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for t in texts:
                total, worst, span = LEAK, 0.0, (None, None)
                for s in SENTENCE.finditer((t.as_py() or "").lower()):
                    if (e := model.evidence(s[0])) > 0:
                        total += e
                        if e > worst:
                            worst, span = e, s.span()
                out.append((float(-np.expm1(-total)), *span))
            cols = list(zip(*out)) or [(), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(cols[0], pa.float64()), pa.array(cols[1], pa.int32()),
                 pa.array(cols[2], pa.int32())], names=["score", "worst_start", "worst_end"])

    return score(text)
