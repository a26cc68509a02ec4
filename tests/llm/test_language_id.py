"""Language models: against a plain computation, on languages they have not seen, and on held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest

from streamward.llm import language_id, queries
from streamward.llm.language_id import DISCOUNT, ORDER

# A few made-up sentences per language.
TEXTS = [("en", "The cat sat on the mat, and the dog ran to the hat."), ("en", "That thin man then thought of the other thing."),
         ("de", "Der Hund und die Katze sind nicht schön, sagt der Mann."), ("de", "Ich möchte noch ein Stück von dem Kuchen."),
         ("fr", "Le chat est sur la table et le chien est dans la rue."), ("fr", "Où est la gare, s'il vous plaît, monsieur ?")]


def probability(counts: list[Counter], sequence: str) -> float:
    """Interpolated Kneser-Ney by its definition; counts[k] are those of sequences of k letters."""
    p = 1 / 65_536
    for k in range(1, ORDER + 1):
        tail = sequence[-k:]
        same = {s: n for s, n in counts[k].items() if s[:-1] == tail[:-1]}
        if same:
            total = sum(same.values())
            p = max(same.get(tail, 0) - DISCOUNT, 0) / total + DISCOUNT * len(same) / total * p
    return p


def test_bits_match_the_definition(spark):
    labelled = spark.createDataFrame([(t, lang) for lang, t in TEXTS], "text string, lang string").repartition(4)
    models = language_id.fit(labelled)
    assert models.languages == ["de", "en", "fr"]
    words = ["the", "thing", "kuchen", "xyz", "où", "𝒜b"]
    got, _ = models.bits(words)
    for k, lang in enumerate(models.languages):
        counts = [Counter() for _ in range(ORDER + 1)]
        for name, text in TEXTS:
            if name == lang:
                for w in language_id.WORD.findall(text.lower()):
                    padded = " " * (ORDER - 1) + w + " "
                    counts[ORDER].update(padded[i:i + ORDER] for i in range(len(w) + 1))
        for n in range(ORDER - 1, 0, -1):
            counts[n].update(s[1:] for s in counts[n + 1])
        for w, bits in zip(words, got[:, k]):
            padded = " " * (ORDER - 1) + w + " "
            want = -sum(math.log2(probability(counts, padded[i:i + ORDER])) for i in range(len(w) + 1))
            assert bits == pytest.approx(want, rel=1e-4)


def test_odd_texts(spark):
    rows = [(t, lang, "x") for lang, t in TEXTS] + [(None, "en", "x"), ("ohne Angabe", None, "x"), ("", "de", "x"), ("½ ² 123", "fr", "x")]
    models = language_id.fit(spark.createDataFrame(rows, "text string, lang string, score string"))
    asked = [(None,), ("",), ("12 ½ ² _ !",), ("The DOG and the cat",), ("der Mann und die Katze",), ("le chien est là " * 5000,)]
    docs = spark.createDataFrame(asked, "text string")
    got = [r.t for r in docs.select(language_id.language(models, docs["text"]).alias("t")).collect()]
    assert [t.lang for t in got] == ["und"] * 3 + ["en", "de", "fr"]
    assert [t.score for t in got[:3]] == [0] * 3 and all(0 < t.score <= 1 for t in got[3:])
    assert docs.limit(0).select(language_id.language(models, docs["text"])).count() == 0
    nothing = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r.t.lang for r in docs.select(language_id.language(nothing, docs["text"]).alias("t")).collect()} == {"und"}


def test_held_out_documents(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    told = queries.document_languages(spark, sf001).where("held_out").join(known, "doc_id").collect()
    right = [r.lang_pred == r.lang for r in told if r.lang_pred != "und"]
    assert len(right) > 100 and sum(right) / len(right) > 0.97


def test_other_languages_are_not_accepted(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang")
    models = language_id.fit(docs.where("lang != 'de'"))
    told = docs.where("length(text) > 300").select("lang", language_id.language(models, docs["text"]).alias("t")).collect()
    foreign, own = ([r.t.accepted for r in told if (r.lang == "de") == is_foreign] for is_foreign in (True, False))
    assert np.mean(foreign) < 0.1 and np.mean(own) > 0.95


def test_all_texts_calibrate(spark):
    texts = [(f"{t} {'the cat ' * (i % 7)}{chr(97 + i % 26) * (i % 11)}", lang) for i in range(500) for lang, t in TEXTS]
    models = language_id.fit(spark.createDataFrame(texts, "text string, lang string"))
    needs, letters = models.needs([t for t, _ in texts])
    for k, name in enumerate(models.languages):
        own = [lang == name for _, lang in texts]
        assert models.usual[k] == pytest.approx(needs[own, k].mean(), rel=1e-9)
        surplus = (needs[own, k] - models.usual[k]) * np.sqrt(letters[own])
        assert models.limit[k] == pytest.approx(np.quantile(surplus, language_id.ACCEPTED), rel=1e-9)
