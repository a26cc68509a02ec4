"""Find licence notices in texts with an ordered set of signature rules.

Texts are read as words, so signs and line breaks inside a notice do not matter. A
rule is a regular expression over consecutive words. Most texts hold none of the
few keywords, and rules only run where their keyword occurs. Detections that lie
within another one are dropped: "gpl" inside "gnu gpl version 3 or later". Of
detections over the same words, the rule that stands first wins.

Base phrases are always reported with all their places. A null or empty text has no
words and no labels. Everything runs row by row as DataFrame expressions, without
any shuffle; repeated rows get equal results.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.llm.texts import fold_ascii, let, whole_text

#: Phrases whose places are counted, and their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Licence names as they are written out: label, words, versions.
NAMED = (
    ("apache", "apache(?: software)? license", ("1.0", "1.1", "2.0")), ("mpl", "mozilla public license", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse public license", ("1.0", "2.0")), ("cddl", "common development and distribution license", ("1.0", "1.1")),
    ("artistic", "artistic license", ("1.0", "2.0")), ("eupl", "european union public licen[cs]e", ("1.1", "1.2")),
    ("ofl", "open font license", ("1.0", "1.1")), ("odbl", "open database license", ("1.0",)),
    ("boost", "boost software license", ("1.0",)), ("gfdl", "gnu free documentation license", ("1.1", "1.2", "1.3")),
    ("gpl", "(?:gnu )?general public license", ("1", "2", "3")), ("agpl", "(?:gnu )?affero general public license", ("1", "3")),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public license", ("2", "2.1", "3")),
    ("cc0", "cc0", ("1.0",)), ("0bsd", "0bsd", ()), ("mit", "mit licen[cs]e", ()), ("isc", "isc licen[cs]e", ()), ("zlib", "zlib licen[cs]e", ()), ("wtfpl", "wtfpl", ()),
    ("unlicense", "this is free and unencumbered software released into the public domain", ()),
    ("public-domain", "(?:in|into|to) the public domain", ()), ("copyright", r"copyright (?:c )?(?:19|20)\d\d", ()),
    ("bsd-2-clause", "(?:bsd 2 clause|2 clause bsd)", ()), ("bsd-3-clause", "(?:bsd 3 clause|3 clause bsd)", ()),
    ("bsd-4-clause", "(?:bsd 4 clause|4 clause bsd)", ()), ("bsd", "bsd (?:style )?licen[cs]e", ()),
    ("postgresql", "postgresql licen[cs]e", ()), ("psf", "python software foundation licen[cs]e", ("2",)),
    ("busl", "business source licen[cs]e", ("1.1",)), ("sspl", "server side public licen[cs]e", ("1",)),
    ("elastic", "elastic licen[cs]e", ("2.0",)), ("cecill", "cecill", ("2.0", "2.1")), ("cecill-b", "cecill b", ()), ("cecill-c", "cecill c", ()),
    ("odc-by", "open data commons attribution licen[cs]e", ("1.0",)), ("proprietary", "proprietary and confidential", ()),
)
#: Wording of licence texts and of the headers that refer to them: label, keyword, words.
WORDING = (
    ("mit", "permission", "permission is hereby granted free of charge"),
    ("boost", "permission", "permission is hereby granted free of charge to any person or organization"),
    ("ofl", "permission", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "permission", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee "
                          "is hereby granted provided that"),
    ("0bsd", "permission", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee "
                           "is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd-3-clause", "neither the name", "neither the names? of (?:[^ ]+ ){1,15}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("zlib", "express or implied", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("wtfpl", "want to public license", "do what the fuck you want to public license"),
)
#: Tags of SPDX that differ from the label.
SPDX = {"boost": "bsl"}
CC_TERMS = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s"}
CC_KINDS = ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
#: A rule's keyword is the first of these in its pattern.
KEYWORDS = ("cc", "creative commons", "creativecommons", "postgresql", "python software", "business source", "server side public",
            "elastic", "cecill", "open data commons", "proprietary", "apache", "spdx", "gnu", "gpl", "general public", "public domain", "copyright", "mozilla", "eclipse",
            "common development", "artistic", "european union", "open font", "open database", "boost", "mit", "isc",
            "zlib", "wtfpl", "bsd", "reserved", "permission", "redistribution", "neither the name", "advertising materials",
            "express or implied", "want to public license")


def rules() -> list[dict]:
    """All rules in order: label, pattern, keyword, weight (how surely the text is licensed so)."""
    found = []

    def add(label: str, pattern: str, weight: float, keyword: str | None = None) -> None:
        keyword = keyword or next(k for k in KEYWORDS if k in pattern)
        found.append({"label": label, "pattern": pattern, "keyword": keyword, "weight": weight})

    def versions(label: str, words: str, known: tuple[str, ...], keyword: str | None = None) -> None:
        for v in sorted(known, reverse=True):
            number = v.replace(".", " ")
            exact = f"{words} (?:version |v )?v?{number}"
            if label in ("gpl", "lgpl", "agpl"):
                exact += "" if "." in v else "(?: 0)?"
                add(f"{label}-{v}-or-later", f"{exact} (?:or|and) (?:any )?later", 0.95, keyword)
                add(f"{label}-{v}-only", f"{exact} only", 0.95, keyword)
            add(f"{label}-{v}", exact, 0.95, keyword)
        add(label, words, 0.8, keyword)

    for kind in CC_KINDS:
        terms = kind.split("-")
        known = ("1.0", "2.0", "2.5", "3.0", "4.0")
        versions(f"cc-{kind}", f"cc {' '.join(terms)}", known)
        versions(f"cc-{kind}", f"creativecommons org licenses {' '.join(terms)}", known)
        versions(f"cc-{kind}", "creative commons " + " ".join(CC_TERMS[t] for t in terms), known)
    for label, words, known in NAMED:
        versions(label, words, known, "general public" if "general public" in words else None)
        versions(label, f"spdx license identifier {SPDX.get(label, label.replace('-', ' '))}", known, "spdx")
        if label in ("gpl", "lgpl", "agpl"):
            published = f"{words} as published by the free software foundation (?:either )?version"
            for v in known:
                header = f"{published} {v.replace('.', ' ')}(?: 0)?(?: of the license)?"
                add(f"{label}-{v}-or-later", f"{header} or (?:at your option )?any later version", 0.95, "general public")
                add(f"{label}-{v}", header, 0.95, "general public")
    for label, keyword, words in WORDING:
        add(label, words, 0.95, keyword)
    for label in ("gpl", "lgpl", "agpl"):
        versions(label, f"(?:gnu )?{label}", ("2", "2.1", "3"), "gpl")
    for phrase, label in BASE.items():
        add(label, phrase, 0.5)
    return found


def spaced_words(text: Column) -> Column:
    """``. `` and the words of a text in lower case, each followed by one space."""
    words = F.regexp_replace(fold_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.regexp_replace(F.concat(F.lit(". "), words, F.lit(" ")), "  +", " ")


def _places(words: Column, pattern: Column | str) -> Column:
    """[start, end) in words of each match of a pattern."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    starts = F.regexp_replace(words, F.concat(F.lit("(?<= )(?="), pattern, F.lit(" )")), F.lit("\u0001"))
    lengths = F.regexp_extract_all(words, F.concat(F.lit("(?<= )(?=("), pattern, F.lit(") )")), F.lit(1))
    marked = F.filter(F.transform(F.split(starts, " "), lambda w, i: F.when(w.startswith("\u0001"), i - 1)),
                      lambda i: i.isNotNull())
    return F.zip_with(marked, lengths, lambda i, m: F.struct(
        i.alias("first"), (i + F.size(F.split(m, " "))).alias("end")))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda p: F.struct(p["first"].alias("first"), F.lit(label).alias("label")))


DETECTION = "first int, end int, rank int, label string, weight double"


def _outermost(found: Column) -> Column:
    """Detections that no other one contains."""
    in_order = F.array_sort(F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["end"]).alias("back"), d["rank"].alias("rank"), d["label"].alias("label"),
        d["weight"].alias("weight"))))
    start = F.struct(F.lit(0).alias("reach"), F.array().cast(f"array<struct<{DETECTION}>>").alias("kept"))
    return F.aggregate(in_order, start, lambda done, d: F.when(-d["back"] <= done["reach"], done).otherwise(F.struct(
        (-d["back"]).alias("reach"), F.concat(done["kept"], F.array(F.struct(
            d["first"].alias("first"), (-d["back"]).alias("end"), d["rank"].alias("rank"),
            d["label"].alias("label"), d["weight"].alias("weight")))).alias("kept"))))["kept"]


def detections(words: Column) -> Column:
    """The detections in ``spaced_words`` after suppression."""
    table = F.from_json(F.lit(json.dumps([r | {"rank": i} for i, r in enumerate(rules())])),
                        "array<struct<label:string,pattern:string,keyword:string,weight:double,rank:int>>")
    keywords = F.array(*map(F.lit, KEYWORDS))
    held = F.filter(keywords, lambda k: F.contains(words, k))
    found = let(held, lambda held: F.when(F.size(held) == 0, F.array().cast(f"array<struct<{DETECTION}>>")).otherwise(
        F.flatten(F.transform(
            F.filter(table, lambda r: F.array_contains(held, r["keyword"])
                     & F.rlike(words, F.concat(F.lit(" (?:"), r["pattern"], F.lit(") ")))),
            lambda r: F.transform(_places(words, r["pattern"]), lambda p: F.struct(
                p["first"].alias("first"), p["end"].alias("end"), r["rank"].alias("rank"), r["label"].alias("label"),
                r["weight"].alias("weight")))))))
    return _outermost(found)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document.

    Columns: doc_id, n_words, n_base (places of base phrases), first_word and last_word (their first and last
    start, or null), base_labels, labels (both comma-joined), score (0 to 1), detections.
    """
    def judged(words: Column) -> Column:
        base = F.flatten(F.array(*(_labelled(_places(words, phrase), label) for phrase, label in BASE.items())))
        has_base = F.rlike(words, F.lit(f" (?:{'|'.join(BASE)}) "))
        empty = F.array().cast("array<struct<first:int,label:string>>")
        return F.struct((F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1)
                        .cast("long").alias("n_words"),
                        F.when(has_base, base).otherwise(empty).alias("base"), detections(words).alias("detections"))

    judged_docs = docs.select(F.col(id_col).alias("doc_id"),
                              let(spaced_words(whole_text(docs[text_col])), judged).alias("found"))
    base, every = F.col("found.base"), F.col("found.detections")
    return judged_docs.select(
        "doc_id", "found.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).cast("long").alias("first_word"),
        F.array_max(base["first"]).cast("long").alias("last_word"), _joined(base["label"]).alias("base_labels"),
        _joined(F.concat(base["label"], every["label"])).alias("labels"),
        F.coalesce(F.array_max(every["weight"]), F.lit(0.0)).alias("score"), every.alias("detections"))
