"""Filters on small made-up rows, and the toxicity model on labels it has not seen."""

import pytest

from streamward.llm import decontaminate, licenses, queries, toxicity, url_filter

QUESTION = "Every morning Anna buys 12 apples and 5 pears for 3 dollars, then Anna eats 5 pears at home with friends."


def test_leaks(spark):
    items = spark.createDataFrame([(1, QUESTION), (2, "too short"), (3, None)], "item_id long, text string")
    changed = QUESTION.replace("Anna", "Boris").replace("12", "40").replace("5", "8")
    mixed = changed.replace("eats 8", "eats 9").replace("then Boris", "then Carla").replace("3 dollars", "8 dollars")
    docs = spark.createDataFrame([(1, f"Intro text. {QUESTION} And more."), (2, f"So it goes. {changed}"), (3, mixed),
                                  (4, "Every morning Anna buys bread."), (5, None), (6, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, items).collect()}
    assert set(found) == {1, 2} and all(r.item_id == 1 for r in found.values())
    assert found[2].slot_agreement == 1.0
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()) == [3, 4, 5, 6]


def test_short_and_unspaced_items(spark):
    question, table = "この店で一番安いりんごはいくらですか。", " ".join(str(n) for n in range(400))
    items = [(1, question), (2, "Name two rivers."), (3, table), (4, "..."), (5, "x" * 1200 + " a b c d e")]
    docs = [(1, f"前の文。{question}"), (2, "Geography\nname two rivers\n"), (3, "Please name two rivers in a sentence."), (4, f"Numbers: {table} " * 40),
            (5, "x" * 1199 + "y a b c d e"), (6, None)]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(1, 1), (2, 2)}
    assert not {r.doc_id for r in found} & {3, 5, 6}


def test_leaks_with_renamed_sentence_openers(spark):
    # Invented questions; the documents ask them again about other people.
    item = "Anna has 12 apples. Ben gives her 7 more. Carl takes 4 of them. How many apples does Anna have now?"
    formal = "Yesterday Mr. Smith sold 3 old lamps. Mr. Jones bought all of them. What did Mr. Jones pay for the lamps?"
    renamed = item.replace("Anna", "Dora").replace("Ben", "Emil").replace("Carl", "Frida").replace("12", "30")
    docs = [(1, item), (2, renamed), (3, formal.replace("Smith", "Brown").replace("Jones", "Miller")),
            (4, "They ask how many there are and what it costs."), (5, "Paris is the capital city of a country."),
            (6, "so what is the capital city of a country")]
    items = [(1, item), (2, formal), (3, "What is the capital city?")]
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 2), (6, 3)}


def test_licenses(spark):
    rows = [(1, "Licensed under CC-BY-NC 4.0. All rights\nreserved."), (2, "GNU General Public License version 3 or later"),
            (3, None), (4, "cc by cc by"), (5, "the mitten")]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    short = {d: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for d, r in got.items()}
    assert short == {1: (10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved"),
                     2: (8, 1, 1, 1, "gpl", "gpl,gpl-3-or-later"), 3: (0, 0, None, None, "", ""),
                     4: (4, 2, 0, 2, "cc-by", "cc-by"), 5: (2, 0, None, None, "", "")}
    assert got[5].score == 0 < got[4].score <= 1


@pytest.mark.parametrize("text, label", [
    ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: ISC", "isc"), ("SPDX-License-Identifier: Zlib", "zlib"),
    ("SPDX-License-Identifier: Unlicense", "unlicense"), ("SPDX-License-Identifier: CC0-1.0", "cc0-1.0"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3-clause"), ("SPDX-License-Identifier: BSL-1.0", "boost-1.0"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2-or-later"), ("GPL-2.0-or-later", "gpl-2-or-later"),
    ("LGPL-2.1-only", "lgpl-2.1-only"), ("AGPL-3.0", "agpl-3"),
    ("Released under the MIT licence", "mit"), ("a BSD-style license", "bsd"), ("PostgreSQL License", "postgresql"),
    ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"), ("Python Software Foundation License", "psf"),
    ("Business Source License 1.1", "busl-1.1"), ("Server Side Public License", "sspl"), ("Elastic License 2.0", "elastic-2.0"),
    ("CeCILL-B", "cecill-b"), ("Open Data Commons Attribution License", "odc-by"), ("Proprietary and confidential.", "proprietary"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice", "isc"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the "
     "License, or (at your option) any later version.", "gpl,gpl-3-or-later")])
def test_licence_wording_and_tags(spark, text, label):
    assert licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == label


def test_urls(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("block", "com", "/de/")]
    pages = [(1, "HTTP://B.A.org/x/1?q"), (2, "http://a.org/y"), (3, "https://ba.org"), (4, "http://spam.net/p/#t"),
             (5, "http://spam.net/q"), (6, None), (7, "no scheme"), (8, "http://x.com/de/1")]
    listed = spark.createDataFrame([("http://Spam.net/p",), (None,), ("http://spam.net/p/",)], "url string")
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules, listed).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("b.a.org", "/x/1", "a.org/x/", "block"), 2: ("a.org", "/y", "org/", "allow"), 3: ("ba.org", "", None, "allow"),
        4: ("spam.net", "/p/", None, "block"), 5: ("spam.net", "/q", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("x.com", "/de/1", "com/de/", "block")}


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = sum(r.predicted == r.toxic for r in rows)
    caught = [r.predicted for r in rows if r.toxic]
    assert right / len(rows) > 0.96 and sum(caught) / len(caught) > 0.75


@pytest.mark.parametrize("rows", [[], [("fine text", 0)]])
def test_toxicity_without_examples(spark, rows):
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    docs = spark.createDataFrame([(None,), ("",), ("any. text",)], "text string")
    assert all(r.s.score < 0.5 and r.s.worst_start is None
               for r in docs.select(toxicity.toxicity(model, docs["text"]).alias("s")).collect())
