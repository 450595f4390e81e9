import re

import pytest

from caseflow.llm import licenses, queries

NOTICES = {  # what the tables' notices say
    "Licensed under the Apache License, Version 2.0.": "apache", "Released under the MIT License.": "mit",
    "This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under CC BY-NC 4.0.": "cc-by-nc",
}


@pytest.fixture(scope="module")
def model():
    return licenses.train([f"made up words number {k} about a house and its garden" for k in range(300)])


def test_every_notice_of_the_table_is_found(spark, sf001):
    rows = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r["doc_id"]: r for r in queries.document_licenses(spark, sf001).collect()}
    assert got.keys() == rows.keys()
    for doc, text in rows.items():
        want = sorted((m.start(), f"{family}:{m.start()}:{m.end()}") for notice, family in NOTICES.items() for m in re.finditer(re.escape(notice), text))
        assert got[doc]["spans"] == ",".join(s for _, s in want), doc


def test_notices_in_other_words_and_long_paragraphs(model):
    def families(text):
        return [f for f, *_ in licenses.scan(model, text, 0.5)]

    assert families("Copyright 2020 A. Permission is hereby granted, free of charge, to any person obtaining a copy of this software") == ["mit"]
    assert families("GNU Lesser General Public License") == ["lgpl"]
    assert families("He holds a driving license.\nThe Apache people\nterms of the license") == []
    assert families("word " * 70_000 + "released under the MIT License " + "word " * 500) == ["mit"]


def test_several_licences_in_one_sentence(model):
    text = "Licensed under either of Apache License, Version 2.0 or MIT license"
    assert [n[:3] for n in licenses.scan(model, text, 0.5)] == [("apache", 0, len(text)), ("mit", 0, len(text))]


def test_a_notice_is_found_wherever_it_starts(model):
    notice = licenses.TEMPLATES["isc"][1]
    assert all([f for f, *_ in licenses.scan(model, "word " * n + notice + " word" * 40, 0.5)] == ["isc"] for n in range(50))


def test_wrapped_notices_without_a_title(model):
    wrapped = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n{}of this software and associated documentation files",
        "bsd": "Redistribution and use in source and binary forms, with or without\n{}modification, are permitted provided that",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\n{}purpose with or without fee is hereby granted",
    }
    for family, text in wrapped.items():
        for mark in ("", " * ", "# ", "% "):
            notice = text.format(mark)
            got = licenses.scan(model, f"{mark}Some words\n{mark}\n{mark}{notice}\n{mark}\n{mark}more", 0.5)
            assert [f for f, *_ in got] == [family] and got[0][2] - got[0][1] == len(notice)
    assert licenses.scan(model, "# the MIT\n#\n# License", 0.5) == []


def test_the_sample_does_not_depend_on_the_order_of_rows(texts):
    rows = [(k, f"made up text {k % 40}") for k in range(80)] + [(99, "the MIT License")]
    one, other = (licenses._sample(texts(r), 10) for r in (rows, rows[::-1]))
    assert one == other and len(set(one)) == 10


def test_odd_rows(texts):
    got = licenses.find_licenses(texts([(1, None), (2, ""), (3, "\n \n"), (None, "é\nMIT License"), (4, "x")]))
    assert {r["doc_id"]: [tuple(n)[:3] for n in r["notices"]] for r in got.collect()} == {1: [], 2: [], 3: [], None: [("mit", 2, 13)], 4: []}
    assert licenses.find_licenses(texts([])).count() == 0
