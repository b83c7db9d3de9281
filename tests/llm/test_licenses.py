import re
from itertools import product

import pytest

from siloscope.llm import queries
from siloscope.llm.license_markup import TemplateAutomaton, extract_words
from siloscope.llm.licenses import scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_prose, collect_records

# The copyright holders in these notices are fictional.
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE EXAMPLE CLUB ``AS IS''"""
ENDORSEMENT = """(c) Neither the name of Example Ltd. nor the names of its contributors
may be used to endorse or promote products derived from this software without specific
prior written permission."""

NOTICES = {
    BSD.format(""): ["bsd-2-clause"],
    BSD.format(ENDORSEMENT): ["bsd-3-clause"],
    BSD.format("").replace("must reproduce", "need not reproduce"): [],
    "// RELEASED under\n// the MIT licence": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "Licensed under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "available under a Creative Commons Attribution-ShareAlike 3.0 license": [
        "cc-by-sa-3.0"
    ],
    f"{generate_prose(2, 40_000)} Copyright 2020 Example Ltd. All rights reserved": [
        "all-rights-reserved"
    ],
    "Some rights reserved, all told.": [],
}


def expected_base(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    ngrams = (
        (pos, " ".join(words[pos : pos + size]))
        for size in (2, 3)
        for pos in range(len(words))
    )
    mentions = {(pos, phrases[ngram]) for pos, ngram in ngrams if ngram in phrases}
    return len(words), sorted(mentions)


def test_automaton_matches_equivalent_regex():
    automaton = TemplateAutomaton(
        "a <<beginOptional>> b <<beginOptional>> a <<endOptional>> <<endOptional>> "
        "<<var;name=x;match=c|b b>> <<var;name=y;words=0-2>> c"
    )
    pattern = re.compile("a(ba?)?(c|bb).{0,2}c")
    for text in map("".join, product("abc", repeat=7)):
        regex_spans = [
            (i, j) for j in range(8) for i in range(j) if pattern.fullmatch(text, i, j)
        ]
        actual_spans = automaton.spans(extract_words(" ".join(text)))
        covered = [
            pos for first, last in actual_spans for pos in range(first, last + 1)
        ]
        assert covered == sorted({pos for span in regex_spans for pos in range(*span)})


@pytest.mark.parametrize(
    "template",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<var>>",
        "<<var;name=x;words=0-3>>",
    ],
)
def test_rejects_invalid_markup(template):
    with pytest.raises(ValueError):
        TemplateAutomaton(template)


def test_mandatory_wording_must_match_exactly(spark):
    rows = collect_records(scan_licenses(documents(spark, list(NOTICES))))
    assert [[span["label"] for span in row["licenses"]] for row in rows] == list(
        NOTICES.values()
    )
    assert rows[-2]["licenses"][0] == {
        "label": "all-rights-reserved",
        "first_word": 40_000,
        "last_word": 40_006,
    }


def test_word_counts_and_mentions_match_reference_on_edge_cases(spark):
    near_misses = (
        "MIT_License mit-license submit license mit licenseé general\npublic LICENSE"
    )
    texts = [*EDGE_CASE_TEXTS, near_misses]
    for row, text in zip(
        collect_records(scan_licenses(documents(spark, texts))), texts, strict=True
    ):
        mentions = sorted(
            (span["first_word"], span["label"]) for span in row["mentions"]
        )
        assert (row["n_words"], mentions) == expected_base(text)


def test_license_report_matches_reference_on_sample_corpus(
    spark, corpus_dir, stored_texts
):
    rows = collect_records(queries.license_report(spark, corpus_dir))
    assert len(rows) == len(stored_texts)
    for row in rows:
        n_words, mentions = expected_base(stored_texts[row["doc_id"]])
        starts = [pos for pos, _ in mentions]
        labels = {label for _, label in mentions}
        assert (row["n_words"], row["n_base"]) == (n_words, len(mentions))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and (row["score"] > 0) == bool(
            row["labels"]
        )
    assert {"apache,apache-2.0", "cc-by-nc-4.0", "gpl,gpl-3.0"} <= {
        row["labels"] for row in rows
    }
