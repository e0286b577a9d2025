"""Test licence detection against a brute-force search and on realistic notice text."""

from __future__ import annotations

import random

import pytest

from tests.compare import collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_with_ids,
    generate_text,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.licences import with_licences
from tillhouse.llm.notices import NOTICES, Notice


def test_indexed_search_matches_brute_force(spark):
    rng = random.Random(9)
    phrases = [rng.choices("abcd", k=rng.randint(1, 4)) for _ in range(12)]
    tokenized_docs = [rng.choices("aaabbcde", k=rng.randint(0, 60)) for _ in range(100)]
    notices = [Notice("any", f"e [{' '.join(phrase)}]") for phrase in phrases]
    actual = collect_records(
        with_licences(
            create_docs_with_ids(spark, map("-".join, tokenized_docs)), notices
        ),
        "doc_id",
    )
    for row, words in zip(actual, tokenized_docs):
        assert [(match["start"], match["notice"]) for match in row["matches"]] == [
            (start, notice_index)
            for start in range(len(words))
            for notice_index, phrase in enumerate(phrases)
            if words[start : start + len(phrase)] == phrase
        ]


def test_each_notice_fully_matches_its_own_wording(spark):
    texts = [f"# {notice.wording.upper()}".replace(" ", "\n# ") for notice in NOTICES]
    for notice_index, row in enumerate(
        collect_records(with_licences(create_docs_with_ids(spark, texts)), "doc_id")
    ):
        assert [m["score"] for m in row["matches"] if m["notice"] == notice_index] == [
            1.0
        ]


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    expected_labels = {
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "Licensed now under the Apache License (ASL), Version 2.0": [
            "apache",
            "apache-2.0",
        ],
        "See apache_license.": ["apache"],
        "The Apache License is older than any of the tools for Web 2.0": ["apache"],
        "Licensed under the Apache Software License, Version 2.0.": [],
        "GNU Lesser General Public License, version 3": ["lgpl"],
        "CC BY-NC 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by",
            "cc-by-nc",
        ],
        "MİT License, émit license, MIT Licenses": [],
    }
    actual = collect_records(
        with_licences(create_docs_with_ids(spark, expected_labels)), "doc_id"
    )
    assert {row["text"]: row["labels"] for row in actual} == expected_labels
    assert (
        actual[0]["score"]
        == actual[1]["score"]
        == 1
        > actual[2]["score"]
        > actual[4]["score"]
        == 0
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = f"{generate_text(random.Random(9), 200_000)} {'cc by ' * 5000}"
    rows = [
        (1, "MIT license"),
        (1, "MIT license"),
        (2, None),
        (3, ""),
        (None, long_text),
    ]
    actual = collect_records(
        with_licences(add_conflicting_columns(table(spark, rows), "labels")), "doc_id"
    )
    counts = [(row["n_words"], len(row["matches"])) for row in actual]
    assert counts == [(2, 1), (2, 1), (0, 0), (0, 0), (210_000, 5000)]
    assert_conflicting_columns_preserved(actual)
    assert collect_records(with_licences(table(spark, []))) == []


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="needs a key phrase"):
        with_licences(table(spark, []), [Notice("vague", "some rights reserved")])
