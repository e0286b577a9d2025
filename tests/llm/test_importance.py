"""Test the held-out accuracy and sampling distribution of importance resampling."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.compare import collect_as_map, collect_records
from tests.llm.corpus import (
    LABEL_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_low_quality_text,
    create_docs_with_ids,
    generate_text,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.importance import (
    N_BUCKETS,
    fit,
    log_weight,
    count_ngrams,
    resample,
    resample_by_quality,
)

# Synthetic toxic word stems. Each can be combined with any of the suffixes.
TOXIC_STEMS = ("grolk", "snarv", "twirx")
SUFFIXES = ("", "s", "ish", "ing!", "ER,")


def generate_toxic_text(rng, n_words, endings=SUFFIXES):
    words = generate_text(rng, n_words).split(" ")
    for index in rng.sample(range(n_words), max(3, n_words // 50)):
        words[index] = rng.choice(TOXIC_STEMS) + rng.choice(endings)
    return " ".join(words)


@pytest.fixture(scope="module")
def judged_for_abuse(spread_out):
    """Return scored rows grouped by `kind`. Only kinds ending in 'example' are labelled."""
    rng = random.Random(6)
    duplicated_text = f"{generate_toxic_text(rng, 150)} harbour lantern meadow"
    texts_by_kind = {
        "clean example": [generate_text(rng, rng.randint(20, 200)) for _ in range(300)],
        "toxic example": [
            generate_toxic_text(rng, rng.randint(20, 200)) for _ in range(40)
        ],
        "copied toxic example": [
            replace_random_words(rng, duplicated_text, n % 2) for n in range(60)
        ],
        "clean": [generate_text(rng, rng.randint(20, 200)) for _ in range(200)],
        "toxic": [generate_toxic_text(rng, n) for n in (20, 50, 200, 1000, 50_000)],
        "inflected": [
            generate_toxic_text(rng, 100, endings=["ery", "oid"]) for _ in range(5)
        ],
        "bystander": [f"{generate_text(rng, 30)} harbour lantern meadow"],
        "passing mention": [f"{generate_text(rng, 5000)} {TOXIC_STEMS[0]}"],
        "wordless": [None, "", " \n"],
    }
    samples = [(text, kind) for kind, texts in texts_by_kind.items() for text in texts]
    rows = [(n, *sample) for n, sample in enumerate(samples)]
    labels = [
        (n, 1, int("toxic" in kind)) for n, _, kind in rows if kind.endswith("example")
    ]
    docs = table(spread_out, rows, "doc_id long, text string, kind string")
    scored_df = resample_by_quality(
        add_conflicting_columns(docs, "toxicity"),
        table(spread_out, labels, LABEL_SCHEMA),
    )
    scored_rows = collect_records(scored_df, "doc_id")
    assert_conflicting_columns_preserved(scored_rows)
    return {
        kind: [row for row in scored_rows if row["kind"] == kind]
        for kind in texts_by_kind
    }


@pytest.mark.parametrize("kind", ["toxic", "inflected"])
def test_drops_toxic_texts_regardless_of_length_or_suffix(judged_for_abuse, kind):
    assert all(
        row["toxicity"] > 0.9 and not row["kept"] for row in judged_for_abuse[kind]
    )


@pytest.mark.parametrize("kind", ["clean", "bystander", "passing mention"])
def test_keeps_benign_texts_that_share_words_with_toxic_texts(judged_for_abuse, kind):
    assert all(row["toxicity"] < 0.5 and row["kept"] for row in judged_for_abuse[kind])


def test_blank_texts_have_null_toxicity(judged_for_abuse):
    actual = [(row["toxicity"], row["kept"]) for row in judged_for_abuse["wordless"]]
    assert actual == [(None, False)] * 3


def test_keeps_all_documents_when_toxic_labels_are_noise(spark):
    rng = random.Random(6)
    docs = create_docs_with_ids(spark, [generate_text(rng, 100) for _ in range(300)])
    labels = table(spark, [(n, 1, int(n % 5 == 0)) for n in range(200)], LABEL_SCHEMA)
    assert {
        (r["toxicity"], r["kept"])
        for r in collect_records(resample_by_quality(docs, labels))
    } == {(0, True)}


def test_quality_filter_generalizes_to_unlabelled_documents(spread_out):
    rng = random.Random(6)
    is_high_quality = [n % 5 > 0 for n in range(600)]
    word_counts = [rng.randint(20, 200) for _ in is_high_quality]
    texts = [
        generate_text(rng, n) if high_quality else generate_low_quality_text(rng, n, n)
        for n, high_quality in zip(word_counts, is_high_quality)
    ]
    labels = table(
        spread_out, [(n, int(is_high_quality[n]), 0) for n in range(200)], LABEL_SCHEMA
    )
    scored_df = resample_by_quality(
        create_docs_with_ids(spread_out, texts), labels, max_examples=100
    )
    kept_by_id = collect_as_map(scored_df, "doc_id", "kept")
    assert sum(kept_by_id[n] == is_high_quality[n] for n in range(200, 600)) >= 396


def test_weight_equals_full_text_likelihood_ratio(spark):
    rng = random.Random(6)
    texts = [generate_low_quality_text(rng, 50, 1), generate_text(rng, 400_000), "one"]
    log_ratios = fit(
        create_docs_with_ids(spark, texts[1:]), create_docs_with_ids(spark, texts)
    )
    weighted_df = create_docs_with_ids(spark, texts).withColumn(
        "weight", log_weight("text", log_ratios)
    )
    for row in collect_records(weighted_df):
        counts = count_ngrams(create_docs_with_ids(spark, [row["text"]]))
        assert counts.sum() == 5 * len(row["text"].split())
        assert row["weight"] == pytest.approx(counts @ log_ratios)


def test_samples_documents_in_proportion_to_weight(spark):
    # Each word yields five n-grams, so with these ratios each word triples the weight.
    log_ratios = np.full(N_BUCKETS, math.log(3) / 5)
    docs = create_docs_with_ids(spark, ["light", "heavy one"] * 10_000)
    sampled_rows = collect_records(
        resample(docs, log_ratios, max_share=0.05).filter("kept"), "doc_id"
    )
    assert len(sampled_rows) == 1000
    assert sum(row["text"] == "light" for row in sampled_rows) == pytest.approx(
        255, abs=45
    )
    repartitioned_sample_df = resample(
        docs.repartition(3), log_ratios, max_share=0.05
    ).filter("kept")
    assert collect_records(repartitioned_sample_df, "doc_id") == sampled_rows


def test_handles_edge_case_rows_without_clean_examples(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "d e"),
    ]
    labels = table(
        spark,
        [(1, 1, None), (1, 0, 0), (2, None, 0), (9, 1, 0), (None, 1, 0)],
        LABEL_SCHEMA,
    )
    docs = add_conflicting_columns(table(spark, rows), "kept")
    actual = collect_records(resample_by_quality(docs, labels), "doc_id", "text")
    assert [row["kept"] for row in actual] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert [row["log_weight"] for row in actual] == [0, 0, 0, None, None, None, 0]
    assert actual[0] == actual[1]
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert (
        collect_records(
            resample_by_quality(table(spark, []), table(spark, [], LABEL_SCHEMA))
        )
        == []
    )
