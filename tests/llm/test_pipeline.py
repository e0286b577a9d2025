"""Stage-by-stage tests of the pipeline on a corpus with injected data quality issues."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import collect_records
from tests.llm.corpus import (
    LABEL_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_low_quality_text,
    generate_text,
    split_words,
    table,
    add_conflicting_columns,
)
from tests.llm.test_tokens import both_encoders
from tillhouse.llm.storage import materialize_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "to ba ri sa mu"
CLEAN = range(90)
JUNK = range(90, 105)
COPY = 105
NEAR_COPY = 106
LONG = 107
# Enough copies of one document in its source for its only line to count as boilerplate.
CROWD = range(110, 115)


def write_corpus(spark, corpus_dir, rows, labels):
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "kept", "n_lines", "component_id", "epoch"
    )
    pq.write_table(docs.toArrow(), corpus_dir / "documents.parquet")
    pq.write_table(
        table(spark, labels, LABEL_SCHEMA).toArrow(), corpus_dir / "labels.parquet"
    )
    return docs


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input records, followed by the output records of each stage."""
    rng = random.Random(11)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(rng, 150) + f"\n{FOOTER}" * (n % 2) for n in CLEAN]
    texts += [generate_low_quality_text(rng, 150, n) for n in JUNK]
    texts += [
        texts[0],
        replace_random_words(rng, texts[2], 2),
        generate_text(rng, 30_000),
        None,
        "",
    ]
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    rows += [rows[4], (None, generate_text(rng, 150), "en", "b", 0)]
    rows += [(n, *rows[6][1:]) for n in CROWD]
    labels = [(n, int(n in CLEAN), 0) for n in range(0, COPY, 2)]
    results = [write_corpus(spark, corpus_dir, rows, labels)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize_table(stage(spark, results[-1], str(corpus_dir))))
    return [collect_records(result, "doc_id") for result in results]


def ids(rows):
    return [row["doc_id"] for row in rows]


def test_filters_low_quality_and_empty_documents(outputs):
    assert ids(outputs[1]) == [
        *sorted([*CLEAN, 4]),
        COPY,
        NEAR_COPY,
        LONG,
        *CROWD,
        None,
    ]


def test_boilerplate_removal_strips_only_footer(outputs):
    expected = [row["text"].removesuffix(f"\n{FOOTER}") for row in outputs[1]]
    assert [row["text"] for row in outputs[2]] == expected


def test_deduplication_keeps_one_document_per_group(outputs):
    assert ids(outputs[3]) == [*CLEAN, LONG, None]


def test_mixing_reweights_sources(outputs):
    before, after = Counter(), Counter()
    for word_counts, rows in ((before, outputs[3]), (after, outputs[4])):
        for row in rows:
            word_counts[row["source"]] += len(split_words(row["text"]))
    # Three epochs of b fall short of its one-third share, so a and null split the remainder 1:3.
    remaining_words = before.total() - 3 * before["b"]
    targets = {
        "a": remaining_words / 4,
        "b": 3 * before["b"],
        None: remaining_words * 3 / 4,
    }
    assert after == pytest.approx(targets, abs=0.5)


def test_token_ids_decode_to_mixed_corpus(outputs):
    decoded = both_encoders("bpe")[2].decode([row["token_ids"] for row in outputs[5]])
    assert sorted(decoded) == sorted(row["text"] for row in outputs[4])


def test_stages_preserve_input_columns(outputs):
    for rows in outputs[1:5]:
        assert list(rows[0]) == list(outputs[0][0])
        assert all(row["n_chars"] == len(row["text"]) for row in rows)
        assert {
            rows[0][name] for name in ("kept", "n_lines", "component_id", "epoch")
        } == {"mine"}
    assert_conflicting_columns_preserved(outputs[5])


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
