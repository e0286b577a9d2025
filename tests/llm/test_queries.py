"""Test queries on the sample corpus against SQL definitions, Python references or labels."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal, collect_as_map, collect_records, run_sql
from tests.llm.corpus import split_words
from tests.llm.test_repeats import remove_repeats_reference
from tests.llm.test_tokens import both_encoders
from tillhouse.cli import SUCCEEDED, main
from tillhouse.llm import queries, statements
from tillhouse.llm.__main__ import JOBS
from tillhouse.llm.importance import resample_by_quality


@pytest.fixture(scope="module")
def documents(small_dir):
    return pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS),
        (queries.texts_without_boilerplate, statements.TEXTS_WITHOUT_BOILERPLATE),
        (queries.quality_verdicts, statements.QUALITY_COUNTS),
        (queries.licence_findings, statements.NAMED_LICENCES),
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_definition(spark, small_dir, query, statement):
    expected = run_sql(statement, small_dir)
    assert_tables_equal(query(spark, small_dir).select(expected.column_names), expected)


def test_repeated_passages_match_reference(spark, small_dir, documents):
    actual = collect_records(queries.repeated_passages(spark, small_dir), "doc_id")
    assert [
        (r["n_bytes"] - r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in actual
    ] == [
        (len(kept_bytes), len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for spans, kept_bytes in remove_repeats_reference(
            [row["text"] for row in documents], 100
        )
    ]


def test_job_runs_from_cli(spark, small_dir, documents, tmp_path):
    options = [
        "--corpus-dir",
        small_dir,
        "--output",
        str(tmp_path / "out"),
        "--show",
        "0",
    ]
    assert main(["document_sketches", *options], JOBS) == SUCCEEDED
    written_ids = pq.read_table(tmp_path / "out")["doc_id"].to_pylist()
    assert sorted(written_ids) == [row["doc_id"] for row in documents]


def test_mix_meets_source_targets(spark, small_dir, documents):
    actual = collect_records(queries.mix_usage(spark, small_dir), "doc_id")
    sampled_words = Counter()
    for row in actual:
        sampled_words[row["source"]] += row["taken"]
    targets = {row["source"]: row["target"] for row in actual}
    assert [row["size"] for row in actual] == [
        len(split_words(row["text"])) for row in documents
    ]
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in actual))
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_token_ids_match_sentencepiece(spark, small_dir, documents):
    actual = collect_records(queries.encoded_documents(spark, small_dir), "doc_id")
    reference = both_encoders("bpe")[2]
    assert [row["token_ids"] for row in actual] == reference.encode(
        [d["text"] for d in documents]
    )
    assert all(row["round_trips"] for row in actual)


# The smaller corpus has enough toxic examples in only one of its four languages.
@pytest.mark.parametrize(("size", "toxic_kept"), [("sf0.01", 0.5), ("sf0.1", 0.03)])
def test_classifier_accuracy_on_held_out_labels(spark, data_dir, size, toxic_kept):
    corpus_dir = f"{data_dir}/{size}"
    docs, labels = (
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    predictions = resample_by_quality(docs, labels.filter("doc_id % 2 = 0"))
    held_out = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id").selectExpr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 1 THEN 'clean' ELSE 'junk' END AS kind",
        "int(kept) AS kept",
    )
    pass_rates = collect_as_map(
        held_out.groupBy("kind").avg("kept"), "kind", "avg(kept)"
    )
    assert (
        pass_rates["clean"] >= 0.99
        and pass_rates["junk"] <= 0.05
        and pass_rates["toxic"] <= toxic_kept
    )
