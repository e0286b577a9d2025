"""Test line deduplication on sites small enough to compute line frequencies by hand."""

from __future__ import annotations

from tests.compare import collect_as_map, collect_records
from tests.llm.corpus import (
    TEXT_WITH_SOURCE_SCHEMA,
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.boilerplate import strip_boilerplate


def test_removes_line_only_from_sites_where_it_exceeds_max_share(spread_out):
    pages = [
        ("menu\nfirst\nhalf\n\n menu\t", "a", "first\nhalf\n"),
        ("second\nmenu\r\nhalf\nsecond", "a", "second\nhalf\nsecond"),
        ("menu", "a", ""),
        ("Menu\nown\nown\nown", "a", "Menu\nown\nown\nown"),
        ("menu\n", "b", "menu\n"),
        ("other\n", "b", "other\n"),
        ("alone", "c", "alone"),
    ]
    docs = table(
        spread_out,
        [(n, *page[:2]) for n, page in enumerate(pages)],
        TEXT_WITH_SOURCE_SCHEMA,
    )
    actual = collect_records(
        strip_boilerplate(docs, max_share=0.5, min_pages=2), "doc_id"
    )
    assert [row["text"] for row in actual] == [
        expected_text for *_, expected_text in pages
    ]
    assert [(row["n_lines"], row["n_dropped"]) for row in actual[:3]] == [
        (5, 2),
        (4, 1),
        (1, 1),
    ]


def test_preserves_boilerplate_only_pages_when_may_empty_is_false(spark):
    texts = ["menu\n\nstory\n"] * 3 + ["menu\nown", " ", None]
    docs = table(
        spark, [(n, text, "a") for n, text in enumerate(texts)], TEXT_WITH_SOURCE_SCHEMA
    )
    actual = collect_records(strip_boilerplate(docs, may_empty=False), "doc_id")
    assert [row["text"] for row in actual] == [*texts[:3], "own", " ", None]
    assert [row["n_dropped"] for row in actual] == [0, 0, 0, 1, 0, 0]


def test_handles_edge_case_rows_with_custom_site_column(spark):
    body = "\n".join(f"line {n}" for n in range(100_000))
    rows = [(1, "x\ny"), (1, "x\ny"), (None, f"{body}\nx"), (2, None), (3, "")]
    docs = table(
        spark, [(*row, None) for row in rows], "doc_id long, text string, host string"
    )
    actual = collect_records(
        strip_boilerplate(add_conflicting_columns(docs, "n_lines"), site="host"),
        "doc_id",
    )
    assert [(row["text"], row["n_lines"], row["n_dropped"]) for row in actual] == [
        ("y", 2, 1),
        ("y", 2, 1),
        (None, 0, 0),
        ("", 1, 0),
        (body, 100_001, 1),
    ]
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert (
        collect_as_map(
            strip_boilerplate(table(spark, [], TEXT_WITH_SOURCE_SCHEMA)),
            "doc_id",
            "text",
        )
        == {}
    )
