"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
TEXT_WITH_SOURCE_SCHEMA = f"{TEXT_SCHEMA}, source string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

_SYLLABLES = "ba be di do fu ga ke li lo mu na pe ri sa to vé zü".split()

# Names the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = (
    "anchor block count digest group hash key line node offset rank rest root site start token"
).split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = TEXT_SCHEMA
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_docs_with_ids(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS`, `output_columns` and a column that needs quoting, set to 'mine'."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "a.b c", *output_columns], F.lit("mine"))
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in [*CONFLICTING_COLUMNS, "a.b c"]} == {
        "mine"
    }


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits)
    ):
        words[index] = f"{word}x"
    return " ".join(words)


def generate_low_quality_text(
    rng: random.Random, n_words: int, variant_index: int
) -> str:
    """Generate text degraded by all caps, symbol noise or repeated words."""
    words = generate_words(rng, n_words)
    variants = (
        [f"{word.upper()}!!" for word in words],
        [word + rng.choice("#*$%&") * 3 for word in words],
        [word for word in words[: n_words // 4] for _ in range(4)],
    )
    return " ".join(variants[variant_index % len(variants)])


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}
