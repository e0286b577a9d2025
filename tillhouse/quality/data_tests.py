"""Four generic data tests, and a runner that executes any number of them as one batch.

Regardless of the number of tests, each model is scanned once and there is one large shuffle. A row
emits a value only for the tests it might fail. Values are counted per `ValueSet` with map-side
partial aggregation, so skewed values cost no more than any others. Foreign keys are counted in
the same value set as the parent's keys, which avoids a join.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import or_zero
from tillhouse.functions.text import quoted_sql
from tillhouse.operators.frames import explode_records, records_to_df, union_by_name
from tillhouse.session import scratch_table

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class ValueSet:
    """The values of a model's column in the rows that match the SQL predicate `suspect`."""

    model: str
    column: str
    suspect: str


@dataclass(frozen=True)
class DataTest:
    """A test on a single column. `suspect` is a SQL predicate matching rows that might fail it."""

    model: str
    column: str
    kind: str
    suspect: str
    parent: str | None = None

    @property
    def pool(self) -> ValueSet:
        """The value set to count. Relationship tests share it with the parent's uniqueness test."""
        return ValueSet(self.parent or self.model, self.column, self.suspect)


def declare_tests(
    model: str,
    *,
    unique: Sequence[str] = (),
    not_null: Sequence[str] = (),
    accepted_values: Mapping[str, Sequence[str]] | None = None,
    relationships: Mapping[str, str] | None = None,
) -> list[DataTest]:
    """Build the tests for a model. Only `not_null` fails on nulls, and strings must match exactly.

    `relationships` maps a foreign key column to its parent model, whose key has the same name.
    """
    tests = [
        DataTest(model, column, UNIQUE, f"`{column}` IS NOT NULL") for column in unique
    ]
    tests += [
        DataTest(model, column, NOT_NULL, f"`{column}` IS NULL") for column in not_null
    ]
    for column, values in (accepted_values or {}).items():
        values_sql = ", ".join(map(quoted_sql, values))
        tests.append(
            DataTest(
                model, column, ACCEPTED_VALUES, f"`{column}` NOT IN ({values_sql})"
            )
        )
    for column, parent in (relationships or {}).items():
        tests.append(
            DataTest(model, column, RELATIONSHIPS, f"`{column}` IS NOT NULL", parent)
        )
    return tests


def run_tests(
    tests: Sequence[DataTest], models: Mapping[str, DataFrame], *, by_hash: bool = False
) -> DataFrame:
    """Run the tests and return one row per test with its `failures` and `status`.

    `unique` and `accepted_values` count distinct failing values; the other two count failing rows.
    With `by_hash`, values tested only for uniqueness are shuffled as 64-bit hashes. A pass is still
    exact, but a hash collision can falsely fail `unique`; see `run_tests_with_hash_precheck`.
    """
    failures_by_test = _find_failures(tests, models, by_hash).groupBy("number")
    counts = failures_by_test.agg(
        F.count("*").alias("values"), F.sum("row_count").alias("rows")
    )
    is_value_test = F.col("test").isin(UNIQUE, ACCEPTED_VALUES)
    failures = or_zero(F.when(is_value_test, F.col("values")).otherwise(F.col("rows")))
    return _join_test_metadata(counts, tests, "left").select(
        "model",
        "column_name",
        "test",
        failures.alias("failures"),
        F.when(failures == 0, "pass").otherwise("fail").alias("status"),
    )


def run_tests_with_hash_precheck(
    tests: Sequence[DataTest], models: Mapping[str, DataFrame]
) -> DataFrame:
    """Return exact `run_tests` results, with a smaller shuffle when the tests are likely to pass.

    Runs all tests by hash, then reruns any failed uniqueness test on the actual values.
    """
    results = scratch_table(run_tests(tests, models, by_hash=True))
    needs_rerun = (F.col("test") == UNIQUE) & (F.col("failures") > 0)
    rerun_keys = {
        (row.model, row.column_name, row.test)
        for row in results.filter(needs_rerun).collect()
    }
    tests_to_rerun = [
        test for test in tests if (test.model, test.column, test.kind) in rerun_keys
    ]
    return (
        union_by_name([results.filter(~needs_rerun), run_tests(tests_to_rerun, models)])
        if tests_to_rerun
        else results
    )


def find_failing_values(
    tests: Sequence[DataTest], models: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per test and failing `value`, cast to string, with its row count."""
    return _join_test_metadata(_find_failures(tests, models), tests, "inner")


def _join_test_metadata(
    results: DataFrame, tests: Sequence[DataTest], how: str
) -> DataFrame:
    metadata = [
        {
            "number": index,
            "model": test.model,
            "column_name": test.column,
            "test": test.kind,
        }
        for index, test in enumerate(tests)
    ]
    return (
        records_to_df(results.sparkSession, metadata)
        .join(results, "number", how)
        .drop("number")
    )


def _find_failures(
    tests: Sequence[DataTest], models: Mapping[str, DataFrame], by_hash: bool = False
) -> DataFrame:
    """Return each failing `value` with its `row_count` and `number`, the test's index in `tests`."""
    if len(set(tests)) < len(tests):
        raise ValueError("A test is declared more than once")
    value_sets = list(dict.fromkeys(test.pool for test in tests))
    fk_tests = {index: test for index, test in enumerate(tests) if test.parent}
    model_names = dict.fromkeys(
        name for test in tests for name in (test.model, test.parent) if name
    )
    hashed_sets = {test.pool for test in tests if by_hash and test.kind == UNIQUE}
    # A hash collision with a parent key could mask an orphan.
    hashed_sets -= {test.pool for test in fk_tests.values()}
    value_counts = (
        union_by_name(
            _extract_test_values(name, models[name], value_sets, fk_tests, hashed_sets)
            for name in model_names
        )
        .groupBy("pool", "value", *(["code"] if hashed_sets else []))
        .agg(
            F.count_if(F.col("child").isNull()).alias("own_rows"),
            *(F.count_if(F.col("child") == i).alias(f"rows_{i}") for i in fk_tests),
        )
    )

    test_index_by_set = {
        test.pool: index for index, test in enumerate(tests) if not test.parent
    }
    test_index = F.array(
        *(F.lit(test_index_by_set.get(value_set)) for value_set in value_sets)
    )[F.col("pool")]
    is_unique_test = test_index.isin(
        [i for i, test in enumerate(tests) if test.kind == UNIQUE]
    )
    own_row_count = F.col("own_rows")
    is_failure = test_index.isNotNull() & (own_row_count > is_unique_test.cast("int"))
    failure_records = [
        {"number": test_index, "row_count": F.when(is_failure, own_row_count)}
    ]
    for index in fk_tests:
        orphan_count = F.when(own_row_count == 0, F.col(f"rows_{index}"))
        failure_records.append({"number": F.lit(index), "row_count": orphan_count})
    return value_counts.select("value", explode_records(failure_records)).filter(
        F.col("row_count") > 0
    )


def _extract_test_values(
    model: str,
    df: DataFrame,
    value_sets: Sequence[ValueSet],
    fk_tests: Mapping[int, DataTest],
    hashed_sets: Collection[ValueSet],
) -> DataFrame:
    """Emit values for the model's own value sets, and foreign keys tagged `child` for its parents'."""

    def build_entry_sql(value_set: ValueSet, fk_test_index: int | str) -> str:
        cast_sql = f"string(`{value_set.column}`)"
        value_sql = f"{cast_sql} AS value, bigint(NULL) AS code"
        if value_set in hashed_sets:
            value_sql = f"string(NULL) AS value, xxhash64({cast_sql}) AS code"
        fields_sql = f"{value_sets.index(value_set)} AS pool, {value_sql}, int({fk_test_index}) AS child"
        return f"if({value_set.suspect}, struct({fields_sql}), NULL)"

    entries = [
        build_entry_sql(value_set, "NULL")
        for value_set in value_sets
        if value_set.model == model
    ]
    entries += [
        build_entry_sql(test.pool, i)
        for i, test in fk_tests.items()
        if test.model == model
    ]
    exploded_df = df.selectExpr(f"explode(array({', '.join(entries)})) AS entry")
    return exploded_df.filter("entry IS NOT NULL").select("entry.*")
