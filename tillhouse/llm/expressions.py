"""Column expressions on whole texts, made of built-in functions only."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once.

    An expression that appears inside a lambda is otherwise computed again for each array element,
    which makes the work on a text quadratic in its length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Text with A to Z in lower case and all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column | str) -> Column:
    """Sixteen bytes that stand for a whole text in joins. Null counts as the empty text."""
    return F.unhex(F.substring(F.sha2(or_empty(text), 256), 1, 32))


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """The matches of `pattern` in order; none for a null text."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def lines(text: Column | str) -> Column:
    """The parts between line feeds, empty ones included; null for a null text."""
    return F.split(text, "\n")


def shingle_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash of each run of `width` tokens, in order. Fewer tokens make a single run."""

    def of_runs(hashes: Column) -> Column:
        firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(1)))
        return F.transform(
            firsts,
            lambda first, at: F.xxhash64(
                first, *(F.get(hashes, at + n) for n in range(1, width))
            ),
        )

    return bind(F.transform(tokens, lambda token: F.xxhash64(token)), of_runs)


def total(numbers: Column, kind: str = "long") -> Column:
    """The sum of an array."""
    return F.aggregate(
        numbers, F.lit(0).cast(kind), lambda so_far, number: so_far + number
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Whole-number division that is exact for any long."""
    return F.call_function("div", dividend, F.lit(divisor))


def uniform(*keys: Column | str) -> Column:
    """A pseudorandom number strictly between 0 and 1 that depends on `keys` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52
