"""Document fingerprints: the k smallest hashes of a text's word shingles.

A bottom-k sketch is a uniform sample of shingles that is consistent across texts. Two sketches
estimate the overlap of their texts (Broder, "On the resemblance and containment of documents",
1997), and the k-th hash estimates the number of distinct shingles (Beyer et al., "On synopses for
distinct-value estimation under multiset operations", 2007). Estimates have a standard error of
about 1/sqrt(k) or less, and are exact for texts with fewer than k shingles.

A sketch is an ascending array of longs. Only sketches made with the same `Sketcher` are comparable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import ascii_lower, bind, or_empty, shingle_hashes, words
from tillhouse.llm.rows import with_derived_columns
from tillhouse.operators.ordered import top_n_per_group

_MAX_HASH = 2**63 - 1

# Spark only applies a per-group top-N limit before the shuffle when N is at most this value.
_MAX_SIZE = 1000


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches of `size` hashes over shingles of `shingle_words` words."""

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.size <= _MAX_SIZE or self.shingle_words < 1:
            raise ValueError(
                f"A sketch needs 2 to {_MAX_SIZE} hashes, and a shingle a word"
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a text, ignoring differences in ASCII whitespace and case.

        A text shorter than a shingle forms one shingle. Null or blank text yields an empty sketch.
        """
        tokens = words(ascii_lower(or_empty(text)))
        return self._smallest(shingle_hashes(tokens, self.shingle_words))

    def with_fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add each text's `sketch` and its estimated distinct shingle count, `n_shingles`.

        Rows are processed independently, so duplicates are preserved and ids may be null.
        """
        return with_derived_columns(
            docs,
            self.sketch("text"),
            lambda sketch: {
                "sketch": sketch,
                "n_shingles": self.distinct_shingles(sketch),
            },
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a sketch of the union of their shingles, ignoring nulls.

        Merging chunks of a text that overlap by `shingle_words - 1` words gives the text's sketch.
        """
        return self._smallest(F.flatten(F.array_compact(F.array(*sketches))))

    def merge_by(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group by `keys` and merge each group's `sketch` values, for example per source.

        Null keys form their own group. A group of only null or empty sketches yields an empty sketch.
        """
        hashes = df.select(
            F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
        )
        bottom_k = top_n_per_group(
            hashes.distinct(), self.size, ["key"], [F.asc_nulls_last("hash")]
        )
        merged = bottom_k.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
        return merged.select("key.*", "sketch")

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles in the sketched text."""
        sampled_fraction = self._horizon(sketch) / 2.0**64 + 0.5
        return F.when(F.size(sketch) < self.size, F.size(sketch)).otherwise(
            F.try_divide(F.lit(self.size - 1), sampled_fraction)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets, or 1 if both are empty."""

        def compute_jaccard(left_sample: Column, right_sample: Column) -> Column:
            intersection = F.array_intersect(left_sample, right_sample)
            union = F.array_union(left_sample, right_sample)
            return F.when(F.size(union) == 0, 1.0).otherwise(
                F.size(intersection) / F.size(union)
            )

        return self._on_common_sample(left, right, compute_jaccard)

    def containment(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of shingles in `left` that are also in `right`; 1 if `left` is empty.

        The result is null if `right` is so much larger that its sampled hash range contains no
        shingle of `left`.
        """

        def compute_containment(left_sample: Column, right_sample: Column) -> Column:
            return F.try_divide(
                F.size(F.array_intersect(left_sample, right_sample)),
                F.size(left_sample),
            )

        return F.when(F.size(left) == 0, 1.0).otherwise(
            self._on_common_sample(left, right, compute_containment)
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.size)

    def _horizon(self, sketch: Column) -> Column:
        """Return the hash threshold up to which the sketch contains every shingle of its text."""
        return F.coalesce(F.get(sketch, self.size - 1), F.lit(_MAX_HASH))

    def _on_common_sample(
        self, left: Column, right: Column, compare: Callable[[Column, Column], Column]
    ) -> Column:
        """Compare two sketches over the hash range in which both are complete."""
        return bind(
            F.least(self._horizon(left), self._horizon(right)),
            lambda threshold: compare(
                *(F.filter(s, lambda h: h <= threshold) for s in (left, right))
            ),
        )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def from_hex(text: Column) -> Column:
    """Decode a sketch from a hex string produced by `to_hex`."""
    hex_hashes = F.regexp_extract_all(text, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))
