"""Toxicity scoring: the quality classifier's second likelihood ratio, toxic versus target text.

A toxic document differs from ordinary prose in only a few words, so two independent n-gram models
would differ mostly by noise. Instead, the toxic model is the target model with extra probability
mass on markers: hashed words and word prefixes (byte n-grams) that occur in significantly more toxic
examples. Each marker in a text raises its log odds of toxicity, and each word lowers them slightly.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    TokenizedBatch,
    flag_changed_rows,
    iter_text_chunks,
    mix64,
    to_bytes,
)

# Prefix lengths in bytes (at most 8), hashed alongside the full word so inflections count together.
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Each form (full word or prefix) has its own bucket range. An extra, final bucket counts all words.
_N_FORMS = 1 + len(_STEM_LENGTHS)
_FORM_BITS = 18
_ANY_WORD_BUCKET = _N_FORMS << _FORM_BITS
_N_BUCKETS = _ANY_WORD_BUCKET + 1

# Marker thresholds: the number of toxic examples, and the toxic-to-clean frequency ratio.
_MIN_TEXTS = 4
_MIN_RATIO = 4

# Log likelihood ratio that a marker must exceed. About 4 buckets per million pass by chance.
_SIGNIFICANCE_THRESHOLD = 10


@dataclass(frozen=True)
class ToxicityMarkers:
    """Fitted toxicity model: marker `buckets` and their toxic-to-clean frequency `log_ratios`.

    `excess` is the probability mass per word that the toxic model shifts to the markers.
    `prior_log_odds` is the prior log odds that a text is toxic.
    """

    buckets: np.ndarray
    log_ratios: np.ndarray
    excess: float
    prior_log_odds: float

    def toxicity(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, or null if it has no words."""
        return F.arrow_udf(lambda texts: self.probabilities(texts), "double")(text)

    def probabilities(self, batch: pa.Array) -> pa.Array:
        """Compute the `toxicity` of each text in an Arrow batch."""
        bucket_weights = np.zeros(_N_BUCKETS)
        bucket_weights[self.buckets] = self.log_ratios
        results = [pa.array([], pa.float64())]
        for texts in iter_text_chunks(batch):
            words = TokenizedBatch.of(texts)
            # All forms of a word are a single observation, so only the highest weight counts.
            word_weights = reduce(
                np.maximum, map(bucket_weights.take, _iter_word_buckets(words.distinct))
            )
            log_odds = (
                words.sums(word_weights[words.ids] - self.excess) + self.prior_log_odds
            )
            results.append(
                pa.array(np.exp(-np.logaddexp(0, -log_odds)), mask=words.counts() == 0)
            )
        return pa.concat_arrays(results)


def fit_markers(
    toxic_docs: DataFrame, clean_docs: DataFrame, prior_odds: float
) -> ToxicityMarkers | None:
    """Fit markers that separate toxic from clean texts. Return None if none is significant.

    Each text is treated as an independent example, so deduplicate `toxic_docs` first.
    """
    toxic_word_counts, toxic_doc_counts = _count_buckets(
        toxic_docs, np.ones(_N_BUCKETS, bool)
    )
    is_candidate = toxic_doc_counts >= _MIN_TEXTS
    if not is_candidate.any():
        return None
    clean_word_counts, clean_doc_counts = _count_buckets(clean_docs, is_candidate)
    if not clean_doc_counts[_ANY_WORD_BUCKET]:
        return None
    toxic_rate = toxic_word_counts / toxic_word_counts[_ANY_WORD_BUCKET]
    clean_rate = (clean_word_counts + 1) / clean_word_counts[_ANY_WORD_BUCKET]
    is_significant = (
        _log_likelihood_ratio(toxic_doc_counts, clean_doc_counts)
        > _SIGNIFICANCE_THRESHOLD
    )
    is_marker = is_candidate & is_significant & (toxic_rate > _MIN_RATIO * clean_rate)
    if not is_marker.any():
        return None
    excess_mass = np.where(is_marker, toxic_rate - clean_rate, 0)[
        :_ANY_WORD_BUCKET
    ].reshape(_N_FORMS, -1)
    return ToxicityMarkers(
        buckets=np.flatnonzero(is_marker),
        log_ratios=np.log(toxic_rate[is_marker] / clean_rate[is_marker]),
        excess=excess_mass.sum(axis=1).max(),
        prior_log_odds=math.log(prior_odds),
    )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Compute the log likelihood ratio that each bucket's toxic fraction exceeds the base rate."""
    base_rate = toxic_counts[_ANY_WORD_BUCKET] / (
        toxic_counts[_ANY_WORD_BUCKET] + clean_counts[_ANY_WORD_BUCKET]
    )
    totals = np.maximum(toxic_counts + clean_counts, 1)
    statistic = sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in (
            (toxic_counts, totals * base_rate),
            (clean_counts, totals * (1 - base_rate)),
        )
    )
    return np.where(toxic_counts > totals * base_rate, statistic, 0)


def _iter_word_buckets(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield the words' hash buckets for each form, ignoring ASCII case and surrounding punctuation.

    The full-word form is hashed from the word's first and last eight bytes.
    """
    data, offsets = to_bytes(pc.ascii_trim(pc.ascii_lower(words), string.punctuation))
    byte_windows = np.ndarray(len(data) + 1, ">u8", np.pad(data, (0, 8)), strides=1)
    lengths = np.minimum(np.diff(offsets), 8)

    def take_prefix(windows: np.ndarray, n_bytes: int) -> np.ndarray:
        return windows >> (8 * (8 - np.minimum(lengths, n_bytes))).view(np.uint64)

    head, tail = (
        byte_windows[starts].astype(np.uint64)
        for starts in (offsets[:-1], offsets[1:] - lengths)
    )
    word_hashes = mix64(take_prefix(head, 8)) + take_prefix(tail, 8)
    for form_index, form in enumerate(
        [word_hashes, *(take_prefix(head, n_bytes) for n_bytes in _STEM_LENGTHS)]
    ):
        yield (mix64(form) >> 64 - _FORM_BITS).view(np.int64) | form_index << _FORM_BITS


def _count_partition_buckets(
    batches: Iterable[pa.RecordBatch], packed_wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bucket_mask = np.unpackbits(packed_wanted).view(bool)
    word_counts, doc_counts = np.zeros((2, _N_BUCKETS), np.int64)
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            words = TokenizedBatch.of(texts)
            doc_offsets = words.owners() * _N_BUCKETS
            for buckets in (
                *_iter_word_buckets(words.distinct),
                np.full(len(words.distinct), _ANY_WORD_BUCKET),
            ):
                word_mask = bucket_mask[buckets][words.ids]
                hits = buckets[words.ids[word_mask]]
                doc_bucket_keys = np.sort(doc_offsets[word_mask] + hits)
                np.add.at(word_counts, hits, 1)
                np.add.at(
                    doc_counts,
                    doc_bucket_keys[flag_changed_rows(doc_bucket_keys)] % _N_BUCKETS,
                    1,
                )
    nonempty = np.flatnonzero(word_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty,
            "words": word_counts[nonempty],
            "texts": doc_counts[nonempty],
        }
    )


def _count_buckets(docs: DataFrame, bucket_mask: np.ndarray) -> np.ndarray:
    """Return the word count and document count of each bucket selected by `bucket_mask`."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_partition_buckets, packed_wanted=np.packbits(bucket_mask)),
        "bucket long, words long, texts long",
    )
    totals = partial_counts.groupBy("bucket").sum("words", "texts").toArrow()
    buckets, *sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((2, _N_BUCKETS), np.int64)
    counts[:, buckets] = sums
    return counts
