"""Quality classification by importance resampling.

Two generative models over hashed n-grams are fitted, one to the target text and one to the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Taking the k
largest log weights after adding Gumbel noise gives a weighted sample of k documents without
replacement (Xie et al., "Data selection for language models via importance resampling", 2023).

Features include word-shape n-grams as well as word unigrams and bigrams. Shapes distinguish all-caps
text, symbol noise and repeated words from normal prose, even for unseen words.

A few abusive words barely affect the likelihood ratio when the rest of the text resembles the
target. A second ratio, from `markers`, detects these documents and excludes them from sampling.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.llm.batches import TokenizedBatch, iter_text_chunks, to_bytes
from tillhouse.llm.expressions import digest, uniform
from tillhouse.llm.fingerprints import Sketcher
from tillhouse.llm.markers import ToxicityMarkers, fit_markers
from tillhouse.llm.rows import with_lookup_columns
from tillhouse.llm.storage import materialize_table, workspace
from tillhouse.operators.ordered import sort_into_slices, row_number

N_BUCKETS = 1 << 16
MAX_EXAMPLES = 100_000
MAX_TOXICITY = 0.9

# Maximum n-gram order for words and for word shapes.
_WORD_ORDER = 2
_SHAPE_ORDER = 3

# Per-bucket pseudocount that smooths the target model towards the raw model, so that sparse
# buckets favour neither.
_PRIOR_COUNT = 20

# Shape code for a word's first or last byte: 0 if alphanumeric or non-ASCII, else the byte value.
_EDGE_SHAPES = np.array(
    [0 if b > 127 or chr(b).isalnum() else b for b in range(256)], np.uint64
)


def _encode_word_shapes(words: TokenizedBatch) -> np.ndarray:
    """Encode each word's first and last byte shapes, plus all-caps and repeats-previous flags."""
    data, offsets = to_bytes(words.distinct)
    # The dictionary may contain the empty string. If it comes last, its offset is out of bounds.
    data = np.pad(data, (0, 1))
    is_upper = pc.ascii_is_upper(words.distinct).to_numpy(zero_copy_only=False)
    edge_shapes = (
        _EDGE_SHAPES[data[offsets[:-1]]] << 8 | _EDGE_SHAPES[data[offsets[1:] - 1]]
    )
    is_repeat = words.previous(words.ids + 1) == words.ids + 1
    return (edge_shapes << 1 | is_upper)[words.ids] << 1 | is_repeat


def _iter_ngram_buckets(words: TokenizedBatch, n_buckets: int) -> Iterator[np.ndarray]:
    """For each n-gram type, yield the hash buckets of the n-grams ending at each word."""
    for values, max_order in (
        (words.hashes(), _WORD_ORDER),
        (_encode_word_shapes(words) + 1, _SHAPE_ORDER),
    ):
        for ngrams in islice(words.ngrams(values), max_order):
            yield ((ngrams >> 32) * n_buckets >> 32).view(np.int64)


def _count_buckets(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            for buckets in _iter_ngram_buckets(TokenizedBatch.of(texts), n_buckets):
                counts += np.bincount(buckets, minlength=n_buckets)
    nonzero_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonzero_buckets, "count": counts[nonzero_buckets]})


def sum_log_ratios(batch: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    """Compute the `log_weight` of each text in a batch."""
    chunk_sums = [pa.array([], pa.float64())]
    for texts in iter_text_chunks(batch):
        words = TokenizedBatch.of(texts)
        word_scores = sum(
            log_ratios[buckets]
            for buckets in _iter_ngram_buckets(words, len(log_ratios))
        )
        chunk_sums.append(
            pa.array(words.sums(word_scores), pa.float64(), mask=words.counts() == 0)
        )
    return pa.concat_arrays(chunk_sums)


def count_ngrams(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count the n-grams in each hash bucket across all documents."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_buckets, n_buckets=n_buckets), "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def fit(
    target_docs: DataFrame, raw_docs: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return each bucket's target-to-raw log probability ratio, or zeros if either input is empty."""
    target_counts = count_ngrams(target_docs, n_buckets)
    raw_counts = count_ngrams(raw_docs, n_buckets)
    if not raw_counts.any():
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))


def log_weight(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Return a text's log importance weight under a fitted model, or null if it has no words."""
    return F.arrow_udf(lambda texts: sum_log_ratios(texts, log_ratios), "double")(text)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    min_share: float = 0.0,
    max_share: float = 1.0,
    seed: int = 0,
    markers: ToxicityMarkers | None = None,
    max_toxicity: float = MAX_TOXICITY,
) -> DataFrame:
    """Add each document's `log_weight`, `toxicity`, 1-based `sample_rank` and `kept` flag.

    Documents with toxicity above `max_toxicity` are ineligible: they rank last and are never kept.
    Without `markers`, toxicity is 0.

    The sample size is the sum of the eligible weights, each capped at 1, which estimates how many
    documents match the target distribution. It is clamped between `min_share` and `max_share` of
    the eligible non-blank documents; set both to the same value to sample a fixed fraction.

    Null or blank texts get a null weight, toxicity and rank, and are not kept. Rows with the same id
    (including null) and text are treated as one document and get the same result. The noise depends
    only on the seed, id and text, so results are deterministic. Ties are broken by id.
    """
    doc_keys = {"doc_id": F.col("doc_id"), "digest": digest("text")}
    scores = {
        "log_weight": log_weight("text", log_ratios),
        "toxicity": markers.toxicity("text") if markers else F.lit(0.0),
    }
    log_weight_col = F.col("log_weight")
    is_toxic = F.col("toxicity") > max_toxicity
    with workspace(docs.sparkSession) as store:
        scored_docs = docs.select(
            *(value.alias(name) for name, value in (doc_keys | scores).items())
        )
        weighted_docs = store(scored_docs.distinct()).filter(log_weight_col.isNotNull())
        capped_weight = F.exp(F.least(log_weight_col, F.lit(0.0))).cast(
            "decimal(12, 9)"
        )
        n_docs, total_weight = (
            weighted_docs.filter(~is_toxic)
            .agg(F.count("*"), sum_or_zero(capped_weight))
            .first()
        )
        sample_size = round(
            min(
                max(float(total_weight), min_share * n_docs), max_share * n_docs, n_docs
            )
        )
        gumbel_noise = -F.log(-F.log(uniform(F.lit(seed), *doc_keys)))
        keyed_docs = weighted_docs.withColumns(
            {"barred": is_toxic, "key": -(log_weight_col + gumbel_noise)}
        )
        ordered = sort_into_slices(keyed_docs, [], ["barred", "key", *doc_keys])
        ranked_docs = materialize_table(
            ordered.with_measures(rank=row_number()).rows.drop("barred", "key")
        )
    return with_lookup_columns(
        docs,
        ranked_docs,
        doc_keys,
        lambda matched: {
            "log_weight": matched.log_weight,
            "toxicity": matched.toxicity,
            "sample_rank": matched.rank,
            "kept": F.coalesce(matched.rank <= sample_size, F.lit(False)),
        },
    )


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    max_toxicity: float = MAX_TOXICITY,
) -> DataFrame:
    """Run `resample` with documents labelled clean (`quality` 1 and not `toxic`) as the target.

    The target model is fitted on a random sample of up to `max_examples` clean documents, and the
    markers on up to that many toxic ones; only the sampled ids are broadcast. The raw model is
    fitted on all documents. The fraction of eligible documents kept is at least the fraction of
    labelled non-toxic documents with quality 1, minus two standard errors.

    Labels with a null quality are ignored, a null `toxic` is treated as false, and an id with
    several labels takes the worst. If there are too few toxic examples to learn a marker, no
    document is classified as toxic. With no clean examples there is no target distribution, so
    every non-blank document is kept.
    """
    is_high_quality = F.col("quality") == 1
    is_toxic = F.col("toxic").eqNullSafe(1)
    doc_labels = (
        labels.dropna(subset="quality")
        .groupBy("doc_id")
        .agg(
            F.every(is_high_quality & ~is_toxic).alias("clean"),
            F.some(is_toxic).alias("toxic"),
        )
    )
    texts = docs.select("doc_id", "text")
    markers = None
    with workspace(docs.sparkSession) as store:
        labelled_ids = store(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        n_clean, n_toxic, n_labelled = labelled_ids.agg(
            F.count_if("clean"), F.count_if("toxic"), F.count("*")
        ).first()

        def sample_examples(label_col: str) -> DataFrame:
            shuffled_ids = labelled_ids.filter(label_col).orderBy(
                F.xxhash64(F.lit(seed), "doc_id"), "doc_id"
            )
            return texts.join(
                F.broadcast(shuffled_ids.limit(max_examples)), "doc_id", "semi"
            )

        log_ratios = fit(sample_examples("clean"), texts)
        if n_clean and n_toxic:
            toxic_examples = _deduplicate_examples(store(sample_examples("toxic")))
            markers = fit_markers(
                toxic_examples, sample_examples("clean"), prior_odds=n_toxic / n_clean
            )
    min_share = _lower_confidence_bound(n_clean, n_labelled - n_toxic)
    return resample(
        docs,
        log_ratios,
        min_share,
        seed=seed,
        markers=markers,
        max_toxicity=max_toxicity,
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove exact and near-duplicate texts.

    A text is kept if it has the lowest digest for more than half of its sketch hashes. Without this,
    every rare word in a heavily duplicated toxic text would be mistaken for a marker.
    """
    hashed_texts = examples.select(digest("text").alias("digest"), "text")
    sketches = hashed_texts.select(
        "digest", Sketcher(size=16).sketch("text").alias("sketch")
    )
    doc_info = F.struct("digest", F.size("sketch").alias("size")).alias("holder")
    canonical_digests = (
        sketches.select(doc_info, F.explode_outer("sketch").alias("hash"))
        .groupBy("hash")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder.digest", "holder.size")
        .count()
        .filter("2 * count > size")
    )
    return hashed_texts.dropDuplicates(["digest"]).join(
        canonical_digests, "digest", "semi"
    )


def _lower_confidence_bound(successes: int, trials: int) -> float:
    if not trials:
        return 0.0
    proportion = successes / trials
    return proportion - 2 * math.sqrt(proportion * (1 - proportion) / trials)
