"""Mix sources according to target weights, producing shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. Each output shard samples how many
of its slots go to each source, and a source fills its slots with blocks in a pseudorandom order
that is reshuffled every epoch. Blocks are then joined to their slots by block number.

Shards are sampled in batches (runs), each with its own share of every source's quota. Runs are thus
independent tasks, each shard varies like a multinomial sample, and the overall mix still meets each
target word count exactly. Planning uses only metadata; texts are joined to the finished plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import or_zero, sum_or_zero
from tillhouse.llm.expressions import (
    WORD_PATTERN,
    bind,
    digest,
    integer_divide,
    uniform,
    words,
)
from tillhouse.llm.rows import (
    PASSTHROUGH_COLUMN,
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tillhouse.llm.shards import SLOT_SCHEMA, assign_shard_slots
from tillhouse.llm.storage import materialize_table, workspace
from tillhouse.operators.frames import explode_range
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import RunningSum, sort_into_slices, row_number

_SHARDS_PER_RUN = 64

# Matches a word and its trailing whitespace, plus any leading whitespace for the first word.
_SPACED_WORD_PATTERN = rf"\s*{WORD_PATTERN}\s*"

# A document with at least one word is uniquely identified by its source and starting word offset.
_DOCUMENT_KEYS = ["source", "offset"]

_REQUIRED_COLUMNS = ("doc_id", "source", "text")


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget and output sizes for a mix.

    The mix contains `budget` times the total input word count, or less if limited by `max_epochs`,
    the maximum number of passes over each source. A block has `block_words` words, and a shard has
    about `shard_blocks` blocks.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_epochs, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "Epochs, words per block and blocks per shard must be positive"
            )
        if min(self.budget, self.seed) < 0:
            raise ValueError("The budget and the seed must not be negative")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for `docs`. Create one with `plan_mix`.

    `targets` holds each `source` with its `source_size` and `target` in words. `slots` maps each
    `shard` and `slot` to a source `block`, with its `epoch` and `length`. Only a source's final
    block, and the last block sampled from that source, can be shorter than the configured
    `block_words`.
    """

    docs: DataFrame
    recipe: MixConfig
    layout: DataFrame
    targets: DataFrame
    slots: DataFrame

    def usage(self) -> DataFrame:
        """Return each row without text, adding `size`, `source_size`, `target` and words `taken`."""
        sampled_counts = (
            self._pieces().groupBy(_DOCUMENT_KEYS).agg(F.sum("n_words").alias("taken"))
        )
        joined = lookup(self.layout, sampled_counts, _DOCUMENT_KEYS, nulls_match=True)
        joined = lookup(joined, self.targets, "source", nulls_match=True).withColumn(
            "text", F.lit("")
        )
        metrics = {name: F.col(name) for name in ("size", "source_size", "target")}
        result = unpack_passthrough_columns(
            joined, self.docs, _REQUIRED_COLUMNS, **metrics, taken=or_zero("taken")
        )
        return result.drop("text")

    def documents(self) -> DataFrame:
        """Return one row per sampled document and `epoch`, with the sampled words as `text`."""
        span = F.struct("first_word", "n_words")
        by_document_epoch = self._pieces().groupBy(*_DOCUMENT_KEYS, "epoch")
        sampled = by_document_epoch.agg(
            *(
                F.any_value(name).alias(name)
                for name in ("doc_id", "digest", PASSTHROUGH_COLUMN)
            ),
            (F.sum("n_words") == F.max("size")).alias("is_whole"),
            F.sort_array(F.collect_list(span)).alias("pieces"),
        )
        text = F.when(F.col("is_whole"), F.col("text")).otherwise(
            F.concat_ws("", _piece_texts())
        )
        sampled_docs = self._with_texts(sampled).withColumn("text", text)
        return unpack_passthrough_columns(
            sampled_docs, self.docs, _REQUIRED_COLUMNS, epoch=F.col("epoch")
        )

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with its `source` and `parts` (`doc_id`, `text`)."""
        span = F.struct("shard", "slot", "first_word", "n_words")
        by_document = self._pieces().groupBy(*_DOCUMENT_KEYS, "doc_id", "digest")
        span_texts = self._with_texts(
            by_document.agg(F.collect_list(span).alias("pieces"))
        ).select(
            *_DOCUMENT_KEYS,
            "doc_id",
            F.inline(F.arrays_zip("pieces", _piece_texts().alias("text"))),
        )
        parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
        return span_texts.groupBy("pieces.shard", "pieces.slot", "source").agg(
            F.transform(parts, lambda part: part.dropFields("offset")).alias("parts")
        )

    def _pieces(self) -> DataFrame:
        """Return the word span (`first_word`, `n_words`) each slot reads from each document."""
        block_words = self.recipe.block_words
        start = F.col("offset")
        end = F.col("offset") + F.col("size")
        block_id = F.explode(
            F.sequence(
                integer_divide(start, block_words), integer_divide(end - 1, block_words)
            )
        )
        doc_blocks = self.layout.filter("size > 0").withColumn("block", block_id)
        span_start = F.greatest(start, F.col("block") * block_words)
        n_words = (
            F.least(end, F.col("block") * block_words + F.col("length")) - span_start
        )
        return (
            lookup(
                doc_blocks, self.slots, ["source", "block"], "inner", nulls_match=True
            )
            .withColumns({"first_word": span_start - start, "n_words": n_words})
            .filter("n_words > 0")
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        texts = self.docs.select(digest("text").alias("digest"), "text").dropDuplicates(
            ["digest"]
        )
        return lookup(df, texts, "digest", "inner")


def _piece_texts() -> Column:
    def extract_spans(tokens: Column) -> Column:
        return F.transform(
            "pieces",
            lambda span: F.concat_ws(
                "", F.slice(tokens, span.first_word + 1, span.n_words)
            ),
        )

    return bind(words("text", _SPACED_WORD_PATTERN), extract_spans)


def assign_weights_round_robin(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ordered = sort_into_slices(
        sources.withColumn("last", F.isnull("source")), [], ["last", "source"]
    )
    weight_index = (F.col("place") - 1) % len(weights)
    weight = F.array(*(F.lit(float(weight)) for weight in weights))[weight_index]
    return ordered.with_measures(place=row_number()).rows.select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `docs` that samples each `source` in proportion to its `weight`.

    A source's shortfall is redistributed to the others by weight. Sources without a positive weight
    are not sampled, and a source listed more than once uses its maximum weight. A null source is
    treated like any other. Every row counts as a document, including duplicates and rows with null
    ids; a null or blank text has size 0 and is never sampled. The result is deterministic for the
    same rows and config, regardless of partitioning.
    """
    with workspace(docs.sparkSession) as materialize:
        metadata_columns = {
            "source": F.col("source").cast("string"),
            "digest": digest("text"),
            "size": F.size(words("text")).cast("long"),
        }
        doc_metadata = materialize(
            pack_passthrough_columns(docs, _REQUIRED_COLUMNS)
            .withColumns(metadata_columns)
            .drop("text")
        )
        layout = materialize_table(_with_document_offsets(doc_metadata, config.seed))
        sources = lookup(
            doc_metadata.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights.groupBy(F.col("source").cast("string")).agg(
                F.max("weight").alias("weight")
            ),
            "source",
            nulls_match=True,
        )
        targets = materialize_table(_with_targets(materialize(sources), config))
    return MixPlan(
        docs,
        config,
        layout,
        targets,
        materialize_table(_assign_shard_slots(targets, config)),
    )


def _with_document_offsets(doc_metadata: DataFrame, seed: int) -> DataFrame:
    """Add each non-blank document's word `offset` within its source, in seeded random order."""
    hashed = doc_metadata.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id", "digest"))
    ordered = sort_into_slices(hashed, ["source"], ["lot", "doc_id"])
    running_totals = ordered.with_measures(end=RunningSum(F.col("size")))
    offset = F.when(F.col("size") > 0, F.col("end") - F.col("size"))
    return running_totals.rows.select(*doc_metadata.columns, offset.alias("offset"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing exhausted sources' shortfall."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = F.col("source_size") * config.max_epochs
    scale = 0.0
    while True:
        is_exhausted = weight * scale >= capacity
        n_words, exhausted_words, remaining_weight = sources.agg(
            sum_or_zero("source_size"),
            sum_or_zero(F.when(is_exhausted, capacity)),
            sum_or_zero(F.when(~is_exhausted, weight)),
        ).first()
        next_scale = (
            (config.budget * n_words - exhausted_words) / remaining_weight
            if remaining_weight
            else scale
        )
        if next_scale <= scale:
            target = F.least(weight * scale, capacity)
            return sources.select("source", "source_size", target.alias("target"))
        scale = next_scale


def _assign_shard_slots(targets: DataFrame, config: MixConfig) -> DataFrame:
    block_words = config.block_words
    size = F.col("source_size")
    seed = config.seed
    quota = F.round("target").cast("long")
    n_blocks = integer_divide(size + block_words - 1, block_words)
    n_draws = integer_divide(quota, size) * n_blocks + integer_divide(
        quota % size + block_words - 1, block_words
    )
    quotas = targets.filter(quota > 0).withColumn("n_draws", n_draws)

    n_slots = quotas.agg(sum_or_zero("n_draws")).first()[0]
    n_shards = max(-(-n_slots // config.shard_blocks), 1)
    n_runs = -(-n_shards // _SHARDS_PER_RUN)
    shards_per_run = -(-n_shards // n_runs)

    draw_index = F.col("draw") - 1
    epoch = integer_divide(draw_index, n_blocks)
    position = draw_index % n_blocks
    remaining_in_epoch = F.least(size, quota - epoch * size) - position * block_words
    # Distribute each source's draws evenly across runs. The random offset spreads out small sources.
    progress = (draw_index + uniform(F.lit(seed), "source")) / F.col("n_draws")
    draws = explode_range(quotas, "n_draws", "draw").select(
        F.floor(progress * n_runs).alias("run"),
        "source",
        epoch.alias("epoch"),
        position.alias("place"),
        integer_divide(size, block_words).alias("n_full"),
        F.xxhash64(F.lit(seed), "source", epoch).alias("key"),
        F.least(F.lit(block_words), remaining_in_epoch).alias("length"),
    )
    return draws.groupBy("run").applyInArrow(
        lambda run: assign_shard_slots(run, shards_per_run, seed), SLOT_SCHEMA
    )
