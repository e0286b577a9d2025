"""SentencePiece encoding and decoding of a corpus, with the same ids as the reference library.

Text is split at every byte boundary that no piece can span, which includes the start of every
word. Each distinct word in a batch is segmented once, by `viterbi`. The vocabulary is broadcast
and no shuffle is needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    from_bytes,
    iter_text_chunks,
    lengths_to_offsets,
    to_bytes,
)
from tillhouse.llm.rows import with_derived_columns
from tillhouse.llm.viterbi import Segmenter
from tillhouse.llm.vocabulary import (
    MISSING_ID,
    SPACE_MARK,
    Vocabulary,
    hash_code_points,
    read_model,
)

DEFAULT_MODEL = "piece_bpe_32k.model"


class Tokenizer:
    """Tokenizer for the model at a Spark-readable `path`, by default the one in `TOKENIZER_DIR`."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "Give the path of a SentencePiece model, or set TOKENIZER_DIR"
                )
            path = f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
        content = spark.read.format("binaryFile").load(path).first().content
        # Broadcast only the fields, because a broadcast cannot serialise the class definition.
        self._fields = spark.sparkContext.broadcast(vars(read_model(bytes(content))))

    def with_tokens(self, docs: DataFrame) -> DataFrame:
        """Tokenize each text in full, adding `token_ids`, `n_tokens` and `round_trips` columns.

        No BOS or EOS token is added, and their literal names are encoded as ordinary text. Null
        text is treated as empty and yields no tokens. Invalid UTF-8 is replaced with U+FFFD. Every
        row is encoded independently, regardless of its id.

        `round_trips` is true if decoding the ids reproduces the text. With byte fallback and no
        normalisation this holds unless the text contains U+2581, which the model reads as a space.
        """
        broadcast_fields = self._fields

        @F.arrow_udf("ids array<int>, round_trips boolean")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(**broadcast_fields.value)
            segmenter = Segmenter(vocabulary)

            def encode_and_verify(texts: pa.Array) -> pa.Array:
                ids = encode_texts(texts, vocabulary, segmenter)
                round_trips = pc.equal(
                    decode_ids(ids, vocabulary), texts.cast(pa.binary())
                )
                return pa.StructArray.from_arrays(
                    [ids, round_trips], ["ids", "round_trips"]
                )

            for batch in batches:
                yield pa.concat_arrays(
                    [encode_and_verify(texts) for texts in iter_text_chunks(batch)]
                )

        return with_derived_columns(
            docs,
            encode(F.make_valid_utf8("text")),
            lambda encoded: {
                "token_ids": encoded.ids,
                "n_tokens": F.size(encoded.ids).cast("long"),
                "round_trips": encoded.round_trips,
            },
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Control tokens are skipped. Null or out-of-range ids are treated as the unknown token, and
        byte pieces that form invalid UTF-8 decode to U+FFFD.
        """
        broadcast_fields = self._fields
        decode_udf = F.arrow_udf(
            lambda ids: decode_ids(ids, Vocabulary(**broadcast_fields.value)), "binary"
        )
        return F.make_valid_utf8(decode_udf(token_ids).cast("string"))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, segmenter: Segmenter
) -> pa.ListArray:
    """Encode each text as token ids. Texts must be non-null and valid UTF-8."""
    data, text_offsets = to_bytes(_normalise_texts(texts, vocabulary))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = from_bytes(data, boundaries).dictionary_encode()
    encoded = _encode_words(words.dictionary, vocabulary, segmenter).take(words.indices)
    ids = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
    if vocabulary.byte_ids is None:
        # Collapse consecutive unknown characters into a single unknown piece.
        keep_mask = (ids != vocabulary.unknown_id) | (
            np.roll(ids, 1) != vocabulary.unknown_id
        )
        keep_mask[offsets[offsets < len(ids)]] = True
        ids = ids[keep_mask]
        offsets = lengths_to_offsets(keep_mask)[offsets]
    return pa.ListArray.from_arrays(offsets, ids)


def decode_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = id_lists.flatten().fill_null(vocabulary.unknown_id).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, piece_offsets = to_bytes(vocabulary.surfaces.take(ids))
    offsets = piece_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]

    # Strip the dummy prefix space that encoding added to the first piece. If that empties the
    # piece and the model also trims whitespace, repeat for the next piece.
    to_strip = np.empty(0, np.int64)
    starts, ends = offsets[:-1], offsets[1:]
    is_pending = (starts < ends) & (vocabulary.adds_space or vocabulary.trims)
    while is_pending.any():
        starts = starts[is_pending]
        ends = ends[is_pending]
        pieces = np.searchsorted(piece_offsets, starts, "right") - 1
        is_prefix_space = (data[starts] == ord(" ")) & np.isin(
            ids[pieces], vocabulary.key_ids
        )
        to_strip = np.union1d(to_strip, starts[is_prefix_space])
        starts = starts + 1
        is_piece_empty = is_prefix_space & (starts == piece_offsets[pieces + 1])
        is_pending = is_piece_empty & (starts < ends) & vocabulary.trims
    return from_bytes(
        np.delete(data, to_strip), offsets - np.searchsorted(to_strip, offsets)
    )


def _normalise_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply the model's normalisation, using plain spaces instead of `SPACE_MARK`."""
    if vocabulary.normaliser:
        processor = SentencePieceProcessor(model_proto=vocabulary.normaliser)
        texts = pa.array(
            [processor.normalize(text) for text in texts.to_pylist()], pa.string()
        )
    elif vocabulary.adds_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    return pc.replace_substring(texts, SPACE_MARK, " ")


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, segmenter: Segmenter
) -> pa.ListArray:
    data, offsets = to_bytes(words)
    is_char_start = data & 0xC0 != 0x80
    char_offsets = lengths_to_offsets(is_char_start)
    pieces = segmenter.segment(
        hash_code_points(data.tobytes().decode()), char_offsets[offsets]
    )
    piece_per_byte = pieces[char_offsets[1:] - 1]
    ids = np.where(is_char_start, piece_per_byte, MISSING_ID)
    if vocabulary.byte_ids is not None:
        ids = np.where(
            piece_per_byte == vocabulary.unknown_id, vocabulary.byte_ids[data], ids
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(ids != MISSING_ID)[offsets], ids[ids != MISSING_ID]
    )
