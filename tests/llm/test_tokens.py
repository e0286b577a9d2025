"""Test encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import math
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.compare import collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_docs_with_ids,
    generate_text,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.tokens import DEFAULT_MODEL, Tokenizer, decode_ids, encode_texts
from tillhouse.llm.viterbi import Segmenter
from tillhouse.llm.vocabulary import read_model

EDGE_CASE_TEXTS = [
    "",
    " ",
    "Hello,  world! ",
    "\n\ttabs\r\nand\x00nulls",
    "<s> is not </s>, nor <unk> or <0x41>",
    "naïve 東京 😀 \U0010ffff é",
    "12345.678",
    *(" " * n + "x" + " " * n for n in range(40)),
    *(character * n for character in "a=-*" for n in (2, 3, 7, 17, 33, 200)),
]


def build_tokenizer_model(kind: str) -> ModelProto:
    """Return the public BPE model, or its vocabulary with other settings and synthetic scores."""
    model = ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    )
    if kind == "unigram":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            # Multiples of 1/64 sum exactly in floating point, so ties do not depend on rounding.
            piece.score = -round(64 * math.log(piece_id + 2)) / 64
    if kind == "lossy":
        model.normalizer_spec.remove_extra_whitespaces = True
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type
    return model


@cache
def both_encoders(kind: str):
    model_bytes = build_tokenizer_model(kind).SerializeToString()
    vocabulary = read_model(model_bytes)
    return (
        vocabulary,
        Segmenter(vocabulary),
        SentencePieceProcessor(model_proto=model_bytes),
    )


def assert_matches_sentencepiece(kind: str, texts: list[str]) -> None:
    vocabulary, segmenter, reference = both_encoders(kind)
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary, segmenter)
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    decoded = [content.decode() for content in decode_ids(ids, vocabulary).to_pylist()]
    assert decoded == [reference.decode(row) for row in ids.to_pylist()]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.mark.parametrize("kind", ["bpe", "unigram", "lossy"])
def test_edge_cases_and_concatenated_pieces_match_sentencepiece(kind):
    rng = random.Random(8)
    pieces = [piece.piece for piece in build_tokenizer_model(kind).pieces]
    concatenated = ["".join(rng.choices(pieces, k=6)) for _ in range(3000)]
    assert_matches_sentencepiece(kind, [*EDGE_CASE_TEXTS, *pieces, *concatenated])


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aeinst ▁\n"), min_size=1, max_size=5))
def test_arbitrary_text_matches_sentencepiece(texts):
    assert_matches_sentencepiece("bpe", texts)


def test_encode_decode_round_trip(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "twice",
        "twice",
        generate_text(random.Random(8), 500_000),
        "a▁b",
    ]
    encoded = tokenizer.with_tokens(
        add_conflicting_columns(create_docs_with_ids(spark, texts), "token_ids")
    )
    actual = collect_records(
        encoded.withColumn("decoded", tokenizer.decode("token_ids")), "doc_id"
    )
    expected = both_encoders("bpe")[2].encode([text or "" for text in texts])
    assert [row["token_ids"] for row in actual] == expected
    assert [row["n_tokens"] for row in actual] == [len(ids) for ids in expected]
    assert [row["decoded"] for row in actual] == [text or "" for text in texts[:-1]] + [
        "a b"
    ]
    assert [row["round_trips"] for row in actual] == [True] * (len(texts) - 1) + [False]
    assert_conflicting_columns_preserved(actual)


def test_decodes_null_special_and_invalid_ids(spark, tokenizer):
    hello_id = both_encoders("bpe")[2].piece_to_id("▁Hello")
    id_lists = [None, [], [1, hello_id, 2], [hello_id, None, -1, 32_000], [3 + 0xC3]]
    df = table(spark, enumerate(id_lists), "n long, ids array<int>")
    actual = collect_records(df.withColumn("text", tokenizer.decode("ids")), "n")
    assert [row["text"] for row in actual] == [
        "",
        "",
        "Hello",
        "Hello" + " ⁇ " * 3,
        "�",
    ]


def test_invalid_utf8_and_empty_input(spark, tokenizer):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        tokenizer.with_tokens(malformed_df)
        .select(tokenizer.decode("token_ids"))
        .first()[0]
        == "a�b"
    )
    assert collect_records(tokenizer.with_tokens(table(spark, []))) == []


def test_rejects_model_with_user_defined_symbols():
    model = build_tokenizer_model("bpe")
    model.pieces[300].type = ModelProto.SentencePiece.USER_DEFINED
    with pytest.raises(ValueError, match="not supported"):
        read_model(model.SerializeToString())
