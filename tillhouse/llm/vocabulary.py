"""Array representation of a SentencePiece model for vectorised substring lookups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillhouse.llm.batches import GOLDEN_GAMMA, mix64

# The character SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Sentinel id for a missing piece. Arrays indexed by id reserve an extra last entry for it.
MISSING_ID = -1

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Most lookups miss, so a prefilter on this many leading hash bits rejects them without a search.
_SIEVE_BITS = 20

# One stage in a piece's BPE merge sequence: the ids of its first and last parts, and the score of
# the next merge, which is negative infinity once the piece is fully merged.
_STAGE_DTYPE = np.dtype(
    [("first", np.int32), ("last", np.int32), ("next_score", np.float32)]
)


def hash_code_points(text: str) -> np.ndarray:
    """Hash each code point. Substrings use a polynomial hash of these with base `GOLDEN_GAMMA`."""
    return mix64(np.frombuffer(text.encode("utf-32-le"), np.uint32) + GOLDEN_GAMMA)


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a unigram or BPE model, with plain spaces. Create one with `read_model`."""

    # Sorted hashes of the pieces usable in an encoding, their ids, and the lookup prefilter.
    keys: np.ndarray
    key_ids: np.ndarray
    sieve: np.ndarray
    longest: int
    # Indexed by id: score, hash, hash multiplier for appending the piece, and decoded bytes.
    scores: np.ndarray
    hashes: np.ndarray
    shifts: np.ndarray
    surfaces: pa.Array
    # Indexed by byte pair: whether a piece or a character can span both bytes.
    joins: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    # BPE only: merge stages, indexed by piece id and number of merges applied.
    derivations: np.ndarray | None
    adds_space: bool
    trims: bool
    # The serialised model, if it normalises text before encoding it.
    normaliser: bytes | None

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash, returning `MISSING_ID` if there is no match."""
        flat = hashes.ravel()
        ids = np.full(len(flat), MISSING_ID, np.int32)
        candidates = np.flatnonzero(
            self.sieve[(flat >> 64 - _SIEVE_BITS).view(np.int64)]
        )
        queries = flat[candidates]
        indices = np.searchsorted(self.keys[:-1], queries)
        ids[candidates] = np.where(
            self.keys[indices] == queries, self.key_ids[indices], MISSING_ID
        )
        return ids.reshape(hashes.shape)


def read_model(model_bytes: bytes) -> Vocabulary:
    """Parse a serialised model into a `Vocabulary`, rejecting models with user-defined symbols."""
    model = ModelProto.FromString(model_bytes)
    piece_type = ModelProto.SentencePiece
    spec = model.trainer_spec
    normaliser = model.normalizer_spec
    if spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and byte-pair models are supported")
    if spec.treat_whitespace_as_suffix or any(
        piece.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError(
            "User-defined or unused pieces and trailing spaces are not supported"
        )

    texts = [piece.piece.replace(SPACE_MARK, " ") for piece in model.pieces]
    ids = {
        texts[i]: i
        for i, piece in enumerate(model.pieces)
        if piece.type == piece_type.NORMAL
    }
    byte_to_id = {
        int(p.piece[1:-1], 16): i
        for i, p in enumerate(model.pieces)
        if p.type == piece_type.BYTE
    }
    surfaces = {i: text.encode() for text, i in ids.items()}
    surfaces |= {i: bytes([byte]) for byte, i in byte_to_id.items()}
    surfaces[spec.unk_id] = spec.unk_surface.encode()

    scores = np.array([*(piece.score for piece in model.pieces), -np.inf], np.float32)
    scores[spec.unk_id] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
    derivations = None
    usable_ids = np.array(list(ids.values()), np.int32)
    if spec.model_type == TrainerSpec.BPE:
        derivations, usable_ids = _derive_merges(ids, scores)

    hashes, shifts = _hash_texts(texts)
    key_ids = usable_ids[np.argsort(hashes[usable_ids])]
    prefilter = np.zeros(1 << _SIEVE_BITS, bool)
    prefilter[hashes[usable_ids] >> 64 - _SIEVE_BITS] = True
    needs_normalisation = (
        normaliser.precompiled_charsmap or normaliser.remove_extra_whitespaces
    )
    return Vocabulary(
        keys=hashes[key_ids],
        key_ids=key_ids,
        sieve=prefilter,
        longest=max(map(len, ids)),
        scores=scores,
        hashes=hashes,
        shifts=shifts,
        surfaces=pa.array(
            [surfaces.get(i, b"") for i in range(len(texts))], pa.large_binary()
        ),
        joins=_joins(list(ids)),
        unknown_id=spec.unk_id,
        byte_ids=(
            np.array([byte_to_id[b] for b in range(256)], np.int32)
            if byte_to_id
            else None
        ),
        derivations=derivations,
        adds_space=normaliser.add_dummy_prefix,
        trims=normaliser.remove_extra_whitespaces,
        normaliser=model_bytes if needs_normalisation else None,
    )


def _hash_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([*map(len, texts), 0])
    char_hashes = hash_code_points("".join(texts))
    starts = np.cumsum(lengths) - lengths
    hashes = np.zeros(len(lengths), np.uint64)
    for position in range(lengths.max()):
        active = np.flatnonzero(lengths > position)
        hashes[active] = (
            hashes[active] * GOLDEN_GAMMA + char_hashes[starts[active] + position]
        )
    return hashes, GOLDEN_GAMMA ** lengths.astype(np.uint64)


def _joins(pieces: list[str]) -> np.ndarray:
    # The byte 0xFF never occurs in UTF-8, and 0x80 to 0xBF are continuation bytes.
    data = np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
    can_span = np.zeros((256, 256), bool)
    can_span[data[:-1], data[1:]] = can_span[:, 0x80:0xC0] = True
    return can_span


def _derive_merges(
    ids: dict[str, int], scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Derive each piece's BPE merge stages, merging by highest score and leftmost on ties.

    Also returns the ids of the pieces reachable by merging. The rest never appear in an encoding.
    """
    scores_by_id = scores.tolist()
    stages = np.empty((len(scores), max(map(len, ids))), _STAGE_DTYPE)
    stages["first"] = stages["last"] = np.arange(len(scores))[:, None]
    stages["next_score"] = -np.inf
    reachable_ids = []
    for text, piece_id in ids.items():
        parts = list(text)
        if not all(part in ids for part in parts):
            raise ValueError(f"The piece {text!r} has a character that is not a piece")
        while len(parts) > 1:
            merge_scores = [
                scores_by_id[ids.get(a + b, MISSING_ID)]
                for a, b in zip(parts, parts[1:])
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                break
            stages[piece_id, len(text) - len(parts)] = (
                ids[parts[0]],
                ids[parts[-1]],
                best_score,
            )
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        else:
            reachable_ids.append(piece_id)
    return stages, np.array(reachable_ids, np.int32)
