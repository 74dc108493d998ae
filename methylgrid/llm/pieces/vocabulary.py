"""Load the pieces of a SentencePiece model file and their log probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from methylgrid.llm.pieces.trie import DoubleArrayTrie

SPACE_MARKER = "▁"
# SentencePiece's surface form for the unknown piece, and its penalty relative to the rarest piece.
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """The surface bytes and natural log probability of each piece, indexed by piece id.

    The whitespace marker is stored as a plain space. A literal marker character in a text therefore
    matches no piece and uses byte fallback, so it survives a round trip.
    """

    surfaces: pa.BinaryArray
    scores: np.ndarray
    trie: DoubleArrayTrie
    byte_ids: np.ndarray
    unknown_id: int
    end_score: float
    # True if no piece crosses a word boundary, i.e. pieces contain only leading spaces.
    splits_at_spaces: bool

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a model that has byte fallback, ignoring any text normalization rules.

        A unigram model's scores are used unchanged. A BPE model stores merge ranks instead, which
        are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"The model has no byte fallback: {model_path}")
        ids = list(range(model.get_piece_size()))
        control_or_unused = np.logical_or(model.is_control(ids), model.is_unused(ids))
        normal_ids = np.flatnonzero(
            ~(control_or_unused | model.is_byte(ids) | model.is_unknown(ids))
        )

        surfaces = [
            b"" if is_control_or_unused else piece.replace(SPACE_MARKER, " ").encode()
            for piece, is_control_or_unused in zip(
                model.id_to_piece(ids), control_or_unused, strict=True
            )
        ]
        surfaces[model.unk_id()] = _UNKNOWN_SURFACE.encode()
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])

        normal_scores = _to_log_probabilities(
            np.array(model.get_score(ids))[normal_ids]
        )
        scores = np.full(len(ids), normal_scores.min() - _UNKNOWN_PENALTY)
        scores[normal_ids] = normal_scores
        surface_to_id = {
            surfaces[piece_id]: piece_id for piece_id in normal_ids.tolist()
        }
        return cls(
            surfaces=pa.array(surfaces, pa.binary()),
            scores=scores,
            trie=DoubleArrayTrie.build(surface_to_id),
            byte_ids=np.array(byte_ids),
            unknown_id=model.unk_id(),
            end_score=float(normal_scores.min()),
            splits_at_spaces=not any(
                b" " in surface.lstrip(b" ") for surface in surface_to_id
            ),
        )


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    if not np.array_equal(scores, np.round(scores)):
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    # Reserve the rarest piece's probability mass once for the end token and once for byte fallback.
    return -np.log(ranks * (np.sum(1 / ranks) + 2 / len(ranks)))
