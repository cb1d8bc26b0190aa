"""The pieces of a SentencePiece BPE model file, as plain arrays that travel with a job."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: SentencePiece writes a space as this character; the character itself reads as a space.
MARK = "▁"


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces by id; ``rank`` is the merge order, lower first (-1: not made by merging)."""

    pieces: list[str]
    rank: np.ndarray
    byte_ids: list[int]


def load_vocabulary(model_file: str) -> PieceVocabulary:
    """Read a BPE model with byte fallback. Runs once, where the job is planned."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    merged = np.array([not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)) for i in range(size)])
    scores = np.array([model.get_score(i) for i in range(size)])
    rank = np.full(size, -1, np.int32)
    rank[merged] = np.unique(-scores[merged], return_inverse=True)[1]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if model.unk_id() in byte_ids:
        raise ValueError(f"{model_file} has no byte fallback")
    return PieceVocabulary([model.id_to_piece(i) for i in range(size)], rank, byte_ids)
