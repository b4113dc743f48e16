"""The piece inventory of a SentencePiece model file, as plain values that travel to executors."""

from __future__ import annotations

import os
from dataclasses import dataclass

SPACE = "▁"  # how pieces write a space


@dataclass(frozen=True, eq=False)
class PieceModel:
    """Ordinary pieces with id and score, and the id of each byte piece."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    texts: tuple[str, ...]

    @property
    def longest(self) -> int:
        return max(map(len, self.pieces), default=1)


def default_model_path() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_pieces(path: str | None = None) -> PieceModel:
    """Read a model file.

    The model must leave texts as they are but for a leading space, know all
    bytes, and have no piece with a space after another character, so that a
    text can be cut before every stretch of spaces. Other models are refused.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or default_model_path())
    ids = range(model.vocab_size())
    ordinary = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in ordinary}
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("the model has no byte pieces")
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("the model has pieces that reach across a space")
    if model.decode(model.encode("ﬁ  x ")) != "ﬁ  x ":
        raise ValueError("the model rewrites texts before it encodes them")
    return PieceModel(pieces, byte_ids, tuple(model.id_to_piece(i) for i in ids))


def segments(text: str) -> list[str]:
    """The text as pieces see it, cut before every stretch of spaces; empty for an empty text."""
    if not text:
        return []
    parts = (SPACE + text.replace(" ", SPACE)).split(SPACE)[1:]
    if "" not in parts:
        return [SPACE + p for p in parts]
    out, spaces = [], ""
    for part in parts:
        spaces += SPACE
        if part:
            out.append(spaces + part)
            spaces = ""
    return out + [spaces] if spaces else out
