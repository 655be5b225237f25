"""Load public pretrained tokenizer vocabularies. They are never trained here."""

import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import sentencepiece

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "\u2581"


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``$TOKENIZER_DIR``.

    The file only needs to exist on the machine that submits the job.
    """
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to find {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary with byte fallback.

    ``spellings`` holds the decoded bytes of each id (empty for control ids). ``ids`` maps the text
    of each regular piece, with spaces restored, to its id. ``byte_ids`` maps each byte to its id.
    """

    spellings: list[bytes]
    scores: list[float]
    ids: dict[str, int]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        model_path = resolve_vocabulary_path(path, PIECE_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        all_ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(i).replace(_SPACE_MARKER, " "): i
            for i in all_ids
            if not any(check(i) for check in special_checks)
        }
        bytes_by_id = {i: text.encode() for text, i in ids.items()}
        bytes_by_id |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        scores = [model.get_score(i) for i in all_ids]
        return cls([bytes_by_id.get(i, b"") for i in all_ids], scores, ids, byte_ids)
