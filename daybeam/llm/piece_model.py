"""Parse SentencePiece model files."""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

from daybeam.llm.piece_rules import NormalisationRules

WORD_BOUNDARY_MARK = "\u2581"

# Constants from the protobuf schema: model types, piece types and the field numbers used here.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
_PIECES, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_SPELLING, _SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _MARK_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIM_SPACES, _MARK_SPACES = 2, 3, 4, 5


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id. In `spellings`, spaces replace the word boundary marker."""

    model_type: int
    spellings: list[str]
    scores: list[float]
    piece_types: list[int]
    dummy_prefix: bool
    trims_spaces: bool
    unknown_surface: bytes
    rules: NormalisationRules | None

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model. Raise ValueError if it cannot be applied word by word."""
        message = _fields(Path(path).read_bytes())
        trainer, normaliser, denormaliser = (
            _fields(b"".join(message[field_number]))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        rules = _last_field_value(normaliser, _CHARACTER_MAP, b"")
        pieces = [_fields(piece) for piece in message[_PIECES]]
        model = cls(
            model_type=_last_field_value(trainer, _MODEL_TYPE, UNIGRAM),
            spellings=[
                piece[_SPELLING][0].decode().replace(WORD_BOUNDARY_MARK, " ")
                for piece in pieces
            ],
            scores=[
                struct.unpack("<f", _last_field_value(piece, _SCORE, bytes(4)))[0]
                for piece in pieces
            ],
            piece_types=[
                _last_field_value(piece, _PIECE_TYPE, NORMAL) for piece in pieces
            ],
            dummy_prefix=bool(_last_field_value(normaliser, _DUMMY_PREFIX, True)),
            trims_spaces=bool(_last_field_value(normaliser, _TRIM_SPACES, True)),
            unknown_surface=_last_field_value(
                trainer, _UNKNOWN_SURFACE, " \u2047 ".encode()
            ),
            rules=NormalisationRules.parse(rules) if rules else None,
        )
        unsupported = {
            "a type other than unigram or BPE": model.model_type not in (UNIGRAM, BPE),
            "rules for decoding": _last_field_value(denormaliser, _CHARACTER_MAP, b""),
            "rules that span words": model.rules and model.rules.span_words(),
            "no word marks": not _last_field_value(normaliser, _MARK_SPACES, True),
            "word marks as suffixes": _last_field_value(
                trainer, _MARK_AS_SUFFIX, False
            ),
            "unused pieces to merge through": model.model_type == BPE
            and model.ids_of(UNUSED),
            "pieces that span words": any(
                " " in text.lstrip(" ") for text in model.spellings
            ),
        }
        if found := [feature for feature, present in unsupported.items() if present]:
            raise ValueError(f"{path} is not supported: it has {' and '.join(found)}")
        return model

    def ids_of(self, piece_type: int) -> dict[str, int]:
        """Return a piece-to-id mapping for pieces of the given type."""
        pieces = enumerate(zip(self.spellings, self.piece_types))
        return {
            piece: piece_id for piece_id, (piece, kind) in pieces if kind == piece_type
        }

    def user_pieces(self, boundary_marker: str) -> re.Pattern[bytes]:
        """Compile a regex for the longest user-defined piece, with `boundary_marker` for spaces."""
        longest_first = sorted(self.ids_of(USER_DEFINED), key=len, reverse=True)
        patterns = (
            re.escape(piece.replace(" ", boundary_marker).encode())
            for piece in longest_first
        )
        return re.compile(b"|".join(patterns) or b"(?!)")


def _last_field_value(fields: dict, field_number: int, default):
    return fields[field_number][-1] if fields[field_number] else default


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integers or bytes, keyed by field number."""
    fields, position = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[position : position + size])
            position += size
    return fields
