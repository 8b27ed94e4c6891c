"""Normalisation rules that a SentencePiece model applies before tokenisation.

The model file stores them as a double-array trie (Aoe, 1989) over UTF-8 bytes, followed by the
replacements. At each position in a text, the rule with the longest matching key applies.
"""

from __future__ import annotations

import re
import struct
from dataclasses import dataclass

import numpy as np

# Bit masks for a 32-bit trie unit: replacement-offset flag, end-of-key flag, incoming byte label.
_IS_VALUE = 1 << 31
_ENDS_KEY = 1 << 8
_LABEL = 0xFF


@dataclass(frozen=True)
class NormalisationRules:
    """A trie of keys and their null-terminated replacements."""

    units: tuple[int, ...]
    replacements: bytes

    @classmethod
    def parse(cls, data: bytes) -> NormalisationRules:
        """Parse the serialised rules: the trie size, the trie, then the replacements."""
        (size,) = struct.unpack_from("<I", data)
        return cls(struct.unpack_from(f"<{size // 4}I", data, 4), data[4 + size :])

    def span_words(self) -> bool:
        """Return whether any key contains a space after its first byte."""
        units = np.array(self.units)
        labels = np.arange(1, 256)
        nodes, depth = _child_offset(units[:1]), 0
        while len(nodes):
            child_idx = nodes[:, None] ^ labels
            exists = units[child_idx] & (_IS_VALUE | _LABEL) == labels
            if depth and exists[:, labels == ord(" ")].any():
                return True
            nodes = np.unique((child_idx ^ _child_offset(units[child_idx]))[exists])
            depth = depth + 1
        return False

    def apply(self, word: bytes, protected: re.Pattern[bytes]) -> bytes:
        """Normalise a word, leaving matches of `protected` unchanged."""
        result, start = bytearray(), 0
        while start < len(word):
            match = protected.match(word, start)
            replacement, start = (
                (match[0], match.end()) if match else self._longest(word, start)
            )
            result += replacement
        return bytes(result)

    def _longest(self, word: bytes, start: int) -> tuple[bytes, int]:
        """Return (replacement, end) for the longest key at `start`, or pass one byte through."""
        units = self.units
        best_match = (word[start : start + 1], start + 1)
        node = _child_offset(units[0])
        for position in range(start, len(word)):
            unit = units[node ^ word[position]]
            if unit & (_IS_VALUE | _LABEL) != word[position]:
                break
            node ^= word[position] ^ _child_offset(unit)
            if unit & _ENDS_KEY:
                offset = units[node] ^ _IS_VALUE
                best_match = (
                    self.replacements[offset : self.replacements.index(0, offset)],
                    position + 1,
                )
        return best_match


def _child_offset(unit):
    """Return the XOR offset from a unit to its children, scaled by 256 if bit 9 is set."""
    return (unit >> 10) << 8 * (unit >> 9 & 1)
